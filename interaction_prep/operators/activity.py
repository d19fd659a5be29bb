"""Customer activity: positive reviews, per-customer stats, dense and bot-like customers.

A customer's stats describe their positive reviews in one category. The count of
distinct products decides whether a customer is dense (kept as a training signal), too
sparse, or bot-like. Grouping by customer runs a map-side partial aggregation first, so
the few bot accounts that hold thousands of reviews never reach one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interaction_prep import settings


def positive_reviews(reviews: DataFrame, min_rating: int = settings.POSITIVE_MIN_RATING) -> DataFrame:
    """Rows rated ``min_rating`` or more; NULL ratings drop, ratings above 5 pass."""
    return reviews.where(F.col("star_rating") >= F.lit(min_rating))


def _stats_aggregates() -> list[Column]:
    verified = F.count_if(F.col("verified_purchase") == F.lit(settings.VERIFIED_FLAG))
    return [
        F.count("product_id").alias("products_count"),
        F.count_distinct("product_id").alias("products_distinct"),
        F.count_distinct("product_parent").alias("pp_counts"),
        F.count("review_id").alias("reviews_count"),
        verified.alias("verified_purchase_count"),
    ]


def _with_purchase_rate(stats: DataFrame) -> DataFrame:
    rate = F.try_divide(F.col("verified_purchase_count"), F.col("reviews_count"))
    return stats.withColumn("purchase_rate", rate.cast("float"))


def customer_stats(
    reviews: DataFrame, min_rating: int = settings.POSITIVE_MIN_RATING
) -> DataFrame:
    """One row per customer with a positive review: counts over those positive reviews.

    ``products_count`` counts rows with a product, ``products_distinct`` and ``pp_counts``
    distinct products and parents, ``reviews_count`` rows with a review id,
    ``verified_purchase_count`` rows flagged exactly ``Y``; ``purchase_rate`` is their
    ratio as a 32-bit float, NULL when no review id is known. NULL customers form a row.
    """
    stats = positive_reviews(reviews, min_rating).groupBy("customer_id").agg(*_stats_aggregates())
    return _with_purchase_rate(stats)


def customer_stats_by_category(
    reviews: DataFrame, min_rating: int = settings.POSITIVE_MIN_RATING
) -> DataFrame:
    """``customer_stats`` of every category at once, keyed by category and customer."""
    stats = (
        positive_reviews(reviews, min_rating)
        .where(F.col("product_category").isNotNull())
        .groupBy("product_category", "customer_id")
        .agg(*_stats_aggregates())
    )
    return _with_purchase_rate(stats)


def dense_customers(
    stats: DataFrame, floor: int = settings.DENSE_FLOOR, ceiling: int = settings.DENSE_CEILING
) -> DataFrame:
    """Stats rows with ``floor <= products_distinct <= ceiling``, both bounds inclusive."""
    return stats.where(F.col("products_distinct").between(floor, ceiling))


def bot_accounts(stats: DataFrame, ceiling: int = settings.DENSE_CEILING) -> DataFrame:
    """Stats rows above the ceiling of distinct products: accounts that behave like bots."""
    return stats.where(F.col("products_distinct") > F.lit(ceiling))


_STATS_SELECT = """
    count(product_id)                                   AS products_count,
    count(DISTINCT product_id)                          AS products_distinct,
    count(DISTINCT product_parent)                      AS pp_counts,
    count(review_id)                                    AS reviews_count,
    CAST(sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS BIGINT)
                                                        AS verified_purchase_count,
    CAST(CAST(sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS DOUBLE)
         / nullif(count(review_id), 0) AS FLOAT)        AS purchase_rate
"""

# Reference SQL (DuckDB) of customer_stats for the Film_Discs category.
CUSTOMER_STATS_SQL = f"""
SELECT customer_id, {_STATS_SELECT}
FROM product_reviews
WHERE product_category = 'Film_Discs' AND star_rating >= 4
GROUP BY customer_id
"""

# Reference SQL of dense_customers: Film_Discs, 3 to 50 distinct products.
DENSE_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_STATS_SQL}) s WHERE products_distinct BETWEEN 3 AND 50
"""

# Reference SQL of bot_accounts: Film_Discs, more than 50 distinct products.
BOT_ACCOUNTS_SQL = f"""
SELECT * FROM ({CUSTOMER_STATS_SQL}) s WHERE products_distinct > 50
"""

# Reference SQL of positive_reviews for Film_Discs.
POSITIVE_REVIEWS_SQL = """
SELECT review_id, marketplace, customer_id, product_id, product_parent, product_title,
       star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline,
       review_body, review_date, year
FROM product_reviews
WHERE product_category = 'Film_Discs' AND star_rating >= 4
"""

# Reference SQL of the whole review table as stored.
SCAN_PARQUET_SQL = "SELECT * FROM product_reviews"

# Reference SQL of scan_category for Film_Discs.
SCAN_CATEGORY_SQL = """
SELECT review_id, marketplace, customer_id, product_id, product_parent, product_title,
       star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline,
       review_body, review_date, year
FROM product_reviews
WHERE product_category = 'Film_Discs'
"""

# Reference SQL of customer stats for every category at once.
CUSTOMER_STATS_ALL_CATEGORIES_SQL = f"""
SELECT product_category, customer_id, {_STATS_SELECT}
FROM product_reviews
WHERE product_category IS NOT NULL AND star_rating >= 4
GROUP BY product_category, customer_id
"""
