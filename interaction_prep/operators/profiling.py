"""Profiles of categories and customers: sizes, shares, distributions and top products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep import settings
from interaction_prep.functions.topk import top_k_per_group
from interaction_prep.operators.quality import APPLY_REVIEW_UPDATES_SQL


def _categorised(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("product_category").isNotNull())


def _verified() -> F.Column:
    return F.count_if(F.col("verified_purchase") == F.lit(settings.VERIFIED_FLAG))


def domain_cardinality(reviews: DataFrame) -> DataFrame:
    """Exact distinct customers and products of every category, all ratings."""
    return _categorised(reviews).groupBy("product_category").agg(
        F.count_distinct("customer_id").alias("users_count"),
        F.count_distinct("product_id").alias("items_count"),
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Typed summary, one row per column: n, mean, sample stddev, min and max as doubles.

    All statistics come from one aggregate pass; ``stack`` then turns the single wide row
    into one row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in columns
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, n, mean, stddev, min, max)"
    )


def category_profile(reviews: DataFrame) -> DataFrame:
    """Rows, distinct customers and products, positive and verified rows, date range."""
    return _categorised(reviews).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.col("star_rating") >= settings.POSITIVE_MIN_RATING).alias("positive_reviews"),
        _verified().alias("verified_reviews"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def products_distinct_histogram(stats: DataFrame) -> DataFrame:
    """How many customers have each number of distinct positively reviewed products."""
    return stats.groupBy("products_distinct").agg(F.count(F.lit(1)).alias("customers"))


def verified_rate_by_category(reviews: DataFrame) -> DataFrame:
    """Share of each category's rows flagged exactly ``Y``."""
    counts = _categorised(reviews).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"), _verified().alias("verified")
    )
    return counts.withColumn("verified_share", F.col("verified") / F.col("reviews"))


def category_activity_by_year(reviews: DataFrame) -> DataFrame:
    """Distinct reviews, reviewers and products per category and calendar year of review."""
    return (
        _categorised(reviews)
        .groupBy("product_category", F.year("review_date").alias("review_year"))
        .agg(
            F.count_distinct("review_id").alias("reviews"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def top_reviewed_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most distinct reviews per category, ties by product id."""
    counts = (
        _categorised(reviews)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_category", "product_id")
        .agg(F.count_distinct("review_id").alias("reviews"))
    )
    return top_k_per_group(
        counts,
        ["product_category"],
        [F.col("reviews").desc(), F.col("product_id").asc()],
        k,
        spread_cols=["product_id"],
    ).select("product_category", "product_id", "reviews", "rank")


# Reference SQL (DuckDB) of the profiling queries.
DOMAIN_CARDINALITY_SQL = """
SELECT product_category, count(DISTINCT customer_id) AS users_count,
       count(DISTINCT product_id) AS items_count
FROM product_reviews WHERE product_category IS NOT NULL GROUP BY product_category
"""

DESCRIBE_COLUMNS_SQL = """
WITH s AS (
  SELECT customer_id, count(DISTINCT product_id) AS products_distinct,
         CAST(CAST(sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS DOUBLE)
              / nullif(count(review_id), 0) AS FLOAT) AS purchase_rate
  FROM product_reviews WHERE product_category = 'Film_Discs' AND star_rating >= 4
  GROUP BY customer_id)
SELECT 'products_distinct' AS column_name, count(products_distinct) AS n,
       avg(CAST(products_distinct AS DOUBLE)) AS mean,
       stddev_samp(CAST(products_distinct AS DOUBLE)) AS stddev,
       CAST(min(products_distinct) AS DOUBLE) AS min, CAST(max(products_distinct) AS DOUBLE) AS max
FROM s
UNION ALL
SELECT 'purchase_rate', count(purchase_rate), avg(CAST(purchase_rate AS DOUBLE)),
       stddev_samp(CAST(purchase_rate AS DOUBLE)), CAST(min(purchase_rate) AS DOUBLE),
       CAST(max(purchase_rate) AS DOUBLE)
FROM s
"""

CATEGORY_PROFILE_SQL = """
SELECT product_category, count(*) AS reviews, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products,
       CAST(sum(CASE WHEN star_rating >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS positive_reviews,
       CAST(sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS verified_reviews,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM product_reviews WHERE product_category IS NOT NULL GROUP BY product_category
"""

PRODUCTS_DISTINCT_HISTOGRAM_SQL = """
SELECT products_distinct, count(*) AS customers FROM (
  SELECT customer_id, count(DISTINCT product_id) AS products_distinct
  FROM product_reviews WHERE product_category = 'Film_Discs' AND star_rating >= 4
  GROUP BY customer_id) s
GROUP BY products_distinct
"""

VERIFIED_RATE_BY_CATEGORY_SQL = """
SELECT product_category, count(*) AS reviews,
       CAST(sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS verified,
       sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) / count(*) AS verified_share
FROM product_reviews WHERE product_category IS NOT NULL GROUP BY product_category
"""

CATEGORY_ACTIVITY_BY_YEAR_SQL = """
SELECT product_category, CAST(year(review_date) AS INTEGER) AS review_year,
       count(DISTINCT review_id) AS reviews, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products
FROM product_reviews WHERE product_category IS NOT NULL GROUP BY 1, 2
"""

TOP_REVIEWED_PRODUCTS_SQL = """
SELECT product_category, product_id, reviews, CAST(rank AS INTEGER) AS rank FROM (
  SELECT product_category, product_id, reviews,
         row_number() OVER (PARTITION BY product_category
                            ORDER BY reviews DESC, product_id) AS rank
  FROM (SELECT product_category, product_id, count(DISTINCT review_id) AS reviews
        FROM product_reviews
        WHERE product_category IS NOT NULL AND product_id IS NOT NULL
        GROUP BY 1, 2) c) r
WHERE rank <= 10
"""


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Reviews, distinct customers, mean rating and reviews per star of every non-null product.

    ``reviews`` holds each review once. Missing ratings and ratings outside 1 to 5 count as
    reviews, not as stars.
    """
    stars = F.col("star_rating")
    return reviews.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("customer_id").alias("customers"),
        F.avg(F.when(stars.between(1, 5), stars)).alias("mean_rating"),
        *(F.count_if(stars == n).alias(f"stars_{n}") for n in range(1, 6)),
    )


PRODUCT_RATINGS_SQL = f"""
SELECT product_id, count(*) AS reviews, count(DISTINCT customer_id) AS customers,
       avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (star_rating = 1) AS stars_1, count(*) FILTER (star_rating = 2) AS stars_2,
       count(*) FILTER (star_rating = 3) AS stars_3, count(*) FILTER (star_rating = 4) AS stars_4,
       count(*) FILTER (star_rating = 5) AS stars_5
FROM ({APPLY_REVIEW_UPDATES_SQL}) r WHERE product_id IS NOT NULL GROUP BY product_id
"""
