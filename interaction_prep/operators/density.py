"""Dense reviews: positive reviews of the products that dense customers reviewed.

A product qualifies when a dense customer reviewed it at any rating. Every positive
review of a qualifying product is kept, by any customer; dense customers carry their
stats and everybody else carries NULLs until the trust filter removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep import schemas, settings
from interaction_prep.session import materialize
from interaction_prep.operators.activity import (
    customer_stats,
    customer_stats_by_category,
    dense_customers,
    positive_reviews,
)


def dense_products(reviews: DataFrame, dense: DataFrame) -> DataFrame:
    """Distinct ``product_id`` (NULL included) of reviews, any rating, by dense customers.

    Reviews are first reduced to distinct (customer, product) pairs, an aggregate spread
    over both keys with a map-side partial step; the semi join by customer then sees one
    row per pair, so the many repeated rows of bot accounts never gather in one task.
    """
    keys = dense.select("customer_id").where(F.col("customer_id").isNotNull())
    pairs = reviews.select("customer_id", "product_id").distinct()
    return pairs.join(keys, "customer_id", "left_semi").select("product_id").distinct()


def attach_stats(rows: DataFrame, dense: DataFrame) -> DataFrame:
    """Left-join the six stats of dense customers; other rows get NULL stats."""
    stats = dense.where(F.col("customer_id").isNotNull()).select(
        "customer_id", *schemas.CUSTOMER_STATS_COLUMNS
    )
    return rows.join(stats, "customer_id", "left")


def dense_reviews_from(reviews: DataFrame, dense: DataFrame, products: DataFrame) -> DataFrame:
    """Positive reviews of ``products`` with the stats of ``dense`` customers attached.

    Column order: ``customer_id``, ``product_id``, the other raw columns, the stats.
    The product filter is a semi join, so a product reviewed many times is neither
    duplicated nor widened; Spark broadcasts the product list when it is small and
    adaptive execution splits the blockbuster product's partition when it is not.
    """
    kept = positive_reviews(reviews).join(
        products.where(F.col("product_id").isNotNull()), "product_id", "left_semi"
    )
    joined = attach_stats(kept, dense)
    return joined.select(
        "customer_id", "product_id", *schemas.REVIEW_PAYLOAD, *schemas.CUSTOMER_STATS_COLUMNS
    )


def dense_reviews(
    reviews: DataFrame,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> DataFrame:
    """Dense reviews of one category's rows (``scan_category`` output).

    The dense customers' stats and the dense products are checkpointed: each feeds a join
    with the large review side, and both are small (one row per dense customer or
    product). Read back from the checkpoint, they reach the joins through their own
    shuffles, so adaptive execution can split the review side's hot keys (the blockbuster
    product; NULL and bot customers) over several tasks, and the stats are aggregated
    from the reviews once instead of twice.
    """
    dense = materialize(dense_customers(customer_stats(reviews), floor, ceiling))
    products = materialize(dense_products(reviews, dense))
    return dense_reviews_from(reviews, dense, products)


def dense_reviews_for_bands(reviews: DataFrame, bands: list[tuple[str, int, int]]) -> DataFrame:
    """Dense reviews of several (category, floor, ceiling) requests from one pass.

    The review table is read once, filtered to the requested categories; stats are
    grouped by category and customer and matched against every band of that category.
    Output: ``product_category``, ``floor``, ``ceiling`` and then the columns of
    ``dense_reviews``; the rows of one band equal ``dense_reviews`` of that category and
    band. The requests come from a list on the driver, so broadcasting them is safe.
    """
    spark = reviews.sparkSession
    requests = F.broadcast(
        spark.createDataFrame(sorted(set(bands)), "product_category string, floor int, ceiling int")
    )
    band = ["product_category", "floor", "ceiling"]
    domain = reviews.where(F.col("product_category").isin(*sorted({b[0] for b in bands})))
    dense = materialize(
        customer_stats_by_category(domain)
        .where(F.col("customer_id").isNotNull())
        .join(requests, "product_category")
        .where(F.col("products_distinct").between(F.col("floor"), F.col("ceiling")))
    )
    pairs = materialize(
        domain.groupBy("product_category", "customer_id", "product_id").agg(F.max("star_rating").alias("star_rating"))
    )
    products = materialize(
        pairs.join(dense.select(*band, "customer_id"), ["product_category", "customer_id"])
        .where(F.col("product_id").isNotNull())
        .select(*band, "product_id")
        .distinct()
    )
    # Products and stats are matched to the narrow pairs of positive reviews, so the wide reviews are
    # shuffled for one join only, and once for all bands. Reviews without a customer are kept.
    wanted = (
        positive_reviews(pairs)
        .drop("star_rating")
        .join(requests, "product_category")
        .join(products, [*band, "product_id"], "left_semi")
        .join(dense.select(*band, "customer_id", *schemas.CUSTOMER_STATS_COLUMNS), [*band, "customer_id"], "left")
    )
    joined = positive_reviews(domain).alias("r").join(
        wanted.alias("w"),
        (F.col("r.product_category") == F.col("w.product_category"))
        & (F.col("r.product_id") == F.col("w.product_id"))
        & F.col("r.customer_id").eqNullSafe(F.col("w.customer_id")),
    )
    return joined.select(
        "w.product_category",
        "floor",
        "ceiling",
        "r.customer_id",
        "r.product_id",
        *schemas.REVIEW_PAYLOAD,
        *schemas.CUSTOMER_STATS_COLUMNS,
    )


def reviews_for_pairs(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Positive reviews matching a (product_id, customer_id) list; repeats multiply.

    A pair found m times among positive reviews and n times in ``pairs`` gives m x n
    rows. The list is first reduced to one row per pair with its multiplicity, so the
    join never carries the list's repeats and no side needs to be broadcast unchecked.
    """
    counted = (
        pairs.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    joined = positive_reviews(reviews).join(counted, ["product_id", "customer_id"])
    return joined.select(
        "product_id",
        "customer_id",
        *schemas.REVIEW_PAYLOAD,
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
    ).drop("_copy")


def trusted_customer(
    min_products: int = settings.TRUSTED_MIN_PRODUCTS,
    min_purchase_rate: float = settings.TRUSTED_MIN_PURCHASE_RATE,
):
    """Stats of a customer with enough products and a mostly verified history.

    A purchase rate of exactly ``min_purchase_rate`` fails; NULL stats fail.
    """
    return (
        F.col("products_distinct").isNotNull()
        & (F.col("products_distinct") >= F.lit(min_products))
        & (F.col("purchase_rate") > F.lit(min_purchase_rate))
    )


def trusted_reviews(
    dense: DataFrame,
    min_products: int = settings.TRUSTED_MIN_PRODUCTS,
    min_purchase_rate: float = settings.TRUSTED_MIN_PURCHASE_RATE,
    min_rating_exclusive: int = settings.TRUSTED_MIN_RATING_EXCLUSIVE,
) -> DataFrame:
    """Dense reviews of trusted customers rated above ``min_rating_exclusive``."""
    return dense.where(
        trusted_customer(min_products, min_purchase_rate)
        & (F.col("star_rating") > F.lit(min_rating_exclusive))
    )


def dense_reviews_sql(category: str, floor: int, ceiling: int) -> str:
    """Reference SQL (DuckDB) of dense reviews for one category and density band."""
    return f"""
WITH d AS (SELECT * FROM product_reviews WHERE product_category = '{category}'),
stats AS (
  SELECT customer_id,
         count(product_id) AS products_count,
         count(DISTINCT product_id) AS products_distinct,
         count(DISTINCT product_parent) AS pp_counts,
         count(review_id) AS reviews_count,
         CAST(sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS BIGINT)
           AS verified_purchase_count,
         CAST(CAST(sum(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS DOUBLE)
              / nullif(count(review_id), 0) AS FLOAT) AS purchase_rate
  FROM d WHERE star_rating >= 4 GROUP BY customer_id),
dense AS (SELECT * FROM stats
          WHERE products_distinct BETWEEN {floor} AND {ceiling} AND customer_id IS NOT NULL),
prods AS (SELECT DISTINCT product_id FROM d
          WHERE customer_id IN (SELECT customer_id FROM dense))
SELECT r.customer_id, r.product_id, {', '.join('r.' + c for c in schemas.REVIEW_PAYLOAD)},
       s.products_count, s.products_distinct, s.pp_counts, s.reviews_count,
       s.verified_purchase_count, s.purchase_rate
FROM d r LEFT JOIN dense s ON r.customer_id = s.customer_id
WHERE r.star_rating >= 4 AND r.product_id IN (SELECT product_id FROM prods WHERE product_id IS NOT NULL)
"""



def trusted_interactions_by_category(
    reviews: DataFrame,
    categories: list[str],
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> DataFrame:
    """``(product_category, customer_id, product_id)`` trusted rows of several categories.

    Equal to ``trusted_reviews(dense_reviews(...))`` of each category on those columns,
    with a shorter plan: a trusted row's customer is dense and reviewed the row's product,
    so the product is always a dense product and that semi join can be skipped. One pass
    reads all ``categories`` (pruned to their folders when the table is split by
    category); stats are grouped by category and customer.
    """
    rows = reviews.where(F.col("product_category").isin(*categories))
    stats = dense_customers(customer_stats_by_category(rows), floor, ceiling)
    # Checkpointed, so the join with the review side (where bot accounts are hot keys) is
    # fed by two shuffles and adaptive execution can split a hot customer's partition.
    trusted_customers = materialize(
        stats.where(F.col("customer_id").isNotNull() & trusted_customer()).select(
            "product_category", "customer_id"
        )
    )
    positive = positive_reviews(rows).where(
        F.col("product_id").isNotNull()
        & (F.col("star_rating") > F.lit(settings.TRUSTED_MIN_RATING_EXCLUSIVE))
    )
    return positive.join(trusted_customers, ["product_category", "customer_id"], "left_semi").select(
        "product_category", "customer_id", "product_id"
    )


def dense_products_sql(category: str, floor: int, ceiling: int) -> str:
    """Reference SQL of the products dense customers reviewed at any rating."""
    return f"""
WITH d AS (SELECT * FROM product_reviews WHERE product_category = '{category}'),
dense AS (SELECT customer_id FROM d WHERE star_rating >= 4 AND customer_id IS NOT NULL
          GROUP BY customer_id
          HAVING count(DISTINCT product_id) BETWEEN {floor} AND {ceiling})
SELECT DISTINCT product_id FROM d WHERE customer_id IN (SELECT customer_id FROM dense)
"""


def trusted_reviews_sql(category: str) -> str:
    """Reference SQL of trusted reviews with the default density band."""
    return f"""
SELECT * FROM ({dense_reviews_sql(category, settings.DENSE_FLOOR, settings.DENSE_CEILING)}) t
WHERE products_distinct IS NOT NULL AND products_distinct >= 3
  AND purchase_rate > 0.5 AND star_rating > 3
"""


# Reference SQL of dense_products, dense_reviews (both bands), trusted_reviews and
# reviews_for_pairs for the Film_Discs category.
DENSE_PRODUCTS_SQL = dense_products_sql("Film_Discs", 3, 50)
DENSE_PRODUCTS_NARROW_SQL = dense_products_sql("Film_Discs", 9, 10)
DENSE_REVIEWS_SQL = dense_reviews_sql("Film_Discs", 3, 50)
DENSE_REVIEWS_NARROW_SQL = dense_reviews_sql("Film_Discs", 9, 10)
TRUSTED_REVIEWS_SQL = trusted_reviews_sql("Film_Discs")
REVIEWS_FOR_PAIRS_SQL = f"""
WITH pairs AS (SELECT product_id, customer_id FROM ({DENSE_REVIEWS_SQL}) x)
SELECT r.product_id, r.customer_id, {', '.join('r.' + c for c in schemas.REVIEW_PAYLOAD)}
FROM product_reviews r JOIN pairs p
  ON r.product_id = p.product_id AND r.customer_id = p.customer_id
WHERE r.product_category = 'Film_Discs' AND r.star_rating >= 4
"""
