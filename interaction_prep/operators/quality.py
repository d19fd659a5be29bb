"""Data quality of the review feed: validation, exact repeats, repeat reviews and the
merge of later review changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep import schemas

# Validation rules in the order they are checked; a row is labelled with the first it fails.
def validation_rules() -> list[tuple[str, F.Column]]:
    return [
        ("null_customer", F.col("customer_id").isNull()),
        ("null_product", F.col("product_id").isNull()),
        ("null_category", F.col("product_category").isNull()),
        ("bad_rating", F.col("star_rating").isNull() | ~F.col("star_rating").between(1, 5)),
        (
            "bad_verified",
            F.col("verified_purchase").isNull() | ~F.col("verified_purchase").isin("Y", "N"),
        ),
    ]


def failed_rule() -> F.Column:
    """The name of the first rule a row fails, NULL for a valid row."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(validation_rules()):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def label_reviews(reviews: DataFrame) -> DataFrame:
    """All raw columns plus ``reason``; text is compared exactly, so ``y`` and ``Y `` fail."""
    schemas.conform(reviews, schemas.REVIEWS, "product_reviews")
    return reviews.withColumn("reason", failed_rule())


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """``(review_id, reason)`` for every row, repeats kept."""
    return label_reviews(reviews).select("review_id", "reason")


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review: rows with equal ``review_id`` are copies of one another."""
    return reviews.dropDuplicates(["review_id"])


def review_duplicates_report(reviews: DataFrame) -> DataFrame:
    """Reviews delivered more than once, with their number of copies."""
    return (
        reviews.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """Customer and product pairs reviewed under at least two distinct review ids."""
    return (
        reviews.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count_distinct("review_id").alias("reviews"))
        .where(F.col("reviews") >= 2)
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest change of each review: greatest ``updated_at``, then ``update_id``.

    ``max`` over a struct is an ordinary aggregate, so each task reduces its rows before
    the shuffle and a review with thousands of changes sends one row per task.
    """
    latest = F.max(
        F.struct(
            "updated_at", "update_id", "star_rating", "helpful_votes", "total_votes", "is_removed"
        )
    )
    return updates.groupBy("review_id").agg(latest.alias("u")).select("review_id", "u.*")


def apply_latest(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Reviews with each review's latest change applied (``latest_updates`` output).

    A removed review drops; otherwise the change's rating (NULL included) and votes
    replace the review's. Reviews without a change are unchanged.
    """
    changes = latest.select(
        "review_id",
        F.col("star_rating").alias("_rating"),
        F.col("helpful_votes").alias("_helpful"),
        F.col("total_votes").alias("_total"),
        F.col("is_removed").alias("_removed"),
        F.lit(True).alias("_changed"),
    )
    merged = base.join(changes, "review_id", "left").where(
        F.col("_removed").isNull() | ~F.col("_removed")
    )
    changed = F.col("_changed").isNotNull()
    replaced = {
        "star_rating": F.when(changed, F.col("_rating")).otherwise(F.col("star_rating")),
        "helpful_votes": F.when(changed, F.col("_helpful")).otherwise(F.col("helpful_votes")),
        "total_votes": F.when(changed, F.col("_total")).otherwise(F.col("total_votes")),
    }
    return merged.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in base.columns]
    )


def apply_review_updates(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicated reviews with each review's latest change applied; removed reviews drop.

    Only the latest change per review counts, and "latest" is a maximum, so applying the
    same changes again, or in batches in any order, gives the same table.
    """
    return apply_latest(dedupe_reviews(reviews), latest_updates(updates))


# Reference SQL (DuckDB) of the quality queries.
VALIDATE_REVIEWS_SQL = """
SELECT review_id,
  CASE WHEN customer_id IS NULL THEN 'null_customer'
       WHEN product_id IS NULL THEN 'null_product'
       WHEN product_category IS NULL THEN 'null_category'
       WHEN star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
       WHEN verified_purchase IS NULL OR verified_purchase NOT IN ('Y', 'N') THEN 'bad_verified'
  END AS reason
FROM product_reviews
"""

DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM product_reviews"

REVIEW_DUPLICATES_REPORT_SQL = """
SELECT review_id, count(*) AS copies FROM product_reviews GROUP BY review_id HAVING count(*) > 1
"""

REPEAT_REVIEWS_SQL = """
SELECT customer_id, product_id, count(DISTINCT review_id) AS reviews FROM product_reviews
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT review_id) >= 2
"""

APPLY_REVIEW_UPDATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM product_reviews),
u AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id
                                     ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM review_updates) x WHERE rn = 1)
SELECT r.review_id, r.marketplace, r.customer_id, r.product_id, r.product_parent,
       r.product_title, r.product_category,
       CASE WHEN u.review_id IS NULL THEN r.star_rating ELSE u.star_rating END AS star_rating,
       CASE WHEN u.review_id IS NULL THEN r.helpful_votes ELSE u.helpful_votes END AS helpful_votes,
       CASE WHEN u.review_id IS NULL THEN r.total_votes ELSE u.total_votes END AS total_votes,
       r.vine, r.verified_purchase, r.review_headline, r.review_body, r.review_date, r.year
FROM r LEFT JOIN u ON r.review_id = u.review_id
WHERE u.review_id IS NULL OR NOT u.is_removed
"""
