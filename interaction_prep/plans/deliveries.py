"""A review store split by category that grows by deliveries, each review kept once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from interaction_prep import schemas
from interaction_prep.operators.quality import dedupe_reviews
from interaction_prep.session import materialize


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored reviews in their declared column order, or None if nothing is stored yet."""
    try:
        found = spark.read.schema(schemas.REVIEWS).parquet(store)
    except AnalysisException:
        return None
    return found.select(schemas.REVIEWS.names)


def unknown_reviews(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """One row for each ``review_id`` of ``delivery`` that is not in ``stored``.

    Only the id column of the store is read. It first meets the ids of the delivery, so a small
    delivery is broadcast and the store need not be shuffled.
    """
    ids = delivery.select("review_id").distinct()
    known = stored.select("review_id").join(ids, "review_id", "left_semi")
    return dedupe_reviews(delivery).join(known, "review_id", "left_anti")


def add_review_delivery(spark: SparkSession, delivery: DataFrame, store: str) -> str:
    """Add the reviews of ``delivery`` that the store lacks; returns the folder ``store``.

    A review is stored once, under its category (``product_category=<name>/``, where the category
    filter of later jobs finds it), and stays as it was first stored. Only categories with new
    reviews get new files, nothing is rewritten. Adding a delivery again, in pieces or after a stop
    half-way therefore ends with the same reviews. Reviews without a category have a folder of their
    own; a blank category name counts as none, since folder names cannot tell the two apart.
    """
    delivery = schemas.conform(delivery, schemas.REVIEWS, "delivery").select(schemas.REVIEWS.names)
    stored = read_store(spark, store)
    new = dedupe_reviews(delivery) if stored is None else materialize(unknown_reviews(delivery, stored))
    # Rows of a category go to few files, those of a large one to several.
    new.hint("rebalance", "product_category").write.mode("append").partitionBy("product_category").parquet(store)
    return store


# Reference SQL (DuckDB) of the stored reviews once club_reviews has been added to product_reviews.
ADD_REVIEW_DELIVERY_SQL = """
SELECT DISTINCT * FROM product_reviews
UNION ALL
SELECT DISTINCT * FROM club_reviews c
WHERE NOT EXISTS (SELECT 1 FROM product_reviews p WHERE p.review_id = c.review_id)
"""
