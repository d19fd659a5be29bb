"""Bring a category's stored dense reviews up to date with review changes.

A change reaches further than its own review: the customer's stats move, the customer may become
dense or cease to be, and with that the products they reviewed gain or lose their place. Only
those customers and products are worked out anew; all other stored rows are taken over.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep import schemas, settings
from interaction_prep.operators.activity import customer_stats, dense_customers
from interaction_prep.operators.density import attach_stats, dense_products, dense_reviews_from
from interaction_prep.operators.quality import apply_latest, dedupe_reviews, latest_updates
from interaction_prep.plans.densify import densify
from interaction_prep.plans.layout import dense_path
from interaction_prep.session import materialize
from interaction_prep.sources.sinks import write_parquet
from interaction_prep.sources.tables import scan_category


class Refreshed(NamedTuple):
    dense: DataFrame
    changes: DataFrame


def _not_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    return rows.join(keys, column, "left_anti")


def refresh(
    stored: DataFrame,
    reviews: DataFrame,
    latest: DataFrame,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> Refreshed:
    """The dense reviews after the changes ``latest``, and how they differ from ``stored``.

    ``reviews`` are one category's reviews as first written, each once; ``stored`` are the dense
    reviews made from them with none, some or all of the changes in ``latest`` (``latest_updates``
    output) applied. ``changes`` has ``review_id``, ``customer_id``, ``product_id`` and ``change``
    (added, removed or changed).
    """
    current = apply_latest(reviews, latest)
    touched = materialize(
        reviews.select("review_id", "customer_id", "product_id").join(latest.select("review_id"), "review_id", "left_semi")
    )
    customers = materialize(touched.select("customer_id").where("customer_id IS NOT NULL").distinct())

    # Every dense customer has a stored row that carries their stats.
    stats = ["customer_id", *schemas.CUSTOMER_STATS_COLUMNS]
    was_dense = materialize(stored.where("products_distinct IS NOT NULL").select(stats).distinct())
    of_touched = current.join(customers, "customer_id", "left_semi")
    now_dense = materialize(dense_customers(customer_stats(of_touched), floor, ceiling).select(stats))
    dense = materialize(_not_in(was_dense, customers, "customer_id").unionByName(now_dense))

    before = was_dense.join(customers, "customer_id", "left_semi").select("customer_id")
    flipped = _not_in(before, now_dense, "customer_id").unionByName(_not_in(now_dense.select("customer_id"), before, "customer_id"))
    products = materialize(
        touched.select("product_id")
        .unionByName(reviews.join(materialize(flipped), "customer_id", "left_semi").select("product_id"))
        .where("product_id IS NOT NULL")
        .distinct()
    )

    of_products = current.join(products, "product_id", "left_semi")
    rebuilt = dense_reviews_from(of_products, dense, materialize(dense_products(of_products, dense)))
    elsewhere = _not_in(stored, products, "product_id")
    restated = attach_stats(
        elsewhere.join(customers, "customer_id", "left_semi").drop(*schemas.CUSTOMER_STATS_COLUMNS), now_dense
    ).select(stored.columns)
    new = materialize(rebuilt.unionByName(restated))
    result = _not_in(elsewhere, customers, "customer_id").unionByName(new)

    old = stored.join(products, "product_id", "left_semi").unionByName(elsewhere.join(customers, "customer_id", "left_semi"))
    return Refreshed(result, differences(old, new))


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(review_id, customer_id, product_id, change)`` of the reviews that differ between two tables."""
    columns = old.columns
    a = old.select("review_id", F.struct(columns).alias("_old"))
    b = new.select("review_id", F.struct(columns).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    row = F.coalesce("_new", "_old")
    return (
        a.join(b, "review_id", "full")
        .where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select("review_id", row["customer_id"].alias("customer_id"), row["product_id"].alias("product_id"), change.alias("change"))
    )


def refresh_dense_reviews(
    spark: SparkSession,
    reviews: DataFrame,
    updates: DataFrame,
    output_root: str,
    category: str = settings.DEFAULT_CATEGORY,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> DataFrame:
    """Refresh the dense reviews that the densify job stored under ``output_root``; returns the changes.

    ``updates`` holds all changes so far; those already applied make no difference, so a rerun
    leaves the stored reviews as they are. Where none are stored, or a stop left none, they are first
    built from ``reviews`` without any change.
    """
    path = dense_path(output_root, category)
    unique = dedupe_reviews(reviews)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        stored = spark.read.parquet(write_parquet(densify(unique, category, floor, ceiling), path))
    own = materialize(scan_category(unique, category))
    dense, changes = refresh(stored, own, latest_updates(updates), floor, ceiling)
    # Both are kept elsewhere before the folder they were read from is replaced.
    dense, changes = materialize(dense), materialize(changes)
    if not changes.isEmpty():
        write_parquet(dense, path)
    return changes
