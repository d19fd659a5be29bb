"""Every state a review has had, with the time span in which it held."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep.operators.quality import dedupe_reviews
from interaction_prep.session import materialize

STATE = ["star_rating", "helpful_votes", "total_votes", "is_removed"]


def review_history(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """``(review_id, version, ...state, valid_from, valid_to)``: one row per state of each review.

    Version 0 is the review as written. Each change starts a new version; of changes at the same
    moment only the one with the greatest ``update_id`` counts. The first version has no
    ``valid_from`` and the last one no ``valid_to``. Changes of unknown reviews are left out.

    Changes are numbered within a day, and the days of a review in a table of their own, so a
    review with very many changes is never sorted whole by one task.
    """
    written = materialize(
        dedupe_reviews(reviews.select("review_id", *STATE[:3])).withColumn("is_removed", F.lit(False))
    )
    changes = (
        updates.groupBy("review_id", "updated_at")
        .agg(F.max(F.struct("update_id", *STATE)).alias("state"))
        .select("review_id", "updated_at", *(F.col(f"state.{c}") for c in STATE))
        .join(written.select("review_id"), "review_id", "left_semi")
        .withColumn("_day", F.to_date("updated_at"))
    )
    within_day = Window.partitionBy("review_id", "_day").orderBy("updated_at")
    changes = materialize(
        changes.withColumns(
            {"_place": F.row_number().over(within_day), "_next": F.lead("updated_at").over(within_day)}
        )
    )
    by_day = Window.partitionBy("review_id").orderBy("_day")
    days = (
        changes.groupBy("review_id", "_day")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("updated_at").alias("_first"))
        .withColumns(
            {
                "_before": F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                "_next_day": F.lead("_first").over(by_day),
            }
        )
    )
    days = materialize(days)
    later = changes.join(days, ["review_id", "_day"]).select(
        "review_id",
        (F.col("_before") + F.col("_place")).cast("int").alias("version"),
        *STATE,
        F.col("updated_at").alias("valid_from"),
        F.coalesce("_next", "_next_day").alias("valid_to"),
    )
    first_change = days.where("_before = 0").select("review_id", F.col("_first").alias("valid_to"))
    moment = updates.schema["updated_at"].dataType
    first = written.join(first_change, "review_id", "left").select(
        "review_id", F.lit(0).alias("version"), *STATE, F.lit(None).cast(moment).alias("valid_from"), "valid_to"
    )
    return first.unionByName(later)


def reviews_as_of(history: DataFrame, moment: datetime | Column) -> DataFrame:
    """The state of every review at ``moment``; reviews removed by then are left out.

    A change counts from its own moment on.
    """
    at = moment if isinstance(moment, Column) else F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    ended = F.col("valid_to").isNotNull() & (F.col("valid_to") <= at)
    return history.where(begun & ~ended & ~F.col("is_removed"))


# Reference SQL (DuckDB) of review_history.
REVIEW_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT review_id, star_rating, helpful_votes, total_votes FROM product_reviews),
u AS (SELECT * FROM review_updates WHERE review_id IN (SELECT review_id FROM r)
      QUALIFY row_number() OVER (PARTITION BY review_id, updated_at ORDER BY update_id DESC) = 1),
s AS (SELECT review_id, star_rating, helpful_votes, total_votes, false AS is_removed,
             NULL::TIMESTAMP AS valid_from FROM r
      UNION ALL
      SELECT review_id, star_rating, helpful_votes, total_votes, is_removed, updated_at FROM u)
SELECT review_id, CAST(row_number() OVER w - 1 AS INTEGER) AS version, star_rating, helpful_votes,
       total_votes, is_removed, valid_from, lead(valid_from) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY review_id ORDER BY valid_from NULLS FIRST)
"""
