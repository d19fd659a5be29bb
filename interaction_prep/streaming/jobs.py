"""Streaming jobs: customer stats, latest review state, daily spend, category-year counts.

Each job reads a table as a stream of Parquet files, keeps its incremental state in the
state store under ``checkpoint``, and upserts the changed keys of every micro-batch into
a ``SnapshotTable`` at ``output``. Restarting with the same checkpoint resumes after the
last committed batch: files are neither skipped nor counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from interaction_prep import schemas, settings
from interaction_prep.operators.activity import positive_reviews
from interaction_prep.session import materialize
from interaction_prep.sources.tables import category_is
from interaction_prep.streaming.snapshots import SnapshotTable


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, a glob or a single file).

    Columns have the types of the files already there, so a time stored without a zone stays as it is.
    """
    try:
        found = {f.name: f for f in spark.read.parquet(path).schema}
    except AnalysisException:  # no file has arrived yet
        found = {}
    reader = spark.readStream.schema(StructType([found.get(f.name, f) for f in schema]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, name = posixpath.split(path.rstrip("/"))
    if name and not any(ch in name for ch in "*?[{"):
        # A one-character class turns the last segment into a pattern that matches itself;
        # a file stream needs that when the table is a single file, and it also reads a
        # folder of part files.
        return reader.option("basePath", parent).parquet(posixpath.join(parent, name[:-1] + f"[{name[-1]}]"))
    return reader.parquet(path)


def _run(
    changes: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    after_upsert=None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        table.upsert(batch, batch_id)
        if after_upsert is not None:
            after_upsert(batch, batch_id)

    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def customer_stats_stream(
    spark: SparkSession,
    reviews_path: str,
    output: str,
    checkpoint: str,
    category: str = settings.DEFAULT_CATEGORY,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain one category's customer stats as review files arrive.

    The state store keeps counts per (customer, product, parent) triple, from which all
    six stats follow: distinct products and parents are the distinct triples' keys. The
    triples are upserted into ``output/triples``; the customers a batch touched are then
    re-profiled and upserted into ``output/stats``.
    """
    rows = file_stream(spark, reviews_path, schemas.REVIEWS, max_files_per_trigger)
    triples = (
        positive_reviews(rows.where(category_is(category)))
        .groupBy("customer_id", "product_id", "product_parent")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("review_id").alias("reviews"),
            F.count_if(F.col("verified_purchase") == settings.VERIFIED_FLAG).alias("verified"),
        )
    )
    triple_table = SnapshotTable(spark, posixpath.join(output, "triples"), ["customer_id", "product_id", "product_parent"])
    stats_table = SnapshotTable(spark, posixpath.join(output, "stats"), ["customer_id"])

    def refresh_stats(batch: DataFrame, batch_id: int) -> None:
        affected = triple_table.read(only=batch.select("customer_id").distinct())
        stats_table.upsert(stats_from_triples(affected), batch_id)

    return _run(triples, triple_table, checkpoint, refresh_stats, available_now)


def stats_from_triples(triples: DataFrame) -> DataFrame:
    """The six customer stats from per-(customer, product, parent) counts."""
    stats = triples.groupBy("customer_id").agg(
        F.sum(F.when(F.col("product_id").isNotNull(), F.col("rows")).otherwise(0)).alias("products_count"),
        F.count_distinct("product_id").alias("products_distinct"),
        F.count_distinct("product_parent").alias("pp_counts"),
        F.sum("reviews").alias("reviews_count"),
        F.sum("verified").alias("verified_purchase_count"),
    )
    return stats.withColumn(
        "purchase_rate",
        F.try_divide(F.col("verified_purchase_count"), F.col("reviews_count")).cast("float"),
    )


def review_state_stream(
    spark: SparkSession,
    updates_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest change of every review: greatest ``updated_at``, then ``update_id``.

    The state store holds the running maximum per review, so an older change arriving
    later can never replace a newer one. Removed reviews stay, flagged.
    """
    rows = file_stream(spark, updates_path, schemas.REVIEW_UPDATES, max_files_per_trigger)
    latest = (
        rows.groupBy("review_id")
        .agg(
            F.max(
                F.struct(
                    "updated_at", "update_id", "star_rating", "helpful_votes", "total_votes", "is_removed"
                )
            ).alias("u")
        )
        .select(
            "review_id",
            "u.update_id",
            "u.updated_at",
            "u.star_rating",
            "u.helpful_votes",
            "u.total_votes",
            "u.is_removed",
        )
    )
    return _run(latest, SnapshotTable(spark, output, ["review_id"]), checkpoint, available_now=available_now)


def daily_spend_stream(
    spark: SparkSession,
    purchases_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Purchases and spend per purchase date; a purchase delivered twice counts once.

    No watermark: rows may arrive in any order and late rows must still count, so the
    state keeps every purchase id it has seen.
    """
    rows = file_stream(spark, purchases_path, schemas.PURCHASES, max_files_per_trigger)
    daily = (
        rows.dropDuplicates(["purchase_id"])
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("spend"))
    )
    return _run(daily, SnapshotTable(spark, output, ["date"]), checkpoint, available_now=available_now)


def category_year_counts_stream(
    spark: SparkSession,
    reviews_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct reviews per category and review year; a review delivered again counts once."""
    rows = file_stream(spark, reviews_path, schemas.REVIEWS, max_files_per_trigger)
    counts = (
        rows.where(F.col("product_category").isNotNull() & F.col("review_id").isNotNull())
        .dropDuplicates(["review_id"])
        .groupBy("product_category", F.year("review_date").alias("review_year"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return _run(
        counts,
        SnapshotTable(spark, output, ["product_category", "review_year"]),
        checkpoint,
        available_now=available_now,
    )


# Reference SQL (DuckDB) of the final results once every file has been processed.
STREAM_REVIEW_STATE_SQL = """
SELECT review_id, update_id, updated_at, star_rating, helpful_votes, total_votes, is_removed
FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                   ORDER BY updated_at DESC, update_id DESC) AS rn
      FROM review_updates) u
WHERE rn = 1
"""

STREAM_DAILY_SPEND_SQL = """
SELECT date, count(*) AS purchases, CAST(sum(price) AS BIGINT) AS spend
FROM (SELECT DISTINCT * FROM purchase_history) p GROUP BY date
"""

STREAM_CATEGORY_YEAR_COUNTS_SQL = """
SELECT product_category, CAST(year(review_date) AS INTEGER) AS review_year,
       count(DISTINCT review_id) AS reviews
FROM product_reviews WHERE product_category IS NOT NULL AND review_id IS NOT NULL
GROUP BY 1, 2
"""
