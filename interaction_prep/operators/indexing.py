"""Contiguous integer indexes for string keys, numbered in ascending key order.

A window ``row_number()`` without a partition moves every key to one task. Instead the
distinct keys are range-partitioned and sorted in parallel; each key's position inside
its sorted partition plus the number of keys in all earlier partitions is its index.
The sorted partitions are checkpointed before they are counted, because a recomputation
could sample other range boundaries and place keys differently. The counts, one row per
partition, are summed up by Spark and broadcast back to the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep.session import materialize

_INT_MAX = 2**31 - 1


def contiguous_index(
    df: DataFrame, key: str, index_col: str | None = None, index_type: str = "int"
) -> DataFrame:
    """``(index_col, key)`` for the distinct non-NULL keys, numbered 0..n-1 by key order.

    Order is Spark's binary string order (UTF-8 bytes), so ``"10"`` precedes ``"9"``.
    The numbering does not depend on how the input is partitioned.
    """
    return contiguous_indexes({"only": (df, key, index_col or f"{key}_index")}, index_type)["only"]


def contiguous_indexes(
    sources: dict[str, tuple[DataFrame, str, str]], index_type: str = "int"
) -> dict[str, DataFrame]:
    """Several independent numberings computed in one pass.

    ``sources`` maps a name to ``(frame, key column, index column)``. The keys of all
    sources are tagged, range-partitioned and sorted together by (tag, key), and
    checkpointed once; each source is then numbered from 0 in its own key order.
    """
    names = list(sources)
    tagged = None
    for tag, name in enumerate(names):
        frame, key, _ = sources[name]
        part = (
            frame.select(F.lit(tag).alias("_tag"), F.col(key).cast("string").alias("_key"))
            .where(F.col("_key").isNotNull())
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    ranged = (
        tagged.distinct()
        .repartitionByRange(F.col("_tag").asc(), F.col("_key").asc())
        .sortWithinPartitions("_tag", "_key")
        .select(
            "_tag",
            "_key",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    ranged = materialize(ranged)
    # A source's keys stand together within a partition, so one row per partition and source
    # holds all that is needed: the first position there and the keys in earlier partitions.
    earlier = Window.partitionBy("_tag").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_tag", "_part")
        .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    if index_type == "int":
        for row in offsets.groupBy("_tag").agg(F.sum("_n").alias("total")).collect():
            if row["total"] > _INT_MAX + 1:
                raise OverflowError(f"{names[row['_tag']]}: {row['total']} keys do not fit a 32-bit index")
    numbered = ranged.join(F.broadcast(offsets), ["_tag", "_part"]).select(
        "_tag", "_key", (F.col("_before") + F.col("_mid") - F.col("_first")).cast(index_type).alias("_index")
    )
    out = {}
    for tag, name in enumerate(names):
        _, key, index_col = sources[name]
        out[name] = numbered.where(F.col("_tag") == tag).select(
            F.col("_index").alias(index_col), F.col("_key").alias(key)
        )
    return out


def index_sql(source_sql: str, key: str, index_col: str, index_type: str = "INTEGER") -> str:
    """Reference SQL numbering the distinct non-NULL ``key`` values of a query."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {key}) - 1 AS {index_type}) AS {index_col}, {key}
FROM (SELECT DISTINCT {key} FROM ({source_sql}) s WHERE {key} IS NOT NULL) k
"""


# Reference SQL of global_customer_index.
GLOBAL_CUSTOMER_INDEX_SQL = index_sql(
    "SELECT customer_id FROM product_reviews", "customer_id", "customer_index", "BIGINT"
)


def indexed_interactions(
    interactions: DataFrame, customer_index: DataFrame, product_index: DataFrame
) -> DataFrame:
    """Interactions as ``(customer_id_index, product_id_index)``; unindexed keys drop."""
    return (
        interactions.join(customer_index, "customer_id")
        .join(product_index, "product_id")
        .select("customer_id_index", "product_id_index")
    )
