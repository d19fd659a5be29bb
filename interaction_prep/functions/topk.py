"""Top-k rows per group without sorting a whole hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    spread_cols: list[str] | None = None,
    spread: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    ``order`` must be a total order within a group. When ``spread_cols`` is given, each
    group is first cut into ``spread`` slices by a hash of those columns and each slice
    keeps its own top ``k``; the final ranking then sorts at most ``k * spread`` rows per
    group, so one very large group never has to be sorted whole by one task.
    """
    if spread_cols:
        slice_id = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(spread))
        df = df.withColumn("_slice", slice_id)
        local = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
        df = df.withColumn("_local", F.row_number().over(local)).where(
            F.col("_local") <= k
        ).drop("_local", "_slice")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
