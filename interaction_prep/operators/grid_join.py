"""An equi-join whose output per key is a product of two groups, cut into equal cells.

Spark splits a skewed join partition by the bytes that enter it. Where a key matches n rows
with m rows, the work is n x m, so a popular key can fill one task although its input is small.
Here each key's rows are dealt to blocks of about ``block`` rows on either side, and every pair
of blocks is a join key of its own: no task gets more than a few cells' worth of pairs, at the
price of copying a row once per block of the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.session import materialize

BLOCK_ROWS = 1024


def grid_join(left: DataFrame, right: DataFrame, key: str, block: int = BLOCK_ROWS) -> DataFrame:
    """``left`` joined with ``right`` on ``key``; other column names must differ.

    NULL keys match nothing. Rows are dealt by a hash of all their columns, so equal rows share
    a block; the sides should hold few repeated rows.
    """
    # One row per key that both sides hold, with the number of blocks on either side.
    counts = (
        left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_m")), key)
        .select(
            key,
            F.ceil(F.col("_n") / block).cast("int").alias("_rows"),
            F.ceil(F.col("_m") / block).cast("int").alias("_cols"),
        )
    )
    counts = materialize(counts)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(*side.columns), F.col(own)).cast("int")
        every = F.sequence(F.lit(0), F.col(other) - 1)
        return side.join(counts, key).select(*side.columns, mine.alias(own), F.explode(every).alias(other))

    return dealt(left, "_rows", "_cols").join(
        dealt(right, "_cols", "_rows"), [key, "_rows", "_cols"]
    ).drop("_rows", "_cols")
