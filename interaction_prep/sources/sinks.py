"""Writers. Every job output replaces what an earlier run left at the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing earlier output there.

    Spark's commit protocol publishes the files only when every task has succeeded, so a
    job stopped half-way leaves no partial result that a rerun would build upon; the rerun
    replaces the folder and yields the same output.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
