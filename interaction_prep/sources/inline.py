"""Small tables typed in by hand, such as reference fixtures or lookup lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inline_table(
    spark: SparkSession, rows: list[tuple], columns: list[str], date_columns: tuple[str, ...] = ()
) -> DataFrame:
    """A DataFrame from Python tuples; ``date_columns`` hold ISO ``YYYY-MM-DD`` strings.

    Dates are converted with ``try_cast``, so a malformed date becomes NULL instead of
    failing the job.
    """
    df = spark.createDataFrame(rows, columns)
    for c in date_columns:
        df = df.withColumn(c, F.col(c).try_cast("date"))
    return df
