"""A keyed result table kept as runs of changed rows.

Version ``v`` of the table is written by micro-batch ``v``, which adds one run: the rows it changed.
A reader takes the newest row of every key. So that it never meets many runs, each ``FAN_IN`` runs
of one level are merged into a run of the next level. A row is therefore written again only once
per level, and the bytes a batch writes do not grow with the table.

Once a run is in place, the commit log (``_commits``, a folder Spark's readers skip) gets a record
of the runs that make up the version, and only recorded versions are ever read. A replayed batch
(after a restart) writes the same run again, from the same earlier ones.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_IN = 8
_PREFIX = "version="
_RECORD = "version long, runs array<struct<version: long, level: int>>"


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.log = posixpath.join(self.path, "_commits")

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log)
        except AnalysisException:
            return None

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        log = self._records()
        return [] if log is None else [r[0] for r in log.select("version").distinct().orderBy("version").collect()]

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """``(version, level)`` of the runs of the newest version (older than ``before``), oldest first."""
        log = self._records()
        if log is None:
            return []
        if before is not None:
            log = log.where(F.col("version") < before)
        newest = log.agg(F.max_by("runs", "version")).first()[0]
        return [(r["version"], r["level"]) for r in newest or []]

    def version_path(self, version: int) -> str:
        return posixpath.join(self.path, f"{_PREFIX}{version:012d}")

    def _newest_rows(self, runs: list[DataFrame]) -> DataFrame:
        """The row of every key from the last of ``runs`` that has it."""
        if len(runs) == 1:
            return runs[0]
        columns = runs[0].columns
        values = [c for c in columns if c not in self.keys]
        numbered = [run.select(*columns, F.lit(i).alias("_run")) for i, run in enumerate(runs)]
        newest = reduce(DataFrame.unionByName, numbered).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "_run"), "_run").alias("_row")
        )
        return newest.select(*(c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in columns))

    def read(self, only: DataFrame | None = None) -> DataFrame | None:
        """The newest committed version, or None.

        ``only`` holds values of one or more key columns; rows with other values are left out
        before runs are merged. NULL is a value like any other.
        """
        runs = [self.spark.read.parquet(self.version_path(v)) for v, _ in self.runs()]
        if not runs:
            return None
        if only is not None:
            wanted = only.select(*(F.col(k).alias(f"_only_{k}") for k in only.columns))
            same = [F.col(k).eqNullSafe(F.col(f"_only_{k}")) for k in only.columns]
            runs = [run.join(wanted, same, "left_semi") for run in runs]
        return self._newest_rows(runs)

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Commit ``version``: the version before with ``updates`` in place of rows of equal key.

        ``updates`` holds each key once.
        """
        runs = self.runs(before=version)
        kept, level = len(runs), 0
        while kept >= FAN_IN - 1 and all(of == level for _, of in runs[kept - FAN_IN + 1 : kept]):
            kept, level = kept - FAN_IN + 1, level + 1
        merged = [self.spark.read.parquet(self.version_path(v)) for v, _ in runs[kept:]]
        self._newest_rows([*merged, updates]).write.mode("overwrite").parquet(self.version_path(version))
        record = self.spark.createDataFrame([(version, [*runs[:kept], (version, level)])], _RECORD)
        record.coalesce(1).write.mode("append").parquet(self.log)
