"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Iterative and numbering operators materialise intermediate results with a reliable
``checkpoint()``, which writes to the folder the cluster names in ``spark.checkpoint.dir``.
A session without that setting only gets a folder of its own when it runs in local mode;
on a cluster the caller must name a shared folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


# Settings the operators are designed around, for the caller's session builder. Adaptive
# execution re-plans joins on measured sizes (broadcasting only what the size check
# admits) and splits skewed join partitions; the UTC zone keeps dates independent of the
# machine; the cleaner deletes checkpoint files once nothing refers to them any more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_planning = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="interaction-prep-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame that reads it back.

    This cuts the lineage, so a lost executor never forces a recomputation of the steps
    before it, and it pins down results whose recomputation could differ (sampled range
    boundaries, partition ids). Nothing reads the job's shuffle files again, so Spark drops them as
    soon as the rows are written, not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Spark reads the setting when it makes a plan. Jobs in other threads share the session, so it is
    # set for that moment only, by one thread at a time.
    with _planning:
        before = spark.conf.get(DROP_SHUFFLES, "false")
        spark.conf.set(DROP_SHUFFLES, "true")
        try:
            # A plan of its own: ``df`` may have run before, or run again, with its own shuffle files.
            own = df.select("*")
        finally:
            spark.conf.set(DROP_SHUFFLES, before)
    return own.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, inside the session's checkpoint folder.

    The checkpoint folder is shared by all executors, so job outputs written here are
    readable everywhere; every call returns a fresh folder.
    """
    import posixpath
    import uuid

    return posixpath.join(ensure_checkpoint_dir(spark), "runs", f"{name}-{uuid.uuid4().hex}")


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A scratch folder for files that only the block needs; it is removed when the block ends."""
    folder = scratch_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
