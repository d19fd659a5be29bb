"""Checkpointed intermediate results."""

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from interaction_prep.llm.blocks import keep_partitioned
from interaction_prep.session import DROP_SHUFFLES, materialize


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_shuffle_files_go_once_the_rows_are_written(spark):
    before = _shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    # They stay referenced here, so no garbage collection can remove the files.
    kept = [materialize(counts), keep_partitioned(counts, "k")]
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(DROP_SHUFFLES) == "false"
    want = sorted(counts.collect())
    assert all(sorted(rows.collect()) == want for rows in kept)


def test_checkpoints_in_parallel_leave_the_session_as_it_was(spark):
    before = spark.conf.get(DROP_SHUFFLES)
    sizes = [10, 1_000_000, 2_000_000, 4_000_000]
    with ThreadPoolExecutor(len(sizes)) as pool:
        kept = list(pool.map(lambda n: materialize(spark.range(n).groupBy("id").count()), sizes))
    assert [rows.count() for rows in kept] == sizes
    assert spark.conf.get(DROP_SHUFFLES) == before


def test_other_jobs_keep_their_setting_while_a_checkpoint_runs(spark, monkeypatch):
    before, seen, frame = spark.conf.get(DROP_SHUFFLES), [], type(spark.range(1))
    run = frame.checkpoint

    def checkpoint(self, eager=True):
        seen.append(spark.conf.get(DROP_SHUFFLES))
        return run(self, eager)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    assert materialize(spark.range(3)).count() == 3
    assert seen == [before]


def test_rows_kept_by_key_are_not_moved_again(spark, capsys):
    left, right = (keep_partitioned(spark.range(100).withColumn(name, F.lit(1)), "id") for name in "ab")
    joined = left.hint("merge").join(right, "id")
    joined.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert joined.count() == 100
