"""Streaming jobs over review files that arrive in several batches, with a restart."""

import tempfile
from pathlib import Path

from interaction_prep import schemas
from interaction_prep.operators.activity import customer_stats
from interaction_prep.sources import tables
from interaction_prep.streaming import jobs
from interaction_prep.streaming.snapshots import FAN_IN, SnapshotTable
from tests import oracle


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder``."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_customer_stats_survive_restart(spark, sf001):
    reviews = tables.reviews_in(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    first, second = reviews.randomSplit([0.5, 0.5], seed=3)
    incoming = f"{work}/incoming"
    _split(first, f"{incoming}/a", 3)
    out, ck = f"{work}/out", f"{work}/ck"
    q = jobs.customer_stats_stream(spark, f"{incoming}/*", out, ck, "Film_Discs", max_files_per_trigger=1)
    q.awaitTermination()
    # The query stopped; more files arrive and it restarts from its checkpoint.
    _split(second, f"{incoming}/b", 4)
    q = jobs.customer_stats_stream(spark, f"{incoming}/*", out, ck, "Film_Discs", max_files_per_trigger=2)
    q.awaitTermination()
    table = SnapshotTable(spark, f"{out}/stats", ["customer_id"])
    assert len(table.versions()) >= 5
    got = table.read().select("customer_id", "products_count", "products_distinct", "pp_counts",
                              "reviews_count", "verified_purchase_count", "purchase_rate")
    want = customer_stats(tables.scan_category(reviews, "Film_Discs"))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)


def test_replayed_batch_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="snapshot-test-")
    table = SnapshotTable(spark, f"{work}/t", ["k"])
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    batch = spark.createDataFrame([("b", 5), ("c", 6)], "k string, v int")
    table.upsert(batch, 1)
    table.upsert(batch, 1)
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 5), ("c", 6)]


def test_review_state_ignores_older_late_changes(spark, sf001):
    updates = tables.review_updates_in(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    newest_first = updates.orderBy(updates.updated_at.desc())
    _split(newest_first, f"{work}/in", 4)
    q = jobs.review_state_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = SnapshotTable(spark, f"{work}/out", ["review_id"]).read()
    oracle.assert_same(got.select("review_id", "update_id", "updated_at", "star_rating", "helpful_votes",
                                  "total_votes", "is_removed"),
                       oracle.duck(sf001), jobs.STREAM_REVIEW_STATE_SQL)


def test_daily_spend_counts_repeated_purchases_once(spark, sf001):
    purchases = tables.purchases_in(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    _split(purchases.unionByName(purchases.limit(300)), f"{work}/in", 5)
    q = jobs.daily_spend_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=2)
    q.awaitTermination()
    got = SnapshotTable(spark, f"{work}/out", ["date"]).read().select("date", "purchases", "spend")
    oracle.assert_same(got, oracle.duck(sf001), jobs.STREAM_DAILY_SPEND_SQL)


def test_category_year_counts_count_redelivered_reviews_once(spark, sf001):
    reviews = tables.reviews_in(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    _split(reviews, f"{work}/in/a", 3)
    out, ck = f"{work}/out", f"{work}/ck"
    q = jobs.category_year_counts_stream(spark, f"{work}/in/*", out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    # A later delivery repeats some reviews already counted.
    _split(reviews.limit(700), f"{work}/in/b", 2)
    q = jobs.category_year_counts_stream(spark, f"{work}/in/*", out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    got = SnapshotTable(spark, out, ["product_category", "review_year"]).read()
    oracle.assert_same(got.select("product_category", "review_year", "reviews"), oracle.duck(sf001),
                       jobs.STREAM_CATEGORY_YEAR_COUNTS_SQL)


def _bytes_in(folder):
    return sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))


def test_small_batches_write_little_into_a_large_table(spark):
    work = tempfile.mkdtemp(prefix="snapshot-test-")
    table = SnapshotTable(spark, f"{work}/t", ["k"])
    table.upsert(spark.range(200_000).selectExpr("id AS k", "xxhash64(id) AS v"), 0)
    large = _bytes_in(table.version_path(0))
    want = {}
    for version in range(1, 7):
        changes = {version: -version, 5: -version, 300_000 + version: version}
        want |= changes
        table.upsert(spark.createDataFrame(list(changes.items()), "k long, v long"), version)
        assert _bytes_in(table.version_path(version)) < large / 50
    now = table.read()
    assert now.count() == 200_006 and {r.k: r.v for r in now.where(now.k.isin(list(want))).collect()} == want
    assert {r.k: r.v for r in table.read(only=spark.createDataFrame([(5,)], "k long")).collect()} == {5: -6}


def test_runs_are_merged_and_replays_change_nothing(spark):
    table = SnapshotTable(spark, f"{tempfile.mkdtemp(prefix='snapshot-test-')}/t", ["k"])
    want = {}
    for version in range(FAN_IN * 2 + 3):
        changes = {None: version, version % 5: version}
        want |= changes
        rows = spark.createDataFrame(list(changes.items()), "k int, v int")
        for _ in range(2 if version % FAN_IN in (0, FAN_IN - 1) else 1):
            table.upsert(rows, version)
        assert len(table.runs()) <= 2 * (FAN_IN - 1)
    assert [level for _, level in table.runs()] == [1, 1, 0, 0, 0]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want.items(), key=str)


def test_null_keys_are_replaced_not_repeated(spark):
    work = tempfile.mkdtemp(prefix="snapshot-test-")
    table = SnapshotTable(spark, f"{work}/t", ["k"])
    for version in range(3):
        table.upsert(spark.createDataFrame([(None, version), ("a", version)], "k string, v int"), version)
    assert {tuple(r) for r in table.read().collect()} == {(None, 2), ("a", 2)} and table.read().count() == 2


def test_times_keep_their_stored_value_in_any_zone(spark, sf0001):
    path = tables.table_path(sf0001, "review_updates", spark)
    stored = dict(spark.read.parquet(path).dtypes)
    streamed = dict(jobs.file_stream(spark, path, schemas.REVIEW_UPDATES).dtypes)
    assert streamed == stored
