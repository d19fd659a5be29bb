"""Deliveries, review history and refreshed dense reviews on made-up reviews with many changes."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from interaction_prep import catalog, schemas
from interaction_prep.operators.density import dense_reviews_for_bands
from interaction_prep.operators.quality import apply_review_updates, dedupe_reviews
from interaction_prep.operators.review_states import review_history, reviews_as_of
from interaction_prep.plans.deliveries import add_review_delivery, read_store
from interaction_prep.plans import densify as densify_plan
from interaction_prep.plans.densify import densify, densify_categories
from interaction_prep.plans.layout import dense_path
from interaction_prep.plans.refresh import refresh_dense_reviews
from interaction_prep.sources import tables
from interaction_prep.sources.sinks import write_parquet
from tests import oracle
from tests.fixtures import reviews_df


def _reviews(seed: int, n: int = 400, first: int = 0) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for i in range(first, first + n):
        product = draw.choice([None, *(f"p{k}" for k in range(40))])
        customer = draw.choice([None, "bot", "bot", *(f"c{k}" for k in range(60))])
        rows.append(
            (
                f"R{i:05d}", "US", customer, product, f"f{product}", "title", draw.choice(["A", "A", "B", None]),
                draw.choice([None, 1, 3, 4, 5, 5, 5]), draw.randint(0, 3), 3, "N", draw.choice("YYN"), "headline",
                "", dt.date(2015, 1, draw.randint(1, 28)), 2015,
            )
        )
    return rows + rows[:20]


def _updates(spark, seed: int, n: int = 150, first: int = 0):
    draw = random.Random(seed)
    rows = [
        (
            i, f"R{min(int(draw.expovariate(0.02)), 420):05d}", dt.datetime(2016, 1, draw.randint(1, 9), draw.choice([0, 12])),
            draw.choice([None, 1, 2, 5, 5]), draw.randint(0, 9), 9, draw.random() < 0.2,
        )
        for i in range(first, first + n)
    ]
    return spark.createDataFrame(rows, schemas.REVIEW_UPDATES)


def _rows(df):
    return oracle.rows_of_spark(df.select(sorted(df.columns)))


def test_deliveries_in_any_pieces_and_order(spark, tmp_path):
    stored, delivery = reviews_df(spark, _reviews(1)), reviews_df(spark, _reviews(2, first=350))
    conflicts = delivery.join(stored.select("review_id"), "review_id", "left_semi")
    assert conflicts.count() > 0
    pieces = [delivery.where(F.pmod(F.xxhash64("review_id"), F.lit(3)) == i) for i in range(3)]
    want = _rows(dedupe_reviews(stored).unionByName(dedupe_reviews(delivery).join(stored, "review_id", "left_anti")))
    for name, parts in {"whole": [delivery, delivery], "pieces": pieces, "back": [*pieces[::-1], pieces[1]]}.items():
        store = str(tmp_path / name)
        for part in (stored, *parts):
            add_review_delivery(spark, part, store)
        assert _rows(read_store(spark, store)) == want
        assert {f"product_category={c}" for c in ("A", "B", "__HIVE_DEFAULT_PARTITION__")} <= set(os.listdir(store))


def test_delivery_touches_only_its_categories(spark, tmp_path):
    store = str(tmp_path / "store")
    add_review_delivery(spark, reviews_df(spark, _reviews(1)), store)
    files = lambda category: {f for f in os.listdir(f"{store}/product_category={category}") if f.endswith(".parquet")}
    before = {c: files(c) for c in "AB"}
    new = reviews_df(spark, _reviews(3, first=1000)).where("product_category = 'B'")
    add_review_delivery(spark, new, store)
    assert files("A") == before["A"] and files("B") > before["B"]
    # The stored table is what the other jobs read, pruned to one folder.
    found = tables.scan_category(tables.read_reviews(spark, store), "B")
    assert found.count() == read_store(spark, store).where("product_category = 'B'").count() > new.count()
    assert "PartitionFilters: [isnotnull(product_category" in found._jdf.queryExecution().toString()


def test_delivery_after_a_stop_half_way(spark, tmp_path):
    """A stop while files are published leaves only some categories of the delivery."""
    store, delivery = str(tmp_path / "store"), reviews_df(spark, _reviews(2, first=350))
    add_review_delivery(spark, reviews_df(spark, _reviews(1)), store)
    add_review_delivery(spark, delivery.where("product_category = 'A'"), store)
    add_review_delivery(spark, delivery, store)
    assert read_store(spark, store).count() == 750
    assert read_store(spark, store).select("review_id").distinct().count() == 750


def test_history_leads_to_the_current_reviews(spark):
    reviews, updates = reviews_df(spark, _reviews(1)), _updates(spark, 5)
    history = review_history(reviews, updates)
    columns = ["review_id", "star_rating", "helpful_votes", "total_votes"]
    current = apply_review_updates(reviews, updates).select(columns)
    assert _rows(history.where("valid_to IS NULL AND NOT is_removed").select(columns)) == _rows(current)
    for day in (1, 4, 9):
        moment = dt.datetime(2016, 1, day, 12)
        then = apply_review_updates(reviews, updates.where(F.col("updated_at") <= F.lit(moment)))
        assert _rows(reviews_as_of(history, moment).select(columns)) == _rows(then.select(columns))
    assert history.where("version > 3").count() > 0


@pytest.mark.parametrize("floor, ceiling", [(3, 50), (2, 4)])
def test_refreshed_dense_reviews_equal_a_rebuild(spark, tmp_path, floor, ceiling):
    reviews, root = reviews_df(spark, _reviews(1)), str(tmp_path)
    kinds = set()
    updates = _updates(spark, 6, 30)
    for step in range(3):
        before = densify(dedupe_reviews(reviews), "A", floor, ceiling) if step == 0 else spark.createDataFrame(kept, before.schema)
        changes = refresh_dense_reviews(spark, reviews, updates, root, "A", floor, ceiling)
        stored = spark.read.parquet(dense_path(root, "A"))
        assert _rows(stored) == _rows(densify(apply_review_updates(reviews, updates), "A", floor, ceiling))
        # The old rows with these changes made are the new rows.
        found = {r.review_id: r.change for r in changes.collect()}
        old, new = ({r.review_id: r for r in df.collect()} for df in (before, stored))
        want = {i: "removed" for i in old.keys() - new.keys()} | {i: "added" for i in new.keys() - old.keys()}
        want |= {i: "changed" for i in old.keys() & new.keys() if old[i] != new[i]}
        assert found == want
        kinds |= set(found.values())
        assert refresh_dense_reviews(spark, reviews, updates, root, "A", floor, ceiling).isEmpty()
        kept = stored.collect()
        updates = updates.unionByName(_updates(spark, 7 + step, 20, first=1000 * (step + 1)))
    assert kinds == {"added", "removed", "changed"}


def test_bands_of_odd_reviews_equal_each_category_alone(spark):
    """The rows hold missing customers, products, ratings and categories, and some come twice."""
    reviews = reviews_df(spark, _reviews(5))
    bands = [("A", 3, 50), ("A", 2, 4), ("B", 1, 50), ("none", 3, 50)]
    every = dense_reviews_for_bands(reviews, bands)
    for category, floor, ceiling in bands:
        mine = every.where((every.product_category == category) & (every.floor == floor) & (every.ceiling == ceiling))
        alone = densify(reviews, category, floor, ceiling)
        assert _rows(mine.select(alone.columns)) == _rows(alone)
        assert category != "A" or mine.where("customer_id IS NULL").count() > 0


def test_category_names_cannot_reach_other_folders(spark, tmp_path):
    rows = [(*r[:6], category, *r[7:]) for category in ("", ".", "..", "A", "a/b") for r in _reviews(1) if r[6] == "A"]
    path = write_parquet(reviews_df(spark, rows), str(tmp_path / "reviews"))
    root = str(tmp_path / "out")
    folders = densify_categories(spark, path, root)
    counts = {c: spark.read.parquet(p).count() for c, p in folders.items()}
    assert len(set(folders.values())) == 5 and min(counts.values()) > 0
    for category in ("", ".", ".."):
        densify_categories(spark, path, root, [category])
        assert {c: spark.read.parquet(p).count() for c, p in folders.items()} == counts


def test_reviews_of_several_categories_are_read_for_one_write(spark, tmp_path, monkeypatch):
    path = write_parquet(reviews_df(spark, _reviews(1)), str(tmp_path / "reviews"))
    read = []

    def recorded(df, *args):
        read.append(df.inputFiles())
        return write_parquet(df, *args)

    monkeypatch.setattr(densify_plan, "write_parquet", recorded)
    folders = densify_categories(spark, path, str(tmp_path / "out"))
    assert len(folders) == 2 and sum(any(path in name for name in names) for names in read) == 1
    # The folder that the categories were kept apart in is gone.
    temporary = {os.path.dirname(name).removeprefix("file:") for names in read for name in names if path not in name}
    assert temporary and not any(map(os.path.exists, temporary))


def test_refresh_covers_all_kinds_of_change_in_the_given_tables(spark, sf001):
    kinds = {r.change for r in catalog.refresh_dense_reviews(spark, sf001).select("change").distinct().collect()}
    assert {"removed", "changed"} <= kinds
