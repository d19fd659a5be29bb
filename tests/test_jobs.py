"""Batch jobs through Parquet: round trips, reruns, rejections and schema checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from interaction_prep.plans import quality_jobs
from interaction_prep import catalog, schemas
from interaction_prep.operators.density import dense_reviews_for_bands
from interaction_prep.plans import align as align_plan
from interaction_prep.plans import densify as densify_plan
from interaction_prep.plans import graphs as graphs_plan
from interaction_prep.plans.domain_pairs import run_domain_pairs, run_pair
from interaction_prep.plans.layout import aligned_path, graph_path
from interaction_prep.plans.quality_jobs import apply_review_updates_job, validate_reviews_job
from interaction_prep.sources import tables
from tests import oracle


def _rows(df):
    return oracle.rows_of_spark(df)


def test_round_trip_twice_replaces_outputs(spark, sf001):
    reviews_path = tables.table_path(sf001, "product_reviews", spark)
    root = tempfile.mkdtemp(prefix="jobs-test-")
    results = []
    for _ in range(2):
        for category in ("Recorded_Music", "Film_Discs"):
            densify_plan.densify_category(spark, reviews_path, root, category)
        pair_root = align_plan.align_domains(spark, root, root, "Recorded_Music", "Film_Discs")
        graphs_plan.build_item_graphs(spark, pair_root, seed=42)
        results.append(
            {
                name: _rows(spark.read.parquet(path))
                for name, path in {
                    "training": graph_path(pair_root, "training_set"),
                    "source_graph": graph_path(pair_root, "source_item_graph"),
                    "target_graph": graph_path(pair_root, "target_item_graph"),
                    "source_sets": graph_path(pair_root, "source_item_sets"),
                    "customers": aligned_path(pair_root, "customers_index"),
                }.items()
            }
        )
    assert results[0] == results[1]
    assert results[0]["training"] == _rows(catalog.training_set(spark, sf001))
    assert results[0]["source_graph"] == _rows(catalog.item_graph(spark, sf001))


def test_identical_domains_rejected(spark, sf001):
    with pytest.raises(ValueError):
        align_plan.align_domains(spark, "/nonexistent", "/nonexistent", "Film_Discs", "Film_Discs")


def test_domain_pairs_outcomes(spark, sf001):
    out = {r.pair_id: r for r in run_domain_pairs(
        spark,
        tables.table_path(sf001, "product_reviews", spark),
        tables.table_path(sf001, "domain_pairs", spark),
        tempfile.mkdtemp(prefix="pairs-test-"),
    ).collect()}
    assert out[7].status == "rejected" and out[7].shared_customers is None
    assert out[8].status == "done" and out[8].shared_customers == 0 and out[8].training_rows == 0
    first = out[1]
    assert first.shared_customers == catalog.customer_index(spark, sf001).count()
    assert first.target_products == catalog.product_index(spark, sf001).count()
    assert first.training_rows == catalog.training_set(spark, sf001).count()


def test_missing_column_or_wrong_type_fails(spark):
    path = tempfile.mkdtemp(prefix="schema-test-")
    bad = spark.createDataFrame([("r1", "5")], "review_id string, star_rating string")
    bad.write.mode("overwrite").parquet(f"{path}/t")
    with pytest.raises(schemas.SchemaMismatch) as err:
        tables.read_reviews(spark, f"{path}/t")
    assert "star_rating" in str(err.value) and "missing column customer_id" in str(err.value)


def test_validate_job_writes_valid_and_quarantined(spark, sf001):
    root = tempfile.mkdtemp(prefix="validate-test-")
    valid, quarantined = validate_reviews_job(spark, tables.table_path(sf001, "product_reviews", spark), root)
    raw = tables.reviews_in(spark, sf001)
    v, q = spark.read.parquet(valid), spark.read.parquet(quarantined)
    assert v.count() + q.count() == raw.count()
    assert v.columns == raw.columns
    assert q.where(F.col("reason").isNull()).count() == 0
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "null_customer", "null_product", "null_category", "bad_rating", "bad_verified"
    }


def test_update_job_batches_in_any_order(spark, sf001):
    raw = tables.table_path(sf001, "product_reviews", spark)
    updates = tables.review_updates_in(spark, sf001)
    root = tempfile.mkdtemp(prefix="updates-test-")
    # The changes split into two batches by update time, so each batch holds changes that
    # are older or newer than the other's.
    late = updates.where(F.col("updated_at") >= "2010-01-01")
    early = updates.where(F.col("updated_at") < "2010-01-01")
    late.write.parquet(os.path.join(root, "late"))
    early.write.parquet(os.path.join(root, "early"))
    want = _rows(catalog.apply_review_updates(spark, sf001))
    for order in (("late", "early"), ("early", "late"), ("late", "early", "late")):
        out = os.path.join(root, "-".join(order))
        for name in order:
            table = apply_review_updates_job(spark, raw, os.path.join(root, name), out)
        assert _rows(spark.read.parquet(table)) == want


def test_domain_pairs_rerun_replaces_outputs(spark, sf0001):
    root = tempfile.mkdtemp(prefix="pairs-rerun-")
    args = (tables.table_path(sf0001, "product_reviews", spark), tables.table_path(sf0001, "domain_pairs", spark), root)
    first = sorted(map(tuple, run_domain_pairs(spark, *args, parallelism=2).collect()), key=str)
    second = sorted(map(tuple, run_domain_pairs(spark, *args, parallelism=3).collect()), key=str)
    assert first == second
    assert os.path.isdir(os.path.join(root, "pair=1"))


def test_graphs_of_a_pair_read_the_stored_alignment(spark, sf0001, tmp_path, monkeypatch):
    read, item_sets = [], graphs_plan.customer_item_sets

    def recorded(interactions, products):
        read.append(interactions.inputFiles() and products.inputFiles())
        return item_sets(interactions, products)

    monkeypatch.setattr(graphs_plan, "customer_item_sets", recorded)
    dense = dense_reviews_for_bands(tables.reviews_in(spark, sf0001), [("Recorded_Music", 2, 50), ("Film_Discs", 2, 50)])
    run_pair(spark, dense.drop("floor", "ceiling"), str(tmp_path), "Recorded_Music", "Film_Discs", 42)
    assert len(read) == 2 and all(files and "/aligned/" in files[0] for files in read)


def test_tables_found_through_a_uri_in_either_layout(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    tables.reviews_in(spark, sf001).write.parquet(str(folder / "product_reviews"))
    want = _rows(catalog.customer_stats(spark, sf001))
    assert _rows(catalog.customer_stats(spark, f"file://{folder}")) == want
    assert _rows(catalog.customer_stats(spark, "file://" + os.path.abspath(sf001))) == want


def test_stopped_update_job_keeps_earlier_changes(spark, sf0001):
    """A stop while the next version is written leaves files that were never committed."""
    work = tempfile.mkdtemp(prefix="updates-test-")
    reviews = tables.table_path(sf0001, "product_reviews", spark)
    changes = tables.table_path(sf0001, "review_updates", spark)
    first = quality_jobs.apply_review_updates_job(spark, reviews, changes, work)
    want = sorted(map(str, spark.read.parquet(first).collect()))
    os.makedirs(f"{work}/latest_updates/version=000000000001")
    none = f"{work}/no_changes"
    spark.read.parquet(changes).limit(0).write.parquet(none)
    again = quality_jobs.apply_review_updates_job(spark, reviews, none, work)
    assert sorted(map(str, spark.read.parquet(again).collect())) == want


def test_densify_categories_equals_each_category_alone(spark, sf0001, tmp_path):
    root = str(tmp_path)
    every = catalog.densify_categories(spark, sf0001, output_root=root)
    names = [r[0] for r in catalog.scan_parquet(spark, sf0001).select("product_category").distinct().collect() if r[0]]
    assert len(names) == 12
    for name in ("Film_Discs", "Recorded_Music"):
        alone = catalog.dense_reviews(spark, sf0001, name)
        mine = every.where(every.product_category == name).drop("product_category")
        assert mine.columns == alone.columns
        assert mine.exceptAll(alone).count() == alone.exceptAll(mine).count() == 0
    before = every.count()
    again = catalog.densify_categories(spark, sf0001, ["Film_Discs", "Film_Discs", "No_Such"], output_root=root)
    assert again.count() == catalog.dense_reviews(spark, sf0001, "Film_Discs").count()
    assert catalog.densify_categories(spark, sf0001, output_root=root).count() == before
    assert catalog.densify_categories(spark, sf0001, []).count() == 0
