"""Physical plans: filters reach the scan, pipelines stay in the JVM, numbering avoids a
single-partition exchange."""

import contextlib
import io

from interaction_prep import catalog
from interaction_prep.operators.density import dense_reviews_for_bands
from interaction_prep.operators.indexing import contiguous_index
from interaction_prep.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_category_filter_pushed_to_scan(spark, sf001):
    plan = _plan(catalog.scan_category(spark, sf001))
    assert "EqualTo(product_category,Film_Discs)" in plan


def test_positive_filter_and_pruned_columns(spark, sf001):
    plan = _plan(catalog.customer_stats(spark, sf001))
    assert "GreaterThanOrEqual(star_rating,4)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("review_body" not in line for line in read_schema)


def test_pipelines_have_no_python_evaluation(spark, sf001):
    for fn in (catalog.dense_reviews, catalog.item_graph, catalog.item_pairs, catalog.customer_graph):
        plan = _plan(fn(spark, sf001))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_contiguous_index_avoids_single_partition(spark, sf001):
    reviews = tables.reviews_in(spark, sf001)
    keys = reviews.select("customer_id").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        idx = contiguous_index(keys, "customer_id")
        assert "SinglePartition" not in _plan(idx)
        assert idx.rdd.getNumPartitions() > 1
        rows = sorted(idx.collect(), key=lambda r: r.customer_id_index)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted({r.customer_id for r in keys.collect() if r.customer_id is not None},
                  key=lambda s: s.encode("utf-8"))
    assert [r.customer_id for r in rows] == want
    assert [r.customer_id_index for r in rows] == list(range(len(want)))


def test_category_scan_prunes_partitions(spark, sf001, tmp_path):
    split = str(tmp_path / "reviews")
    tables.reviews_in(spark, sf001).write.partitionBy("product_category").parquet(split)
    df = tables.scan_category(tables.read_reviews(spark, split), "Film_Discs")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(product_category" in plan
    assert "(product_category" in plan and "= Film_Discs)" in plan
    assert df.count() == catalog.scan_category(spark, sf001).count()
    assert "product_category" not in df.columns


def test_keys_of_many_partitions_are_numbered_in_order(spark, no_coalesce):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)], "k string").repartition(9)
    rows = sorted(contiguous_index(df, "k").collect(), key=lambda r: r.k_index)
    assert [r.k for r in rows] == [f"k{i:04d}" for i in range(500)]
    assert [r.k_index for r in rows] == list(range(500))


def test_wide_reviews_of_several_bands_are_shuffled_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bands = [("Film_Discs", 3, 50), ("Film_Discs", 2, 9), ("Recorded_Music", 3, 50)]
        plan = _plan(dense_reviews_for_bands(tables.reviews_in(spark, sf0001), bands))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert len([node for node in exchanges if "review_body" in node]) == 1


def test_hot_product_is_split_by_adaptive_execution(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from interaction_prep.operators.density import dense_reviews

    # Made-up reviews: half of all rows name one product and a third have no customer.
    rows = spark.range(100000).select(
        F.concat(F.lit("R"), F.col("id").cast("string")).alias("review_id"),
        F.lit("US").alias("marketplace"),
        F.when(F.col("id") % 3 == 0, F.lit(None))
        .otherwise((F.col("id") % 3001).cast("string"))
        .alias("customer_id"),
        F.when(F.col("id") % 2 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("P"), (F.col("id") % 1999).cast("string")))
        .alias("product_id"),
        F.lit("1").alias("product_parent"), F.lit("t").alias("product_title"),
        F.lit(5).alias("star_rating"), F.lit(0).alias("helpful_votes"), F.lit(0).alias("total_votes"),
        F.lit("N").alias("vine"), F.lit("Y").alias("verified_purchase"), F.lit("h").alias("review_headline"),
        F.lit("b").alias("review_body"), F.lit(dt.date(2015, 1, 1)).alias("review_date"), F.lit(2015).alias("year"),
    )
    rows.repartition(16).write.parquet(str(tmp_path / "r"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = dense_reviews(spark.read.parquet(str(tmp_path / "r")), 3, 5000).cache()
        assert df.count() == 100000  # every named customer is dense, so every row stays
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
    finally:
        for k in settings:
            spark.conf.unset(k)
        df.unpersist()
    final = plan.split("isFinalPlan=true")[1]
    joins = [line for line in final.splitlines() if "SortMergeJoin" in line]
    assert any("skew=true" in j and "LeftSemi" in j for j in joins)
    assert any("skew=true" in j and "LeftOuter" in j for j in joins)
