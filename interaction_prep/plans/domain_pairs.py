"""Run densify, align and graph building for every requested source and target pair."""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from interaction_prep import settings
from interaction_prep.plans.align import align, check_distinct_domains, read_alignment, write_alignment
from interaction_prep.operators.density import dense_reviews_for_bands
from interaction_prep.plans.graphs import build_item_graphs
from interaction_prep.plans.layout import graph_path, pair_path
from interaction_prep.sources.sinks import write_parquet
from interaction_prep.sources.tables import read_domain_pairs, read_parquet, read_reviews

OUTCOMES = T.StructType(
    [
        T.StructField("pair_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("shared_customers", T.LongType()),
        T.StructField("source_products", T.LongType()),
        T.StructField("target_products", T.LongType()),
        T.StructField("training_rows", T.LongType()),
    ]
)


def run_pair(
    spark: SparkSession,
    dense: DataFrame,
    root: str,
    source: str,
    target: str,
    seed: int,
) -> tuple[int, int, int, int]:
    """Align two densified categories of one band and build their graphs under ``root``.

    ``dense`` is that band's dense reviews with a ``product_category`` column. Returns
    (shared customers, source products, target products, training rows).
    """
    check_distinct_domains(source, target)

    def domain(category: str) -> DataFrame:
        return dense.where(F.col("product_category") == category).drop("product_category")

    out_root = pair_path(root, source, target)
    write_alignment(align(domain(source), domain(target)), out_root)
    # The stored alignment is read back, so neither the graphs nor the counts compute it again.
    build_item_graphs(spark, out_root, seed)
    stored = read_alignment(spark, out_root)
    return (
        stored.customer_index.count(),
        stored.source_product_index.count(),
        stored.target_product_index.count(),
        read_parquet(spark, graph_path(out_root, "training_set")).count(),
    )


def run_domain_pairs(
    spark: SparkSession,
    reviews_path: str,
    domain_pairs_path: str,
    output_root: str,
    seed: int = settings.DEFAULT_SEED,
    parallelism: int = 4,
) -> DataFrame:
    """One outcome row per requested pair; each pair writes under ``output_root/pair=<id>``.

    The pair table is a small list of requested runs, so it is read to the driver. All
    requested (category, floor, ceiling) bands are densified in one pass over the review
    table and written once to ``output_root/dense``, partitioned by band and category;
    each pair reads its band's folders. Up to ``parallelism`` pair runs are submitted at
    once from driver threads, so small runs share the cluster instead of queueing. A pair whose source equals its
    target is rejected without stopping the others; a rerun replaces every output.
    """
    reviews = read_reviews(spark, reviews_path)
    requests = read_domain_pairs(spark, domain_pairs_path).orderBy("pair_id").collect()
    valid = [r for r in requests if r["source_category"] != r["target_category"]]
    bands = [
        (category, r["min_products"], r["max_products"])
        for r in valid
        for category in (r["source_category"], r["target_category"])
    ]
    dense_root = posixpath.join(output_root, "dense")
    if bands:
        dense = dense_reviews_for_bands(reviews, bands)
        write_parquet(dense, dense_root, ["floor", "ceiling", "product_category"])
        schema = dense.schema
    done = {}

    def run(r) -> tuple:
        band = (
            spark.read.schema(schema)
            .parquet(dense_root)
            .where((F.col("floor") == r["min_products"]) & (F.col("ceiling") == r["max_products"]))
            .drop("floor", "ceiling")
        )
        counts = run_pair(
            spark,
            band,
            posixpath.join(output_root, f"pair={r['pair_id']}"),
            r["source_category"],
            r["target_category"],
            seed,
        )
        return (r["pair_id"], "done", *counts)

    if valid:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            done = {row[0]: row for row in pool.map(run, valid)}
    outcomes = [
        done.get(r["pair_id"], (r["pair_id"], "rejected", None, None, None, None)) for r in requests
    ]
    return spark.createDataFrame(outcomes, OUTCOMES)
