"""Approximate queries stay within their stated error of the exact answers."""

import datetime
import itertools

from pyspark.sql import functions as F

from interaction_prep import catalog
from interaction_prep.operators import sketches
from interaction_prep.operators.activity import customer_stats_by_category
from interaction_prep.sources import tables


def test_cardinality_within_five_percent(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in catalog.domain_cardinality(spark, sf001).collect()}
    approx = {r[0]: (r[1], r[2]) for r in catalog.approx_domain_cardinality(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, (u, i) in exact.items():
        assert abs(approx[k][0] - u) <= 0.05 * u and abs(approx[k][1] - i) <= 0.05 * i


def test_percentiles_are_values_of_nearby_rank(spark, sf001):
    reviews = tables.reviews_in(spark, sf001)
    values = {}
    for r in customer_stats_by_category(reviews).collect():
        values.setdefault(r.product_category, []).append(r.products_distinct)
    got = sketches.approx_products_distinct_percentiles(reviews).collect()
    assert {r.product_category for r in got} == set(values)
    for r in got:
        v = sorted(values[r.product_category])
        n = len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_category_jaccard_close_to_exact(spark, sf001):
    exact = {(r.category_a, r.category_b): r.jaccard for r in catalog.pairwise_category_overlap(spark, sf001).collect()}
    approx = {(r.category_a, r.category_b): r.jaccard for r in catalog.approx_category_jaccard(spark, sf001).collect()}
    for pair, j in exact.items():
        if j >= 0.01:
            assert abs(approx[pair] - j) <= 0.1 * j


def test_category_jaccard_of_categories_larger_than_a_sketch(spark):
    # Made up: 300,000 customers per category, a third of each shared.
    ids = spark.range(500_000)
    rows = ids.where("id < 300000").select("id", F.lit("a").alias("product_category")).unionByName(
        ids.where("id >= 200000").select("id", F.lit("b").alias("product_category"))
    )
    reviews = rows.select(F.col("id").cast("string").alias("customer_id"), "product_category", F.lit(5).alias("star_rating"))
    (row,) = sketches.approx_category_jaccard(reviews).collect()
    assert (row.category_a, row.category_b) == ("a", "b")
    assert abs(row.jaccard - 0.2) < 0.02


def test_similar_items_precision_and_recall(spark, sf001):
    domain = tables.scan_category(tables.reviews_in(spark, sf001), "Film_Discs")
    pc = (
        domain.where((F.col("star_rating") >= 4) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "customer_id").distinct().collect()
    )
    sets = {}
    for r in pc:
        sets.setdefault(r.product_id, set()).add(r.customer_id)
    sets = {p: s for p, s in sets.items() if len(s) >= 5}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.4:
            exact[(a, b)] = j
    got = {(r.product_a, r.product_b): r.jaccard for r in sketches.approx_similar_items(domain).collect()}
    assert all(abs(exact[p] - j) < 1e-12 for p, j in got.items())
    strong = [p for p, j in exact.items() if j >= 0.5]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_similar_items_on_built_overlaps(spark):
    import random

    from tests.fixtures import reviews_df

    # Made-up reviews: groups of products share most of their reviewers, plus noise.
    rng = random.Random(8)
    rows, n = [], 0
    sets = {}
    for g in range(12):
        core = {f"c{g}-{i}" for i in range(rng.randint(6, 14))}
        for j in range(3):
            members = {c for c in core if rng.random() < 0.85} | {f"x{rng.randint(0, 400)}" for _ in range(rng.randint(0, 4))}
            sets[f"P{g:02d}{j}"] = members
    sets["P_small"] = {"c0-0", "c0-1", "c0-2", "c0-3"}
    for product, customers in sets.items():
        for c in sorted(customers):
            n += 1
            rows.append((f"R{n}", "US", c, product, product, "t", "Film_Discs", 5, 0, 0, "N", "Y", "h", "b",
                         datetime.date(2015, 1, 1), 2015))
    domain = reviews_df(spark, rows).drop("product_category")
    kept = {p: s for p, s in sets.items() if len(s) >= 5}
    exact = {}
    for a, b in itertools.combinations(sorted(kept), 2):
        j = len(kept[a] & kept[b]) / len(kept[a] | kept[b])
        if j >= 0.4:
            exact[(a, b)] = j
    got = {(r.product_a, r.product_b): r.jaccard for r in sketches.approx_similar_items(domain).collect()}
    strong = [p for p, j in exact.items() if j >= 0.5]
    assert len(strong) >= 20
    assert all(p in exact and abs(exact[p] - j) < 1e-12 for p, j in got.items())
    assert sum(p in got for p in strong) >= 0.9 * len(strong)
