"""Hand-computed results on a small two-domain fixture with a tight density band."""

from pyspark.sql import functions as F

from interaction_prep.operators import activity, density, graph, overlap, sampling
from interaction_prep.operators.indexing import contiguous_index
from interaction_prep.plans.align import align
from interaction_prep.plans.densify import densify
from interaction_prep.sources.tables import scan_category
from tests.fixtures import SMALL_DOMAINS, review_rows, reviews_df

FLOOR, CEILING = 3, 4


def _reviews(spark):
    return reviews_df(spark, review_rows(SMALL_DOMAINS))


def test_customer_stats(spark):
    stats = activity.customer_stats(scan_category(_reviews(spark), "A"))
    rows = {r["customer_id"]: r for r in stats.collect()}
    assert len(rows) == 5
    r = rows["10"]
    assert (r.products_count, r.products_distinct, r.pp_counts, r.reviews_count,
            r.verified_purchase_count) == (4, 3, 3, 4, 3)
    assert abs(r.purchase_rate - 0.75) < 1e-7
    assert "50" not in rows


def test_dense_customers_bounds_inclusive(spark):
    stats = activity.customer_stats(scan_category(_reviews(spark), "A"))
    dense = activity.dense_customers(stats, FLOOR, CEILING)
    assert sorted(r.customer_id for r in dense.collect()) == ["10", "20", "9"]
    bots = activity.bot_accounts(stats, CEILING)
    assert [r.customer_id for r in bots.collect()] == ["40"]


def test_dense_products_any_rating(spark):
    domain = scan_category(_reviews(spark), "A")
    dense = activity.dense_customers(activity.customer_stats(domain), FLOOR, CEILING)
    products = sorted(r.product_id for r in density.dense_products(domain, dense).collect())
    assert products == ["p1", "p2", "p3", "p4", "p9"]


def test_dense_reviews_keep_other_customers_with_null_stats(spark):
    out = densify(_reviews(spark), "A", FLOOR, CEILING)
    rows = out.collect()
    assert len(rows) == 16
    assert sum(r.products_distinct is None for r in rows) == 5
    assert out.columns[:2] == ["customer_id", "product_id"]
    assert not any(r.product_id in ("p5", "p8") for r in rows)


def test_reviews_for_pairs_multiply(spark):
    reviews = _reviews(spark)
    pairs = densify(reviews, "A", FLOOR, CEILING).select("product_id", "customer_id")
    out = density.reviews_for_pairs(scan_category(reviews, "A"), pairs)
    assert out.count() == 18
    assert out.columns[:2] == ["product_id", "customer_id"]


def test_trusted_reviews_and_rate_exactly_half_fails(spark):
    reviews = _reviews(spark)
    a = density.trusted_reviews(densify(reviews, "A", FLOOR, CEILING))
    b = density.trusted_reviews(densify(reviews, "B", FLOOR, CEILING))
    assert a.count() == 7
    assert b.count() == 9
    assert "20" not in {r.customer_id for r in a.collect()}


def test_alignment_indexes_and_item_sets(spark):
    reviews = _reviews(spark)
    al = align(densify(reviews, "A", FLOOR, CEILING), densify(reviews, "B", FLOOR, CEILING))
    cust = {r.customer_id: r.customer_id_index for r in al.customer_index.collect()}
    assert cust == {"10": 0, "9": 1}
    src = {r.product_id: r.product_id_index for r in al.source_product_index.collect()}
    assert src == {"p1": 0, "p2": 1, "p3": 2, "p4": 3}
    tgt = {r.product_id: r.product_id_index for r in al.target_product_index.collect()}
    assert tgt == {"q1": 0, "q2": 1, "q3": 2, "q4": 3, "q5": 4}
    sets = graph.customer_item_sets(al.source_interactions, al.source_product_index)
    assert {r.customer_id: r.positives for r in sets.collect()} == {"10": [0, 1, 2], "9": [1, 2, 3]}
    g = {r.node: r.neighbors for r in graph.item_graph(sets).collect()}
    assert g == {0: [1, 2], 1: [2, 3], 2: [3]}
    cg = {r.product_id: r.customers_edges for r in graph.customer_graph(al.source_interactions, al.customer_index).collect()}
    assert cg == {"p1": [], "p2": ["0-1"], "p3": ["0-1"], "p4": []}


def test_negatives_when_only_two_remain(spark):
    reviews = _reviews(spark)
    al = align(densify(reviews, "A", FLOOR, CEILING), densify(reviews, "B", FLOOR, CEILING))
    sets = graph.customer_item_sets(al.target_interactions, al.target_product_index)
    for seed in (1, 2, 3):
        out = sampling.negative_samples(sets, 5, seed)
        neg = {r.customer_id: sorted(r.negatives) for r in out.collect()}
        assert neg == {"10": [3, 4], "9": [0, 1]}


def test_null_keys_never_match(spark):
    rows = review_rows({"A": {"1": "p1/5/Y p2/5/Y p3/5/Y"}, "B": {"1": "q1/5/Y q2/5/Y q3/5/Y"}})
    nulls = [tuple(None if i == 2 else v for i, v in enumerate(r)) for r in rows]
    reviews = reviews_df(spark, nulls)
    a, b = densify(reviews, "A"), densify(reviews, "B")
    assert overlap.shared_customers(a, b).count() == 0
    stats = activity.customer_stats(scan_category(reviews, "A")).collect()
    assert len(stats) == 1 and stats[0].customer_id is None


def test_empty_input(spark):
    reviews = reviews_df(spark, [])
    assert densify(reviews, "A").count() == 0
    assert contiguous_index(reviews, "customer_id").count() == 0


def test_all_review_ids_null_gives_null_rate(spark):
    rows = [tuple(None if i == 0 else v for i, v in enumerate(r))
            for r in review_rows({"A": {"7": "p1/5/Y p2/5/Y"}})]
    stats = activity.customer_stats(scan_category(reviews_df(spark, rows), "A")).collect()
    assert stats[0].reviews_count == 0 and stats[0].purchase_rate is None


def test_customer_with_whole_catalogue_gets_no_negatives(spark):
    sets = spark.createDataFrame([("c", [0, 1, 2])], "customer_id string, positives array<int>")
    out = sampling.negative_samples(sets, 3, 7).collect()
    assert out[0].negatives == []


def test_bands_in_one_pass_equal_single_bands(spark, sf001):
    from interaction_prep.sources import tables
    from tests import oracle

    reviews = tables.reviews_in(spark, sf001)
    bands = [("Film_Discs", 3, 50), ("Film_Discs", 9, 10), ("Recorded_Music", 3, 50), ("Nowhere", 3, 50)]
    both = density.dense_reviews_for_bands(reviews, bands)
    for category, floor, ceiling in bands:
        got = both.where(
            (F.col("product_category") == category) & (F.col("floor") == floor) & (F.col("ceiling") == ceiling)
        ).drop("product_category", "floor", "ceiling")
        assert oracle.rows_of_spark(got) == oracle.rows_of_spark(densify(reviews, category, floor, ceiling))
