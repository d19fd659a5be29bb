"""Approximate similar customers against the exact ranking."""

import random

import pytest

from interaction_prep import catalog
from interaction_prep.operators.recommend import customer_similarity_topk
from interaction_prep.operators.similar_customers import approx_similar_customers


def _rows(df):
    return {(r.customer_id, r.other_customer_id): (r.jaccard, r["rank"]) for r in df.collect()}


def _check(exact: dict, found: dict) -> None:
    alike = {pair for pair, (jaccard, _) in exact.items() if jaccard >= 0.5}
    assert len(alike & found.keys()) >= 0.9 * len(alike)
    for pair, (jaccard, _) in found.items():
        assert pair[0] != pair[1] and jaccard > 0
        assert pair not in exact or exact[pair][0] == jaccard
    by_customer = {}
    for (customer, other), (jaccard, rank) in found.items():
        by_customer.setdefault(customer, []).append((rank, -jaccard, other))
    for ranked in by_customer.values():
        ranked.sort()
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        assert [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)


def test_finds_nearly_all_similar_customers(spark):
    rng = random.Random(5)
    # Made-up tastes: variations of a few sets, and one set that 40 customers share exactly.
    tastes = [rng.sample(range(300), 12) for _ in range(40)]
    sets = [(f"c{i:03d}", rng.sample(rng.choice(tastes), 9) + [rng.randrange(300)]) for i in range(400)]
    sets += [(f"same{i:02d}", [7, 8, 9, 7]) for i in range(40)] + [("near", [7, 8, 9, 10]), ("none", []), ("alone", [999])]
    item_sets = spark.createDataFrame(sets, "customer_id string, positives array<int>")
    exact, found = _rows(customer_similarity_topk(item_sets)), _rows(approx_similar_customers(item_sets))
    _check(exact, found)
    for i in range(40):
        assert {p: v for p, v in found.items() if p[0] == f"same{i:02d}"} == {
            p: v for p, v in exact.items() if p[0] == f"same{i:02d}"
        }
    assert [p[1] for p in found if p[0] == "near"] and not [p for p in found if p[0] in ("none", "alone")]


def test_nobody_is_similar_in_an_empty_table(spark):
    assert approx_similar_customers(spark.createDataFrame([], "customer_id string, positives array<int>")).isEmpty()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_recall_over_the_reviews_of_both_shops(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    reviews = catalog.tables.reviews_in(spark, data_dir).unionByName(catalog.tables.club_reviews_in(spark, data_dir))
    sets = catalog._item_sets(catalog.align_categories(reviews, catalog.S, catalog.T), "target")
    _check(_rows(customer_similarity_topk(sets)), _rows(catalog.approx_customer_similarity_topk(spark, data_dir)))
