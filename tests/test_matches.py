"""Matches across domains, recommendations from them, and nodes within reach, against plain versions."""

import random
from collections import defaultdict

import pytest

from interaction_prep import catalog
from interaction_prep.operators.matches import best_matches, item_matches, recommend_from_matches
from interaction_prep.operators.reach import reach


def _pairs(seed: int, customers: range, products: str, n: int) -> list[tuple[str, str]]:
    """Made-up interactions in which a product is the more popular the lower its number."""
    draw = random.Random(seed)
    return [(f"c{draw.choice(customers)}", f"{products}{int(draw.expovariate(0.08))}") for _ in range(n)]


def _matches(source, target):
    s, t = defaultdict(set), defaultdict(set)
    for customer, product in source:
        s[product].add(customer)
    for customer, product in target:
        t[product].add(customer)
    return {(a, b): (len(x & y), len(x & y) / len(x | y)) for a, x in s.items() for b, y in t.items() if len(x & y) >= 2}


@pytest.fixture(scope="module")
def domains():
    return _pairs(1, range(80), "s", 500), _pairs(2, range(80), "t", 900)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, product_id string")


def test_matches_equal_all_pairs(spark, domains):
    source, target = domains
    want = _matches(source, target)
    found = item_matches(_frame(spark, source), _frame(spark, target))
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == want
    by_source = defaultdict(list)
    for (a, b), (_, jaccard) in want.items():
        by_source[a].append((-jaccard, b))
    best = {(a, i + 1, b) for a, xs in by_source.items() for i, (_, b) in enumerate(sorted(xs)[:10])}
    assert {(r.source_product_id, r["rank"], r.target_product_id) for r in best_matches(found).collect()} == best


@pytest.mark.parametrize("k", [1, 10])
def test_recommendations_equal_all_candidates(spark, domains, k):
    source, target = domains
    held = _pairs(3, range(100, 160), "s", 400)
    # One customer has seen nearly every product, so far more than the first matches are needed.
    seen = _pairs(4, range(100, 160), "t", 300) + [("c100", f"t{i}") for i in range(45)] + [("c101", None)]
    best = defaultdict(dict)
    matches = _matches(source, target)
    for customer, product in held:
        for (a, b), (_, jaccard) in matches.items():
            if a == product and (customer, b) not in seen:
                best[customer][b] = max(jaccard, best[customer].get(b, 0))
    want = {
        (customer, b, -score, i + 1)
        for customer, scores in best.items()
        for i, (score, b) in enumerate(sorted((-s, b) for b, s in scores.items())[:k])
    }
    found = item_matches(_frame(spark, source), _frame(spark, target))
    assert {tuple(r) for r in recommend_from_matches(_frame(spark, held), _frame(spark, seen), found, k).collect()} == want


def test_reach_equals_breadth_first_search(spark):
    pairs = _pairs(5, range(300), "p", 150) + [(f"c{i}", f"q{i}") for i in range(200, 260)] + [(f"c{i}", f"q{i + 1}") for i in range(200, 260)]
    links = defaultdict(set)
    for customer, product in pairs:
        links["customer", customer].add(("product", product))
        links["product", product].add(("customer", customer))
    hops = {("customer", "c205"): 0, ("customer", "c999"): 0}
    last = list(hops)
    for hop in range(1, 6):
        last = sorted({n for node in last for n in links[node]} - hops.keys())
        hops |= dict.fromkeys(last, hop)
    rows = _frame(spark, [*pairs, *pairs[:9], (None, "p0"), ("c205", None)])
    found = reach(rows, spark.createDataFrame([("c205",), ("c999",), (None,)], "customer_id string"), hops=5)
    assert {(r.node_type, r.node_id): r.hops for r in found.collect()} == hops
    assert found.count() == len(hops)


def test_first_hop_is_the_vocabulary_of_a_domain(spark, sf001):
    found = catalog.extend_domains(spark, sf001)
    for domain in ("source", "target"):
        mine = found.where((found.domain == domain) & (found.node_type == "product") & (found.hops == 1))
        want = catalog.distinct_items(spark, sf001, domain=domain)
        assert {r.node_id for r in mine.collect()} == {r.product_id for r in want.collect()} != set()


def test_identical_domains_are_rejected(spark, sf0001):
    for query in (catalog.extend_domains, catalog.cross_domain_item_matches, catalog.cold_start_recommendations):
        with pytest.raises(ValueError):
            query(spark, sf0001, "Film_Discs", "Film_Discs")
