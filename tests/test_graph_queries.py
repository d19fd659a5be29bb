"""Graph and recommendation queries on the regular tables, checked against brute force
over the edges and item sets that the reference SQL produces."""

from collections import Counter

import numpy as np
import pytest

from interaction_prep import catalog, catalog_sql
from tests import oracle
from tests.test_graph_algorithms import _components


@pytest.fixture(scope="module")
def source_graph(duck001):
    n = duck001.execute(f"SELECT count(*) FROM ({catalog_sql.product_index_sql('source')}) p").fetchone()[0]
    edges = duck001.execute(
        f"SELECT item_a, item_b FROM ({catalog_sql.ITEM_COOCCURRENCE_COUNTS_SQL}) e"
    ).fetchall()
    return n, edges


def test_components(spark, sf001, source_graph):
    n, edges = source_graph
    got = {r.product_id_index: r.component for r in catalog.item_graph_components(spark, sf001).collect()}
    assert got == _components(n, edges)


def test_pagerank(spark, sf001, source_graph):
    n, edges = source_graph
    adj = [[] for _ in range(n)]
    for a, b in edges:
        adj[a].append(b)
        adj[b].append(a)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = sum(r[v] for v in range(n) if not adj[v])
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for u in range(n):
            for v in adj[u]:
                new[v] += 0.85 * r[u] / len(adj[u])
        r = new
    got = {x.product_id_index: x.rank for x in catalog.item_pagerank(spark, sf001).collect()}
    assert len(got) == n
    assert all(abs(got[v] - r[v]) / r[v] < 1e-4 for v in range(n))


def test_k_core(spark, sf001, duck001):
    pairs = set(
        duck001.execute(
            "SELECT DISTINCT customer_id, product_id FROM product_reviews WHERE product_category = 'Film_Discs'"
            " AND star_rating >= 4 AND customer_id IS NOT NULL AND product_id IS NOT NULL"
        ).fetchall()
    )
    while True:
        cc, pc = {}, {}
        for c, p in pairs:
            cc[c] = cc.get(c, 0) + 1
            pc[p] = pc.get(p, 0) + 1
        kept = {(c, p) for c, p in pairs if cc[c] >= 3 and pc[p] >= 3}
        if kept == pairs:
            break
        pairs = kept
    got = {tuple(r) for r in catalog.k_core_interactions(spark, sf001).collect()}
    assert got == pairs


def test_training_set_invariants(spark, sf001, duck001):
    n = duck001.execute(f"SELECT count(*) FROM ({catalog_sql.PRODUCT_INDEX_SQL}) p").fetchone()[0]
    sets = {r[0]: r[1] for r in duck001.execute(catalog_sql.item_sets_sql("target")).fetchall()}
    source = {r[0]: r[1] for r in duck001.execute(catalog_sql.CUSTOMER_ITEM_SETS_SQL).fetchall()}
    rows = catalog.training_set(spark, sf001).collect()
    assert {r.customer_id for r in rows} == set(sets) & set(source)
    for r in rows:
        k = len(r.positives)
        assert r.positives == sets[r.customer_id] and r.source_positives == source[r.customer_id]
        assert len(r.negatives) == len(set(r.negatives)) == min(k, n - k)
        assert not set(r.negatives) & set(r.positives) and all(0 <= x < n for x in r.negatives)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, catalog.training_set(spark, sf001).collect()))


def test_holdout_on_real_interactions(spark, sf001, duck001):
    rows = catalog.holdout_split(spark, sf001).collect()
    want = oracle.rows_of_duck(duck001, catalog_sql.SHARED_INTERACTIONS_SQL)
    assert Counter((r.customer_id, r.product_id) for r in rows) == want
    tests = Counter(r.customer_id for r in rows if r.split == "test")
    assert set(tests.values()) == {1} and set(tests) == {c for c, _ in want}


def _check_rankings(rows, key, item, positives):
    per = {}
    for r in rows:
        per.setdefault(r[key], []).append(r)
    for customer, recs in per.items():
        assert sorted(r.rank for r in recs) == list(range(1, len(recs) + 1)) and len(recs) <= 10
        ordered = sorted(recs, key=lambda r: r.rank)
        assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))
        assert not {r[item] for r in recs} & set(positives.get(customer, []))


def test_recommenders_rank_unseen_products(spark, sf001, duck001):
    sets = {r[0]: r[1] for r in duck001.execute(catalog_sql.item_sets_sql("target")).fetchall()}
    _check_rankings(catalog.cross_domain_recommender(spark, sf001).collect(), "customer_id", "product_id_index", sets)
    als = catalog.als_recommender(spark, sf001).collect()
    assert {r.customer_id for r in als} == set(sets)


def test_walks_and_embeddings(spark, sf001, source_graph):
    n, edges = source_graph
    pairs = {(a, b) for a, b in edges} | {(b, a) for a, b in edges}
    walks = catalog.graph_random_walks(spark, sf001).collect()
    items = [w for w in walks if w.graph == "item"]
    assert items and all(len(w.path) == 10 and all((x, y) in pairs for x, y in zip(w.path, w.path[1:])) for w in items)
    customers = [w for w in walks if w.graph == "customer"]
    assert customers and all(len(w.path) == 10 for w in customers)
    vectors = catalog.item_graph_embeddings(spark, sf001).collect()
    linked = {v for e in edges for v in e}
    assert {v.product_id_index for v in vectors} == linked
    assert all(len(v.vector) == 32 for v in vectors)


@pytest.mark.parametrize(
    "name",
    ["align_domains", "training_set", "item_pagerank", "item_graph_components", "graph_random_walks",
     "als_recommender", "item_graph_embeddings", "recommender_hit_rate", "customer_graph_edges"],
)
def test_domain_without_reviews_gives_empty_results(spark, sf001, name):
    rows = getattr(catalog, name)(spark, sf001, target="Vintage_Radios").collect()
    if name == "recommender_hit_rate":
        assert all(r.customers == 0 and r.hits == 0 for r in rows)
    else:
        assert rows == []
