"""Recommenders on customers of known taste, product vectors and hit rates."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from interaction_prep import catalog
from interaction_prep.operators import candidates, cross_domain, factor_models, graph, recommend


def _two_tastes():
    """Made-up customers of two tastes: ``(customer, source products, target products)``. Each
    taste has ten target products; a customer holds five of them and product 20, which all hold."""
    for n in range(60):
        taste = n % 2
        first = 10 * taste
        own = [first + (n // 2 + step) % 10 for step in range(5)]
        yield f"c{n:02d}", [taste * 3, taste * 3 + 1 + n % 4 // 2], sorted(own) + [20]


def _training(spark):
    rows = [(c, t, [(t[0] + 10) % 20, (t[0] + 13) % 20, 21 + i % 5], s) for i, (c, s, t) in enumerate(_two_tastes())]
    return spark.createDataFrame(
        rows, "customer_id string, positives array<int>, negatives array<int>, source_positives array<int>"
    )


def _share_of_own_taste(recommendations):
    tastes = {c: t[0] // 10 for c, _, t in _two_tastes()}
    rows = recommendations.where("rank <= 5").collect()
    assert len(rows) == 5 * 60
    return sum(r.product_id_index // 10 == tastes[r.customer_id] for r in rows) / len(rows)


def test_models_learn_tastes_that_popularity_cannot_tell(spark):
    training = _training(spark)
    owned = training.select("customer_id", F.explode("positives").alias("product_id_index"))
    index = training.select("customer_id", F.substring("customer_id", 2, 2).cast("int").alias("customer_id_index"))
    assert _share_of_own_taste(cross_domain.cross_domain_recommendations(training)) > 0.95
    assert _share_of_own_taste(factor_models.als_recommendations(owned, index)) > 0.95
    assert _share_of_own_taste(candidates.most_popular_recommendations(owned)) < 0.7


def test_evidence_counts_every_product_owned_together(spark):
    owns = {f"c{n}": {(n * 7 + step * step) % 150 for step in range(12)} for n in range(60)}
    holds = {c: {n % 3, 3 + n % 4} for n, c in enumerate(owns)}
    rows = lambda sets: [(c, i) for c in sets for i in sets[c]]
    held = spark.createDataFrame(rows(holds), "customer_id string, item int")
    owned = spark.createDataFrame(rows(owns), "customer_id string, product_id_index int")
    want = Counter()
    for c in owns:
        for item in holds[c]:
            holders = [o for o in owns if item in holds[o]]
            for other in holders:
                want.update({(c, p): 1 / len(holders) for p in owns[other]})
    got = cross_domain._evidence(held, candidates.related_items(held, owned), "share").collect()
    assert {(r.customer_id, r.product_id_index): round(r.share, 9) for r in got} == {k: round(v, 9) for k, v in want.items()}


def test_factor_ranking_covers_the_whole_catalogue(spark, monkeypatch):
    rng = np.random.default_rng(2)
    tastes = rng.normal(size=(30, 4)).astype(np.float32)
    traits = (rng.normal(size=(400, 4)) * rng.uniform(0, 1, size=(400, 1)) ** 3).astype(np.float32)
    traits[7] = 0
    table = lambda rows: spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id int, features array<float>")
    model = SimpleNamespace(rank=4, userFactors=table(tastes), itemFactors=table(traits))
    monkeypatch.setattr(factor_models, "fit_factors", lambda *args, **kwargs: model)
    holds = {c: {(c * 13 + step) % 400 for step in range(5)} for c in range(30)}
    owned = spark.createDataFrame([(f"c{c}", p) for c in holds for p in holds[c]], "customer_id string, product_id_index int")
    index = spark.createDataFrame([(f"c{c}", c) for c in holds], "customer_id string, customer_id_index int")
    got = {}
    for r in factor_models.als_recommendations(owned, index).orderBy("rank").collect():
        got.setdefault(r.customer_id, []).append(r.product_id_index)
    scores = tastes.astype(float) @ traits.astype(float).T
    for c in holds:
        best = sorted(set(range(400)) - holds[c], key=lambda p: (-round(scores[c, p], 6), p))
        assert got[f"c{c}"] == best[:10]


def test_models_of_no_customers(spark):
    none = _training(spark).where("false")
    owned = none.select("customer_id", F.explode("positives").alias("product_id_index"))
    index = none.selectExpr("customer_id", "1 as customer_id_index")
    assert cross_domain.cross_domain_recommendations(none).count() == 0
    assert factor_models.als_recommendations(owned, index).count() == 0


def test_linked_products_have_closer_vectors(spark):
    edges = [(a, b, 5) for first in (0, 10) for a in range(first, first + 10) for b in range(a + 1, first + 10)]
    counts = spark.createDataFrame(edges + [(0, 10, 1)], "item_a int, item_b int, customers int")
    vectors = {r[0]: np.array(r[1]) for r in factor_models.item_embeddings(counts, size=8).collect()}
    assert len(vectors) == 20

    def cosine(a, b):
        return vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])

    assert min(cosine(1, b) for b in range(2, 10)) > max(cosine(1, b) for b in range(11, 20)) + 0.3


def _neighbours_by_hand(sets):
    near = {}
    for items in sets:
        for a in items:
            near.setdefault(a, set()).update(set(items) - {a})
    return near


def test_two_hop_ranking_of_odd_item_sets(spark):
    """Product 0 is held by most, so many candidates are found both through it and through others."""
    rng = random.Random(3)
    rows = [(f"c{i}", rng.sample(range(1, 60), rng.randint(1, 6)) + [0] * (i % 3 > 0)) for i in range(40)]
    rows += [("", [4, 0, 9, 9]), ("alone", [999]), ("empty", []), ("missing", None)]
    sets = spark.createDataFrame(rows, "customer_id string, positives array<int>")
    near = _neighbours_by_hand([items for _, items in rows if items])
    for k in (1, 10):
        want = set()
        for customer, items in rows:
            score = Counter(p for i in set(items or []) for p in near[i] - set(items))
            best = sorted(score, key=lambda p: (-score[p], p))[:k]
            want |= {(customer, p, score[p], rank) for rank, p in enumerate(best, 1)}
        got = recommend.two_hop_item_recommendations(sets, graph.undirected_edges(sets), k).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    # A set without a customer is extended by the neighbours of its most linked product only.
    nameless = spark.createDataFrame([(None, [1, 2]), ("a", [2, 3]), ("b", [2, 4])], sets.schema)
    got = recommend.two_hop_item_recommendations(nameless, graph.undirected_edges(nameless)).collect()
    assert [tuple(r)[1:] for r in got if r.customer_id is None] == [(1, 1, 1), (3, 1, 2), (4, 1, 3)]


def test_two_hop_candidates_are_shuffled_once(spark):
    sets = spark.createDataFrame([("a", [1, 2]), ("b", [2, 3, 4])], "customer_id string, positives array<int>")
    ranked = recommend.two_hop_item_recommendations(sets, graph.undirected_edges(sets))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    by_customer = [line for line in plan.splitlines() if "Exchange hashpartitioning(customer_id" in line]
    assert len(by_customer) == 1 and "product_id_index" not in by_customer[0]


def test_hit_rate_counts(spark):
    recs = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "customer_id string, product_id_index int")
    held = spark.createDataFrame([("a", 2), ("b", 4), ("c", 1)], "customer_id string, product_id_index int")
    row = recommend.hit_rate(recs, held, "m").collect()[0]
    assert (row.model, row.customers, row.hits) == ("m", 3, 1)
    assert abs(row.hit_rate - 1 / 3) < 1e-12


def test_hit_rate_query(spark, sf001):
    rows = {r.model: r for r in catalog.recommender_hit_rate(spark, sf001).collect()}
    assert set(rows) == {"cross_domain", "als", "most_popular"}
    assert rows["als"].customers == rows["cross_domain"].customers > 0
    assert all(0 <= r.hits <= r.customers for r in rows.values())
