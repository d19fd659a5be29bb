"""Iterative graph algorithms against brute-force versions on small random graphs."""

import random

import numpy as np
from pyspark.sql import functions as F

from interaction_prep.operators import graph_algorithms as ga


def _graph(spark, n, edges):
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node int")
    e = spark.createDataFrame(edges, "item_a int, item_b int")
    return nodes, ga.both_directions(e)


def _random_edges(seed, n, m):
    rng = random.Random(seed)
    edges = set()
    while len(edges) < m:
        a, b = rng.sample(range(n), 2)
        edges.add((min(a, b), max(a, b)))
    return sorted(edges)


def _components(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components(spark):
    n = 60
    edges = _random_edges(1, n, 45) + [(58, 59)]
    nodes, e = _graph(spark, n, edges)
    got = {r.node: r.component for r in ga.connected_components(nodes, e).collect()}
    assert got == _components(n, edges)


def test_pagerank_matches_power_iteration(spark):
    n = 40
    edges = _random_edges(2, 35, 60)  # nodes 35..39 have no edges
    nodes, e = _graph(spark, n, edges)
    got = {r.node: r.rank for r in ga.pagerank(nodes, e).collect()}
    adj = [[] for _ in range(n)]
    for a, b in edges:
        adj[a].append(b)
        adj[b].append(a)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[v] for v in range(n) if not adj[v])
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for u in range(n):
            for v in adj[u]:
                new[v] += 0.85 * r[u] / len(adj[u])
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in range(n):
        assert abs(got[v] - r[v]) / r[v] < 1e-4


def test_label_propagation_separates_cliques(spark):
    clique = lambda base: [(base + i, base + j) for i in range(5) for j in range(i + 1, 5)]
    edges = clique(0) + clique(10) + [(4, 10)]
    nodes, e = _graph(spark, 20, edges)
    got = {r.node: r.community for r in ga.label_propagation(nodes, e).collect()}
    assert len({got[v] for v in range(5)}) == 1
    assert len({got[v] for v in range(11, 15)}) == 1
    assert got[0] != got[12]
    assert got[19] == 19


def test_random_walks_follow_edges_and_repeat(spark):
    edges = _random_edges(3, 20, 30)
    e = spark.createDataFrame(edges, "item_a int, item_b int")
    both = ga.both_directions(e)
    adj = both.groupBy(F.col("src").alias("node")).agg(F.collect_list("dst").alias("neighbors"))
    walks = ga.random_walks(adj, length=6, walks_per_node=2, seed=9).collect()
    pairs = {(a, b) for a, b in edges} | {(b, a) for a, b in edges}
    for w in walks:
        assert w.path[0] == w.start_node and len(w.path) == 6
        assert all((x, y) in pairs for x, y in zip(w.path, w.path[1:]))
    again = ga.random_walks(adj.repartition(5), length=6, walks_per_node=2, seed=9).collect()
    assert sorted(map(tuple, walks)) == sorted(map(tuple, again))


def test_k_core_equals_brute_force(spark):
    rng = random.Random(5)
    pairs = {(f"c{rng.randint(0, 40)}", f"p{rng.randint(0, 25)}") for _ in range(220)}
    df = spark.createDataFrame(sorted(pairs), "customer_id string, product_id string")
    got = {tuple(r) for r in ga.k_core(df, 3, 3, "customer_id", "product_id").collect()}
    want = set(pairs)
    while True:
        cc, pc = {}, {}
        for c, p in want:
            cc[c] = cc.get(c, 0) + 1
            pc[p] = pc.get(p, 0) + 1
        kept = {(c, p) for c, p in want if cc[c] >= 3 and pc[p] >= 3}
        if kept == want:
            break
        want = kept
    assert got == want


def test_long_path_is_one_component(spark):
    n = 1000
    nodes = spark.range(n).toDF("node")
    path = spark.range(n - 1).selectExpr("(id * 37) % 1000 AS src", "((id + 1) * 37) % 1000 AS dst")
    got = ga.connected_components(nodes, path)
    assert got.count() == n and [r.component for r in got.select("component").distinct().collect()] == [0]


def test_linked_pair_shares_a_community(spark):
    nodes, e = _graph(spark, 3, [(0, 1)])
    got = {r.node: r.community for r in ga.label_propagation(nodes, e).collect()}
    assert got[0] == got[1] and got[2] == 2


def test_customer_walks_follow_shared_products(spark):
    rng = random.Random(8)
    pairs = {(f"c{rng.randint(0, 30)}", f"p{rng.randint(0, 15)}") for _ in range(90)}
    df = spark.createDataFrame(sorted(pairs), "customer_id string, product_id string")
    walk = lambda d: sorted(map(tuple, ga.bipartite_walks(d, "customer_id", "product_id", length=5).collect()))
    got = walk(df)
    bought = {}
    for c, p in pairs:
        bought.setdefault(c, set()).add(p)
    for _, start, path in got:
        assert path[0] == start
        assert all(a != b and bought[a] & bought[b] for a, b in zip(path, path[1:]))
    assert got == walk(df.repartition(7))
