"""Laws that hold for any input: index bijections, sampling invariants, item pairs."""

import itertools
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from interaction_prep.operators import graph, sampling
from interaction_prep.operators.indexing import contiguous_index

keys = st.lists(st.text(alphabet="0123456789aZé", min_size=0, max_size=4), max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=keys, parts=st.integers(min_value=1, max_value=7))
def test_index_is_order_preserving_bijection(spark, no_coalesce, values, parts):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "k string").repartition(parts)
    rows = contiguous_index(df, "k").collect()
    want = sorted(set(values), key=lambda s: s.encode("utf-8"))
    assert [r.k for r in sorted(rows, key=lambda r: r.k_index)] == want
    assert sorted(r.k_index for r in rows) == list(range(len(want)))


def test_index_independent_of_partitioning(spark, no_coalesce):
    values = [(str(random.Random(i).randint(0, 10**6)),) for i in range(3000)]
    df = spark.createDataFrame(values, "k string")
    a = {r.k: r.k_index for r in contiguous_index(df.repartition(1), "k").collect()}
    b = {r.k: r.k_index for r in contiguous_index(df.repartition(13), "k").collect()}
    assert a == b


def _sets(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, positives array<int>")


def test_negative_sample_invariants_over_all_subsets(spark):
    n = 6
    rows = []
    for size in range(n + 1):
        for combo in itertools.combinations(range(n), size):
            rows.append((f"c{size}-{'_'.join(map(str, combo))}", list(combo)))
    out = sampling.negative_samples(_sets(spark, rows), n, 11).collect()
    assert len(out) == len(rows)
    for r in out:
        k = len(r.positives)
        assert len(r.negatives) == min(k, n - k)
        assert len(set(r.negatives)) == len(r.negatives)
        assert not set(r.negatives) & set(r.positives)
        assert all(0 <= x < n for x in r.negatives)


def test_negative_samples_are_uniform_and_repeatable(spark):
    rows = [(f"c{i}", [0, 3]) for i in range(6000)]
    df = _sets(spark, rows)
    first = {r.customer_id: tuple(sorted(r.negatives)) for r in sampling.negative_samples(df, 6, 5).collect()}
    again = {
        r.customer_id: tuple(sorted(r.negatives))
        for r in sampling.negative_samples(df.repartition(7), 6, 5).collect()
    }
    assert first == again
    counts = Counter(first.values())
    # 4 free products, 2 drawn: 6 equally likely subsets of 1000 expected draws each.
    assert len(counts) == 6
    assert all(900 < c < 1100 for c in counts.values())


def test_holdout_split_partitions_input(spark):
    rows = [("a", "p1"), ("a", "p1"), ("a", "p2"), ("b", "p3"), ("c", "p4"), ("c", "p5")]
    df = spark.createDataFrame(rows, "customer_id string, product_id string")
    labelled = sampling.label_holdout(df, 3).collect()
    assert Counter((r.customer_id, r.product_id) for r in labelled) == Counter(rows)
    tests = Counter(r.customer_id for r in labelled if r.split == "test")
    assert tests == {"a": 1, "b": 1, "c": 1}
    split = sampling.holdout_split(df.repartition(3), 3)
    assert split.test.count() == 3 and split.train.count() == 3
    again = sorted(tuple(r) for r in sampling.label_holdout(df.repartition(4), 3).collect())
    assert again == sorted(tuple(r) for r in labelled)


def test_pairs_of_each_item_set(spark):
    rows = [("a", [3, 1, 2, 7]), ("b", [5]), ("c", []), ("d", None)]
    for in_batches in (False, True):
        got = {r.customer_id: r.pairs for r in graph.item_pairs(_sets(spark, rows), in_batches).collect()}
        assert got == {"a": ["3-1", "3-2", "3-7", "1-2", "1-7", "2-7"], "b": [], "c": [], "d": None}


def test_item_edges_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(f"c{i}", sorted(rng.sample(range(30), rng.randint(0, 8)))) for i in range(200)]
    got = {(r.item_a, r.item_b): r.customers for r in graph.item_cooccurrence_counts(_sets(spark, rows)).collect()}
    want = Counter(p for _, s in rows for p in itertools.combinations(s, 2))
    assert got == dict(want)
    sym = {r.node: r.neighbors for r in graph.item_graph_symmetric(_sets(spark, rows)).collect()}
    for a, nbrs in sym.items():
        for b in nbrs:
            assert a in sym[b]
