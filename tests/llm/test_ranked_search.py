"""Ranked search against scores of all pairs of item and document."""

import math
import random
import re
from collections import Counter

import pytest

from interaction_prep.llm import ranked_search


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def _ranked(docs, items, k):
    held = [(doc_id, terms, terms.total()) for doc_id, text in docs if (terms := _terms(text))]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, terms, _ in held for t in terms)
    result = []
    for item, text in items:
        scores = []
        for doc_id, terms, n in held:
            m = 100 - 75 + 75 * n * n_docs // n_terms
            score = 0
            for t, repeats in _terms(text).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += repeats * weight * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * m))
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        result += [(item, i + 1, doc_id, -s) for i, (s, _, doc_id) in enumerate(sorted(scores)[:k])]
    return result


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Über", "naïve", "日本語", "The", "the", "of"]
    weights = [1 / (i + 1) for i in range(400)] + [0.1, 0.1, 0.1, 2, 2, 2]
    texts = [(i, ", ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 200])))) for i in range(1500)]
    return texts + [(None, texts[5][1]), (5, texts[5][1]), (9001, texts[5][1]), (9002, ""), (9003, None), (9004, "..."), (9005, "w7 " * 40_000)]


@pytest.fixture(scope="module")
def items(docs):
    passages = [(i, docs[i * 30][1][:300]) for i in range(40)]
    return passages + [(100, "w3 w3 W3 w399"), (101, "unheard"), (102, ""), (103, None), (104, "the of"), (105, docs[5][1])]


@pytest.mark.parametrize("query_bytes", [1 << 22, 1000])
def test_equals_all_scores(spark, docs, items, query_bytes):
    table = spark.createDataFrame([(*r, 1.5) for r in docs], "doc_id long, text string, score double").repartition(4)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = ranked_search.rank_documents(table, queries, k=10, query_bytes=query_bytes)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_ranked(docs, items, 10), key=key)


def test_empty_tables(spark, docs, items):
    table, queries = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert ranked_search.rank_documents(table.limit(0), queries).collect() == []
    assert ranked_search.rank_documents(table, queries.limit(0)).collect() == []
