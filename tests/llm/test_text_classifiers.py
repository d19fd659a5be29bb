"""Scores of a text depend on that text alone, and many languages can be told apart."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest

from interaction_prep.llm import language_id, quality


def _texts(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé ", k=draw.choice([0, 1, 2, 3, 30, 400]))) for _ in range(n)]


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b" ".join([*raw, b""]), np.uint8), np.cumsum([0, *(len(x) + 1 for x in raw)])


def test_terms_and_sequences_do_not_reach_into_other_texts():
    texts = _texts(1, 60)
    data, starts = _joined(texts)
    terms, codes = quality.term_counts(data, starts), language_id.sequence_codes(data, starts)
    for i, text in enumerate(texts):
        alone = _joined([text])
        assert np.array_equal(terms[i], quality.term_counts(*alone)[0])
        assert np.array_equal(codes[starts[i] : starts[i + 1]], language_id.sequence_codes(*alone))


def test_quality_does_not_depend_on_partitions(spark):
    texts = _texts(2, 400)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 3 % 2) for i in range(400)], "doc_id int, quality int")
    runs = [quality.score_quality(docs.repartition(n), labels).collect() for n in (1, 7)]
    a, b = ({r.doc_id: r.score for r in rows} for rows in runs)
    assert a.keys() == b.keys() and max(abs(a[i] - b[i]) for i in a) < 1e-4
    by_text = {}
    for i, score in a.items():
        assert abs(by_text.setdefault(texts[i], score) - score) < 1e-4


@pytest.mark.parametrize("width", [1, 3, 256])
def test_best_path_equals_all_paths(width):
    draw = np.random.default_rng(4)
    lengths = np.array([1, 0, 6, 3, 5])
    scores = draw.normal(size=(lengths.sum(), 3)).astype(np.float32) * 2
    path = language_id.best_path(scores, lengths, penalty=1.5, width=width)
    for end, n in zip(np.cumsum(lengths), lengths):
        mine = scores[end - n : end]
        value = lambda p: sum(mine[i, x] for i, x in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        assert value(path[end - n : end]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=n))), abs=1e-4)


def test_two_hundred_languages_in_bounded_memory():
    lengths = np.array([4] * 2000 + [3000])
    truth = np.repeat(np.arange(len(lengths)) % 200, lengths)
    truth[-1500:] = 199
    scores = np.full((len(truth), 200), -9, dtype=np.float32)
    scores[np.arange(len(truth)), truth] = 0
    tracemalloc.start()
    path = language_id.best_path(scores, lengths, penalty=12.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(path, truth)
    assert peak < 1_500_000_000


def test_signs_that_are_letters_have_a_language(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("good words here", "en"), ("gute Worte hier", "de")] * 30)]
    rows += [(100, "µ", None), (101, "— • 5", None), (102, "", None), (103, None, None), (104, "º 7", None)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert {got[i][0] for i in (100, 104)} <= {"en", "de"}
    assert [got[i] for i in (101, 102, 103)] == [("und", 0.0)] * 3
    assert all(0 <= score <= 1 for _, score in got.values())
