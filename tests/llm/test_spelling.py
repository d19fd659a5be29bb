"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from interaction_prep.llm import spelling


def _apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(rows, slip_every):
    total = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if slip_every and h % slip_every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            total[run] += 1
    words = {w: n for w, n in total.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if _apart(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        if found and words[best := min(found, key=lambda x: (-words[x], x))] >= 5 * words[w]:
            form[w] = best
    result = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        result.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return result


@pytest.fixture(scope="module")
def rows():
    # Invented words over few letters, so that many are one letter apart, some in chains.
    draw = random.Random(7)
    words = ["".join(draw.choice("aébß") for _ in range(draw.randint(5, 8))) for _ in range(300)]
    words += ["aaabbb" + "a" * i for i in range(4)]
    weights = [draw.choice([1, 1, 3, 20, 150]) for _ in words]
    texts = [(i, " ".join(draw.choices(words, weights, k=60))) for i in range(200)]
    long_word = "Ü" * 4000
    odd = [(None, "Aaabbb aaabbb"), (7, ""), (8, None), (9, "x1y ×÷×÷×÷ tail"), (3, texts[3][1])]
    return texts + odd + [(500 + i, f"{long_word} {long_word}ü") for i in range(6)]


@pytest.mark.parametrize("slip_every", [0, 13])
def test_equals_all_pairs(spark, no_coalesce, rows, slip_every):
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, word string")
    found = spelling.spelling_variants(docs.repartition(5), slip_every=slip_every)
    assert {tuple(r) for r in found.collect()} == _variants(rows, slip_every)


def test_large_shares_are_searched_in_blocks(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = spelling.count_words(docs, slip_every=0)
    whole = {tuple(r) for r in spelling.near_words(words).collect()}
    assert whole and {tuple(r) for r in spelling.near_words(words, block=5).collect()} == whole


def test_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 ab")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
