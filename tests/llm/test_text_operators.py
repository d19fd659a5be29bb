"""Text operators against brute force on small made-up tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from interaction_prep.llm import (
    language_id,
    language_model,
    mixing,
    packing,
    quality,
    repeated_text,
    simhash,
    spot_signatures,
    toxicity,
    vectors,
)

WORDS = "red iron boat over the hill and a green cat of old stone is far from home".split()


def made_up_texts(seed: int = 1) -> list[tuple]:
    """Random texts with copies, shared passages, an empty, a blank, a null and a very long one."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 9)) for _ in range(12)) for _ in range(6)]
    rows = []
    for i in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.4 else rng.choice(WORDS) + "é" * rng.randint(0, 3) for _ in range(rng.randint(1, 12))]
        rows.append((i, " ".join(parts)))
    rows[3], rows[4], rows[5] = (3, None), (4, ""), (5, " \n ")
    rows[6] = (6, "aB " * 5000)
    rows[7] = (7, rows[8][1])
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", -1, 0.5) for i, t in made_up_texts()]
    # "score" and "kept" clash with names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, score double").repartition(4)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", lowered(text))


def test_repeats_equal_brute_force(docs):
    length, seen, want = 20, set(), {}
    for i, text in sorted(made_up_texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for j in range(len(raw) - length + 1):
            if raw[j : j + length] in seen:
                gone[j : j + length] = b"\1" * length
            seen.add(raw[j : j + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = repeated_text.measure_repeats(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    cleaned = repeated_text.remove_repeats(docs, length)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert {r.doc_id for r in cleaned.where("text IS NULL").collect()} == {3}


def test_language_model_baseline_and_gain(docs):
    rows = made_up_texts()
    train = [t for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for t in train for w in [*words_of(t), "\n"])
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    for i, text in rows:
        tokens = [*words_of(text), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(tokens), n)
        assert got[i].n_known == sum(counts[w] > 0 for w in tokens)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_simhash_components_equal_brute_force(docs):
    def fingerprint(text):
        words = words_of(text)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in made_up_texts()}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    assert {r.doc_id for r in simhash.one_of_each(docs).collect()} == set(root.values())


def test_gray_index_finds_every_neighbour():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)
    values = np.unique(np.concatenate([base, (base[:, None] ^ flips).ravel()]))
    index = simhash.GrayIndex(values)
    got = set(zip(*(x.tolist() for x in index.within(index.values, 2))))
    apart = np.bitwise_count(index.values[:, None] ^ index.values[None])
    assert got == set(zip(*(x.tolist() for x in np.nonzero(apart <= 2))))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.15, base[:5]])
    table = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [1.0]), (204, [None] * 16)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>"), cell_rows=20, block_rows=16)
    got = {r.vec_id: r for r in got.collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    label = simhash.smallest_linked(len(rows), *np.nonzero(links))
    assert [got[i].component_id for i in range(len(rows))] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_vectors_of_uneven_spread_link_across_cells(spark):
    rng = np.random.default_rng(8)
    spread = 1 / np.arange(1, 65)
    rows = rng.normal(size=(1500, 64)) * spread
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table, cell_rows=40, block_rows=64).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert [got[i] for i in range(len(rows))] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_viterbi_path_is_optimal():
    rng = np.random.default_rng(4)
    lengths = rng.integers(0, 40, 25)
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    path, penalty, at = language_id.best_path(scores, lengths, 2.5, width=7), 2.5, 0
    for n in lengths[lengths > 0]:
        at = int(at)
        part, chosen = scores[at : at + n], path[at : at + n]
        best = part[0]
        for row in part[1:]:
            best = np.maximum(best, best.max() - penalty) + row
        value = part[np.arange(n), chosen].sum() - penalty * (np.diff(chosen) != 0).sum()
        assert value == pytest.approx(best.max(), abs=1e-3)
        at += n


def test_languages_and_spans(spark):
    rng = random.Random(5)
    cyrillic = "дом река старый город вода лес".split()
    text = lambda words, n=40: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(WORDS if i % 2 else cyrillic), "en" if i % 2 else "ru") for i in range(60)]
    rows += [(100, text(WORDS) + " " + text(cyrillic, 90), None), (101, "12 34!", None), (102, None, "en")]
    rows += [(103, "— • ═ × " * 30, None), (104, "🙂" * 50, None), (105, "— " * 50 + "дом", None)]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:60])
    assert [(s.lang, s.first_word, s.words) for s in got[100].spans] == [("en", 0, 40), ("ru", 40, 90)]
    assert got[100].lang_pred == "ru" and got[101].lang_pred == got[102].lang_pred == "und"
    assert got[103].lang_pred == got[104].lang_pred == "und" and got[103].score == got[104].score == 0
    assert got[105].lang_pred != "und"


def test_packing_keeps_every_token_and_its_rules(docs):
    got = packing.pack_sequences(docs, capacity=50, shard_chars=9000).collect()
    texts = dict(made_up_texts())
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append((r.first_token, r.text))
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in texts.items():
        joined = " ".join(x[1] for x in sorted(by_doc.get(i, [])))
        assert joined.split() == (text or "").split()
    for rows in by_sequence.values():
        assert sum(r.n_tokens for r in rows) <= 50
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert not {7, 8} <= {r.doc_id for r in rows}


def test_best_fit_takes_the_tightest_compatible_bin():
    #                  sizes            sources          clusters
    assert packing.best_fit([7, 6, 3, 3, 4], [0, 1, 2, 2, 3], [0, 1, 0, 2, 3], 10, [1] * 4) == [0, 1, 1, 0, 2]


@pytest.mark.parametrize("shares", [[1], [9, 1], [1] * 20])
def test_sequences_are_full_and_no_source_exceeds_its_quota(spark, shares):
    rng = random.Random(4)
    sources = rng.choices(range(len(shares)), shares, k=6000)
    rows = [(i, f"s{s}", " ".join(f"w{i}" for _ in range(rng.randint(20, 80)))) for i, s in enumerate(sources)]
    got = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, source string, text string"), 1024).toPandas()
    assert got.n_tokens.sum() >= 0.95 * 1024 * got.sequence_id.nunique()
    limit = {f"s{s}": 1024 * max(0.25, min(1, 2.2 * share / sum(shares))) for s, share in enumerate(shares)}
    for (_, source), rows in got.groupby(["sequence_id", "source"]):
        assert rows.sort_values("slot").n_tokens[:-1].sum() < limit[source]


def test_given_clusters_are_packed_apart(spark):
    rows = [(i, "s", f"text number {i}", i % 3 if i < 30 else None) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, group long")
    got = packing.pack_sequences(table, 100, cluster="group").toPandas()
    assert len(got) == 40
    for _, rows in got[got.doc_id < 30].groupby("sequence_id"):
        assert (rows.doc_id % 3).is_unique


def test_mixing_meets_reachable_targets(spark):
    rng = random.Random(6)
    other = "dampf schiff berg und tal mit haus wasser der die".split()
    rows = [(i, " ".join(rng.choice(WORDS if i % 4 else other) for _ in range(30 + i)), "a" if i % 4 else "b") for i in range(120)]
    table = spark.createDataFrame(rows + [(500, None, None)], "doc_id long, text string, domain string")
    got = mixing.mix_to_targets(table, table.select("doc_id", "domain"), weights={"a": 0.5, "b": 0.5}).toPandas()
    total = (got.rate * got.n_tokens).groupby(got.domain).sum()
    assert total["a"] == pytest.approx(total["b"], rel=0.02) and (got.rate >= 0).all() and len(got) == 121
    assert mixing.mixed_corpus(table, table.select("doc_id", "domain"), 0.5).columns == table.columns


def test_edited_texts_and_fingerprints(docs):
    rows = sorted(((i, t or "") for i, t in made_up_texts()), reverse=True)
    got = {r.doc_id: r for r in spot_signatures.compare_with_edited(docs).collect()}
    for place, (i, text) in enumerate(rows):
        after, half = rows[(place + 1) % len(rows)][1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1
    assert got[7].fingerprint == got[8].fingerprint


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_spot_signature_groups_equal_all_pairs(spark, least):
    rng = random.Random(3)
    bases = [[rng.choice(WORDS) + rng.choice(["", "", str(rng.randint(0, 30))]) for _ in range(40)] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "of the"), (3, "stone"), (None, "stone")]
    for i in range(10, 110):
        words = list(bases[min(rng.randint(0, 11), 5)])
        for _ in range(rng.choice([0, 0, 1, 1, 2, 8])):
            words[rng.randrange(40)] = f"new{rng.randint(0, 99)}"
        rows.append((i, " ".join(words[: rng.choice([20, 36, 40, 40])])))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    own = spot_signatures.spots(F.col("text"), spot_signatures.common_words(table))
    sets = {r[0]: set(r[1]) for r in table.select("doc_id", own).collect() if r[0] is not None}
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            a, b = sets[i], sets[j]
            if a == b or len(a & b) >= least * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    got = spot_signatures.near_duplicates(table, least).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == component
    assert [r.component_id for r in got if r.doc_id is None] == [3]
    assert 5 < len(set(component.values())) < 90


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(30)]
        toxic, poor = i % 5 == 0, i % 3 == 0
        if toxic:
            words[rng.randint(0, 29)] = rng.choice(["vulgrim", "vulgrant", "idiot"])
        rows.append((i, " ".join(w + "%%%" if poor else w for w in words)))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for score, column in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        got = score(table, marks)
        assert got.count() == len(rows) and got.where("score BETWEEN 0 AND 1").count() == len(rows)
        held = got.where("held_out").join(marks, "doc_id").where(F.col(column).isNotNull())
        assert held.where(F.col("predicted") == F.col(column)).count() >= 0.95 * held.count() > 50
    assert toxicity.without_toxic(table, marks).where("doc_id >= 900").count() == 2


def test_empty_tables(docs):
    none = docs.limit(0)
    labels = none.selectExpr("doc_id", "1 AS quality", "1 AS toxic")
    results = [
        repeated_text.remove_repeats(none),
        language_model.score_documents(none),
        simhash.one_of_each(none),
        packing.pack_sequences(none),
        quality.score_quality(none, labels),
        toxicity.score_toxicity(none, labels),
        language_id.identify_languages(none),
        spot_signatures.compare_with_edited(none),
        spot_signatures.near_duplicates(none),
        mixing.mixed_corpus(none, none.selectExpr("doc_id", "lang AS domain"), 0.5),
        vectors.near_duplicate_vectors(none.selectExpr("doc_id AS vec_id", "array(score) AS embedding")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
