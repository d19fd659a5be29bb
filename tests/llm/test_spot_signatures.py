"""Fingerprints from words after common words: spots against a plain version, and the order of documents."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from interaction_prep.llm import spot_signatures
from interaction_prep.operators.grid_join import grid_join

# Made-up running text in three scripts: common words of each among random ones.
SCRIPTS = [("the of and to", "abcdefgh"), ("не и на что", "абвгдежз"), ("の は を に", "日本語文字漢東京")]


def _texts(n: int = 90) -> list[tuple[int, str]]:
    draw = random.Random(11)
    rows = []
    for i in range(n):
        common, letters = SCRIPTS[i % 3]
        words = [
            draw.choice(common.split()) if draw.random() < 0.3 else "".join(draw.choices(letters, k=draw.randint(3, 7)))
            for _ in range(draw.choice([3, 40, 150]))
        ]
        rows.append((i * 7, draw.choice([" ", ", ", " - "]).join(words).capitalize()))
    return rows + [(1, ""), (2, None), (3, "..."), (4, "the of the"), (5, " ".join(f"{i}x{i}" for i in range(40)))]


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def _common(rows: list[tuple[int, str]]) -> set[str]:
    counts = Counter(w for _, text in rows for w in _words(text) if len(w) <= 5)
    totals = Counter()
    for word, n in counts.items():
        totals[ord(word[0]) >> 8] += n
    return {w for w, n in counts.items() if n >= 0.01 * totals[ord(w[0]) >> 8]}


def _spots(text: str | None, common: set[str]) -> set[str]:
    runs = [[]]
    for k, word in enumerate(_words(text)):
        if k and word in common:
            runs.append([])
        else:
            runs[-1].append(word)
    parts = [run[i : i + 16] for run in runs for i in range(0, len(run), 16)]
    return {"".join(f" {word}" for word in part[:2]) for part in parts}


def test_spots_equal_a_plain_version(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    common = spot_signatures.common_words(docs)
    assert set(common) == _common(rows) and {"the", "не", "の"} <= set(common)
    want = [(i, spot) for i, text in rows for spot in _spots(text, set(common))]
    hashed = spark.createDataFrame(want, "doc_id int, spot string").select("doc_id", F.hash("spot")).collect()
    own = spot_signatures.spots(F.col("text"), common)
    got = docs.select("doc_id", F.explode(own)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, hashed))
    # Different texts have different fingerprints in every script.
    prints = [tuple(r[0]) for r in docs.where("length(text) > 30").select(own).collect()]
    assert len(set(prints)) == len(prints) > 50


def test_next_document_over_many_groups(spark):
    rows = _texts()
    docs = spark.createDataFrame([*rows, (None, "last of all")], "doc_id long, text string").repartition(6)
    for chars in (1, 500, 3000, 10**9):
        got = spot_signatures.beside_next_document(docs, {"size": F.length("text")}, chars).collect()
        line = [*sorted(rows, key=lambda r: -r[0]), (None, "last of all")]
        want = {i: (text or "", line[(k + 1) % len(line)][1] or "") for k, (i, text) in enumerate(line)}
        assert len(got) == len(line)
        assert {r.doc_id: (r.text, r.next_text) for r in got} == want
        assert all(r.next_size == len(r.next_text) for r in got)


def test_edited_text_and_likeness(spark):
    rows = sorted(_texts(), reverse=True)
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, own double")
    common = set(spot_signatures.common_words(docs))
    got = {r.doc_id: r for r in spot_signatures.compare_with_edited(docs).collect()}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for k, (i, text) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own = _spots(text, common)
        assert abs(got[i].near_edited - alike(own, _spots(edited, common))) < 1e-9
        assert abs(got[i].near_next - alike(own, _spots(following, common))) < 1e-9
        assert len(got[i].fingerprint) == 8 * len(own)


def _edited_copies(n: int) -> list[list[int]]:
    """Made-up fingerprints: copies of two texts that share half their spots, each with up to six spots replaced."""
    draw = random.Random(5)
    sources = [list(range(24)), list(range(12, 36))]
    copies = []
    for i in range(n):
        source = sources[i % 4 == 0]
        kept = draw.sample(source, len(source) - draw.randint(0, 6))
        copies.append(sorted({*kept, *(draw.randrange(100, 10**9) for _ in range(24 - len(kept)))}))
    return copies


def test_groups_among_many_edited_copies(spark, monkeypatch):
    compared = []

    def counted(left, right, key):
        pairs = grid_join(left, right, key)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(spot_signatures, "grid_join", counted)
    monkeypatch.setattr(spot_signatures, "CROWD", 16, raising=False)
    copies = _edited_copies(800)
    prints = spark.createDataFrame(list(enumerate(copies)), "doc_id long, own array<int>")
    prints = prints.withColumn("set_id", F.xxhash64("own"))
    groups = spot_signatures.fingerprint_groups(prints, 0.8)
    got = {r.doc_id: r.component_id for r in prints.join(groups, "set_id").collect()}

    want, sets = {}, [set(own) for own in copies]
    for first in range(len(sets)):
        reached = [] if first in want else [first]
        for i in reached:
            want[i] = first
            alike = (j for j, own in enumerate(sets) if j not in want and len(own & sets[i]) >= 0.8 * len(own | sets[i]))
            reached.extend(j for j in alike if j not in reached)
    assert got == want
    assert len(set(want.values())) > 100
    # Each copy meets a few others, not all of them.
    assert sum(compared) < 20 * len(copies)
