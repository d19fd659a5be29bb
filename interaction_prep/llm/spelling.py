"""Groups of spelling variants: words one letter apart, each led to its far more frequent form.

Two words that differ by one inserted, deleted or replaced letter share one half of their letters,
so words are dealt to *shares* by length and half. Within a share they form a trie over letter
counts: letters fall into a few groups, and each level branches by how often the next group occurs.
Seen from a word, a near word has at most one letter too many in one group and one too few in
another. The depth-first search walks down with that budget of one surplus and one deficit and
checks the words of the leaves it reaches letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.text import LOWER
from interaction_prep.operators.grid_join import BLOCK_ROWS
from interaction_prep.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
GROUPS = 8
# Distinct words a task counts before it hands them on.
HELD_WORDS = 1 << 18
# Letters of the words that a task searches together, and of the pairs it compares at once.
SEARCHED = 1 << 20


def count_words(docs: DataFrame, min_length: int = 6, slip_every: int = 199) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` letters occurs in ``docs``.

    Words are runs of Latin letters, with A to Z lower-cased. So that rare misspellings are always
    at hand, one in ``slip_every`` pairs of document and word loses a letter, chosen by the checksum
    of ``<doc_id>:<word>``; 0 leaves the texts as they are. Null texts have no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")
    lower = LOWER.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])
            total.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = (text.as_py() or b"").translate(lower).decode("utf-8", "replace")
                words = Counter(runs.findall(text))
                if slip_every:
                    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    sums = [(word, crc32(word.encode(), start)) for word in words]
                    for word, h in sums:
                        if h % slip_every == 0:
                            at = h % len(word)
                            total[word[:at] + word[at + 1 :]] += words.pop(word)
                total.update(words)
                if len(total) > HELD_WORDS:
                    yield counted()
        yield counted()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    counts = rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.char_length("word") >= min_length)


class CountTrie:
    """Words of several shares arranged by their letter counts, one group of letters per level."""

    def __init__(self, share: np.ndarray, counts: np.ndarray):
        """``share`` numbers the shares of the words; ``counts`` has a column per group of letters."""
        self.order = np.lexsort([*counts.T[::-1], share])
        node = share[self.order]
        self.levels = []
        for column in counts[self.order].T:
            keys, node = np.unique((node << 32) + column, return_inverse=True)
            self.levels.append(keys)
        self.starts = np.searchsorted(node, np.arange(len(self.levels[-1]) + 1))

    def search(
        self, counts: np.ndarray, query: np.ndarray, node: np.ndarray, level: int = 0, surplus: int = 1, deficit: int = 1
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Queries and the leaves that they reach within the budget, depth first.

        ``query`` are rows of ``counts``, each standing at its ``node`` of ``level``.
        """
        if level == len(self.levels):
            yield query, node
            return
        keys = self.levels[level]
        for step in range(-deficit, surplus + 1):
            wanted = (node << 32) + counts[query, level] + step
            child = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[child] == wanted
            if found.any():
                left = surplus - (step > 0), deficit - (step < 0)
                yield from self.search(counts, query[found], child[found], level + 1, *left)

    def members(self, query: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of each query with every word of its leaf."""
        sizes = self.starts[leaf + 1] - self.starts[leaf]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.starts[leaf] - ends + sizes, sizes)
        return np.repeat(query, sizes), self.order[at]


def one_letter_apart(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row of ``b`` is one change away from that of ``a``, and the place of the change.

    Rows are letters padded with zeros. Where ``longer`` is true, ``b`` has one letter more.
    """
    differ = a != b
    place = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    moved = a[:, :-1] != b[:, 1:]
    last = np.where(moved.any(axis=1), moved.shape[1] - 1 - moved[:, ::-1].argmax(axis=1), -1)
    return np.where(longer, last < place, differ.sum(axis=1) == 1), place


def _near_in_shares(rows: pd.DataFrame) -> pd.DataFrame:
    """For the words of whole shares: number of near words found here, and the most frequent one."""
    words = rows["word"].to_numpy(str)
    letters = words.view(np.uint32).reshape(len(words), -1)
    letters = np.pad(letters, ((0, 0), (0, 1)))
    length = (letters > 0).sum(axis=1)
    short = rows["length"].to_numpy()
    group = np.where(letters > 0, letters % GROUPS, GROUPS)
    counts = np.stack([(group == g).sum(axis=1) for g in range(GROUPS)], axis=1)
    share = np.unique(rows["share"].to_numpy(), return_inverse=True)[1]
    n, ends, held = rows["n"].to_numpy(), rows["at_end"].to_numpy(), np.flatnonzero(rows["held"].to_numpy())
    place_in_order = np.unique(words, return_inverse=True)[1]

    trie = CountTrie(share[held], counts[held])
    found = []
    queries = np.flatnonzero(length == short)[: None if len(held) else 0]
    for query, leaf in trie.search(counts, queries, share[queries]):
        a, b = trie.members(query, leaf)
        b = held[b]
        step = max(1, SEARCHED // letters.shape[1])
        for lo in range(0, len(a), step):
            x, y = a[lo : lo + step], b[lo : lo + step]
            near, place = one_letter_apart(letters[x], letters[y], length[y] > length[x])
            # A letter doubled at the middle is found by both halves; the first half counts.
            near &= ~ends[x] | (place < short[x] // 2)
            found.append(np.stack([x[near], y[near]]))
    x, y = np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1)
    back = length[y] > length[x]
    x, y = np.concatenate([x, y[back]]), np.concatenate([y, x[back]])
    order = np.lexsort([place_in_order[y], -n[y], place_in_order[x]])
    x, y = x[order], y[order]
    first = np.flatnonzero(np.diff(place_in_order[x], prepend=-1))
    return pd.DataFrame(
        {"word": words[x[first]], "n_near": np.diff(first, append=len(x)), "form": words[y[first]], "form_n": n[y[first]]}
    )


def near_words(words: DataFrame, block: int = 64 * BLOCK_ROWS) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word of ``(word, n)`` with near words.

    ``form`` is the most frequent near word, the first in code-point order among equals. A share with
    more than ``block`` words is held in several blocks, each searched by all words of the share.
    """
    size = F.char_length("word")
    dealt = words.withColumn("length", F.explode(F.array(size, size - 1)))
    half, longer = F.floor(F.col("length") / 2).cast("int"), (size > F.col("length")).cast("int")
    dealt = dealt.select(
        "word",
        "n",
        "length",
        F.explode(
            F.array(
                F.struct(F.lit(False).alias("at_end"), F.substring("word", F.lit(1), half).alias("half")),
                F.struct(F.lit(True).alias("at_end"), F.substring("word", half + longer + 1, size).alias("half")),
            )
        ).alias("by"),
    ).select("word", "n", "length", "by.at_end", F.xxhash64("length", "by.at_end", "by.half").alias("key"))
    large = dealt.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (
        dealt.join(materialize(large), "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("word"), blocks))
        .withColumn("part", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("word", "n", "length", "at_end", F.xxhash64("key", "part").alias("share"), (F.col("own") == F.col("part")).alias("held"))
        .repartition("share")
        .sortWithinPartitions("length", "share")
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole shares, several at a time: the last one of a batch may go on in the next."""
        kept: list[pd.DataFrame] = []
        for frame in frames:
            open_share = frame["share"] == frame["share"].iloc[-1]
            kept.append(frame[~open_share])
            if len(kept[-1]) and sum(map(len, kept)) * int(frame["length"].iloc[-1] + 1) >= SEARCHED:
                yield _near_in_shares(pd.concat(kept))
                kept = []
            kept.append(frame[open_share])
        if kept:
            yield _near_in_shares(pd.concat(kept))

    found = dealt.mapInPandas(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, times_as_frequent: int = 5, slip_every: int = 0
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word with ``min_count`` occurrences or more.

    ``form`` is the word's most frequent near word if it occurs at least ``times_as_frequent`` times
    as often, else null. ``root`` is where the forms lead in the end, or the word itself.
    Repeated documents count each time. Without words the result is empty.
    """
    words = materialize(count_words(docs, min_length, slip_every).where(F.col("n") >= min_count))
    leads = F.col("form_n") >= times_as_frequent * F.col("n")
    named = materialize(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("form")).alias("form"),
            F.when(leads, F.col("form_n")).alias("form_n"),
        )
    )
    # Each step doubles the part of a chain that a root covers. Counts grow fivefold along a chain,
    # so few steps do.
    roots = materialize(named.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = longer.drop("next")
        if longer.where("next IS NOT NULL").isEmpty():
            break
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
