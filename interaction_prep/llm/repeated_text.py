"""Remove passages that already stand earlier in the corpus, to the byte.

A byte goes if some string of ``length`` bytes that covers it also starts earlier (in a document
with a smaller id, or further left in the same one). Ranking every position of the corpus by
prefix doubling finds these strings, but sorting every byte position several times multiplies
the size of the input. Two observations keep the sorts small:

* Every string of ``length`` bytes holds an *anchor*: the position with the smallest hash among
  those whose next ``length / 2`` bytes lie inside it. Equal strings have equal anchors at equal
  offsets, so the first round ranks anchors only, about one position in 25.
* Anchors are ranked by the pair (rank of their next ``length / 2`` bytes, rank of the text from
  ``length / 2`` before to ``length`` after them). An anchor whose first rank is unique is done,
  and so is one whose whole pair stands earlier: all its strings do.

What is left are the edges of repeated passages. There the second round doubles the compared
length: each starting position is ranked by the pair of ranks of its two halves, and it is a
repeat unless it is the first of its rank. Both rounds sort (rank pair, position) in buckets
by rank. Ranks are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.blocks import (
    ask,
    asked_keys,
    bucket_count,
    for_blocks,
    from_bytes,
    in_order,
    keep_partitioned,
    questions,
    text_blocks,
)
from interaction_prep.llm.text import RollingHash, mix, pack, unpack

REPORT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
)
ANSWER_SCHEMA = "bucket int, block long, verdicts binary"
POSITION_BITS = np.uint64(30)
FIRST, EDGE, REPEAT = 0, 1, 2


class _Anchors:
    """The anchors of a block, with the starting positions that each of them stands for."""

    def __init__(self, row: pd.Series, length: int):
        half = length // 2
        self.data = unpack(row.texts, np.uint8)
        self.doc_starts = unpack(row.starts, np.int64)
        self.ids = unpack(row.doc_ids, np.int64)
        self.hashes = RollingHash(self.data)
        n = len(self.data) - length + 1
        doc_ends = self.doc_starts[1:] - 1
        room = np.zeros(max(n, 0) + 1, dtype=np.int32)
        sizes = doc_ends - self.doc_starts[:-1]
        fits = sizes >= length
        np.add.at(room, self.doc_starts[:-1][fits], 1)
        np.add.at(room, (doc_ends - length + 1)[fits], -1)
        self.starts = np.flatnonzero(np.cumsum(room[:-1]) > 0)
        self.at = np.zeros(0, dtype=np.int64)
        self.first = np.zeros(0, dtype=np.int64)
        if not len(self.starts):
            return
        ranks = self.hashes.windows(half)
        mask = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
        order = (ranks & ~mask) | np.arange(len(ranks), dtype=np.uint64)
        width, reach = length - half + 1, 1
        while reach * 2 <= width:
            order = np.minimum(order[:-reach], order[reach:])
            reach *= 2
        if width > reach:
            order = np.minimum(order[: -(width - reach)], order[width - reach :])
        chosen = (order[self.starts] & mask).astype(np.int64)
        self.first = np.flatnonzero(np.diff(chosen, prepend=-1))
        self.at = chosen[self.first]
        self.rank = ranks[self.at]
        doc = np.searchsorted(self.doc_starts, self.at, side="right") - 1
        low = np.maximum(self.at - half, self.doc_starts[doc])
        high = np.minimum(self.at + length, doc_ends[doc])
        around = self.hashes.ranges(low, high)
        self.around = mix(around * np.uint64(3) + (self.at - low).astype(np.uint64))

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, side="right") - 1


def _first_of_each(ids: np.ndarray, positions: np.ndarray, *keys: np.ndarray):
    """Sort by keys, then document id and position: the order, and which rows open a new key."""
    order = np.lexsort((positions, ids, *keys[::-1]))
    opens = np.zeros(len(order), dtype=bool)
    opens[:1] = True
    for key in keys:
        ranked = key[order]
        opens[1:] |= ranked[1:] != ranked[:-1]
    return order, opens


def measure_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """How many bytes and spans of each document go, and the SHA-256 digest of what is left.

    See ``remove_repeats``.
    """

    def report(row: pd.Series, a: _Anchors, gone: np.ndarray) -> pd.DataFrame:
        opens = np.diff(gone.astype(np.int8), prepend=0) == 1
        rows = []
        for lo, hi in zip(a.doc_starts, a.doc_starts[1:] - 1):
            kept = a.data[lo:hi][~gone[lo:hi]].tobytes()
            digest = hashlib.sha256(kept).hexdigest()
            rows.append((hi - lo, hi - lo - len(kept), int(opens[lo:hi].sum()), digest))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
        ids = pd.Series(a.ids, dtype="Int64")
        ids[unpack(row.nulls, np.uint8).astype(bool)] = pd.NA
        out.insert(0, "doc_id", ids)
        return out

    return _cut(docs, length, report, REPORT_SCHEMA, others=False)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with all columns; ``text`` lacks passages of ``length`` bytes or more that stand earlier.

    A character that a cut splits goes as well. A null text stays null. Strings are compared on the input, so two overlapping repeats both go. Matches never cross
    documents. A null text counts as empty; a null id sorts before all others. Rows that share
    an id are taken in an arbitrary order. An empty table gives an empty result.
    """

    def rewrite(row: pd.Series, a: _Anchors, gone: np.ndarray) -> pd.DataFrame:
        out = from_bytes(row.others).to_pandas(types_mapper=_nullable)
        missing = out.pop(mark)
        spans = zip(a.doc_starts, a.doc_starts[1:] - 1)
        texts = [a.data[lo:hi][~gone[lo:hi]].tobytes().decode("utf-8", "ignore") for lo, hi in spans]
        out["text"] = pd.Series(texts, dtype=object).where(~missing.astype(bool), None)
        return out[columns]

    columns = docs.columns
    mark = "missing" + "_" * max(map(len, columns))  # longer than any column's name
    marked = docs.withColumn(mark, F.col("text").isNull())
    return _cut(marked, length, rewrite, docs.schema, others=True)


def _nullable(kind: pa.DataType):
    """Pandas types that keep whole numbers with nulls exact."""
    return {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype(), pa.bool_(): pd.BooleanDtype()}.get(kind)


def _cut(docs: DataFrame, length: int, finish: Callable, schema, others: bool) -> DataFrame:
    """Find the repeated bytes and let ``finish(row, anchors, gone)`` make each block's result."""
    blocks = text_blocks(docs, others=others)
    buckets = bucket_count(blocks)

    def ids_of(row: pd.Series) -> np.ndarray:
        ids = unpack(row.doc_ids, np.int64).copy()
        ids[unpack(row.nulls, np.uint8).astype(bool)] = np.iinfo(np.int64).min
        return ids

    def anchor_pairs(row: pd.Series):
        """The earliest anchor of every rank pair of a block, in rank order."""
        a = _Anchors(row, length)
        if not len(a.at):
            return a, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
        ids = ids_of(row)[a.document_of(a.at)]
        order, opens = _first_of_each(ids, a.at, a.rank, a.around)
        return a, ids, order, opens

    def ask_anchors(row: pd.Series) -> pd.DataFrame:
        a, ids, order, opens = anchor_pairs(row)
        mine = order[opens]
        if not len(mine):
            return questions(row.block, np.zeros(0, np.uint64), np.zeros(0, np.uint64), 1)
        notes = np.stack([a.around[mine], ids[mine].view(np.uint64)], axis=1)
        return questions(row.block, a.rank[mine], notes.view([("a", "u8"), ("d", "u8")])[:, 0], buckets)

    def rank_pairs(asked: pd.DataFrame) -> pd.DataFrame:
        keys = asked_keys(asked)
        notes = np.concatenate([unpack(x, [("a", "u8"), ("d", "u8")]) for x in asked["notes"]])
        block = np.repeat(asked["block"].to_numpy(), [len(k) for k in keys])
        rank, around = np.concatenate(keys), notes["a"]
        order, opens = _first_of_each(notes["d"].view(np.int64), block, rank, around)
        ranked = rank[order]
        group = np.cumsum(np.diff(ranked, prepend=~ranked[:1]) != 0) - 1
        several = np.bincount(group, opens) > 1
        verdict = np.empty(len(order), dtype=np.uint8)
        verdict[order] = np.where(~opens, REPEAT, np.where(several[group], EDGE, FIRST))
        return _answer(asked, verdict, keys)

    first_round = keep_partitioned(
        ask(blocks, ask_anchors).groupBy("bucket").applyInPandas(rank_pairs, ANSWER_SCHEMA),
        "block",
    )

    def settle(row: pd.Series, received: pd.DataFrame):
        """Anchors with their verdicts, and the starting positions still open."""
        a, _, order, opens = anchor_pairs(row)
        verdict = np.full(len(order), REPEAT, dtype=np.uint8)
        verdict[order[opens]] = in_order(received, "verdicts", np.uint8)
        per_start = np.repeat(verdict, np.diff(np.append(a.first, len(a.starts))))
        open_starts = a.starts[per_start == EDGE] if len(order) else a.starts[:0]
        return a, a.starts[per_start == REPEAT] if len(order) else a.starts[:0], open_starts

    def string_ranks(row: pd.Series, a: _Anchors, starts: np.ndarray):
        middle = starts + length // 2
        left, right = a.hashes.ranges(starts, middle), a.hashes.ranges(middle, starts + length)
        rank = mix(left * np.uint64(0xD6E8FEB86659FD93) + right)
        ids = ids_of(row)[a.document_of(starts)]
        return ids, *_first_of_each(ids, starts, rank), rank

    def ask_strings(row: pd.Series, received: pd.DataFrame) -> pd.DataFrame:
        a, _, starts = settle(row, received)
        ids, order, opens, rank = string_ranks(row, a, starts)
        mine = order[opens]
        return questions(row.block, rank[mine], ids[mine], buckets)

    def rank_strings(asked: pd.DataFrame) -> pd.DataFrame:
        keys = asked_keys(asked)
        ids = np.concatenate([unpack(x, np.int64) for x in asked["notes"]])
        block = np.repeat(asked["block"].to_numpy(), [len(k) for k in keys])
        order, opens = _first_of_each(ids, block, np.concatenate(keys))
        verdict = np.empty(len(order), dtype=np.uint8)
        verdict[order] = np.where(opens, FIRST, REPEAT)
        return _answer(asked, verdict, keys)

    second_round = (
        for_blocks(blocks, first_round, ask_strings, "bucket int, block long, keys binary, notes binary")
        .groupBy("bucket")
        .applyInPandas(rank_strings, ANSWER_SCHEMA)
    )

    def cut(row: pd.Series, received: pd.DataFrame) -> pd.DataFrame:
        second = received["bucket"] < 0
        a, repeats, starts = settle(row, received[~second])
        _, order, opens, _ = string_ranks(row, a, starts)
        again = np.full(len(starts), REPEAT, dtype=np.uint8)
        answers = received[second].assign(bucket=lambda x: -x["bucket"])
        again[order[opens]] = in_order(answers, "verdicts", np.uint8)
        repeats = np.concatenate([repeats, starts[again == REPEAT]])
        change = np.zeros(len(a.data) + 1, dtype=np.int32)
        np.add.at(change, repeats, 1)
        np.add.at(change, repeats + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        return finish(row, a, gone)

    both = first_round.unionByName(
        second_round.selectExpr("-1 - bucket AS bucket", "block", "verdicts")
    )
    return for_blocks(blocks, both, cut, schema)


def _answer(asked: pd.DataFrame, verdict: np.ndarray, keys: list[np.ndarray]) -> pd.DataFrame:
    parts = np.split(verdict, np.cumsum([len(k) for k in keys])[:-1])
    return asked[["bucket", "block"]].assign(verdicts=[pack(p) for p in parts])
