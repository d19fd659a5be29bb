"""Near duplicates by SimHash, found with a hierarchical index in Gray order.

A fingerprint takes, for each of 64 bits, the majority over the hashes of a text's word
shingles. Two fingerprints that differ in at most ``k`` bits agree on two of ``k + 2`` fixed
bit fields, so each distinct fingerprint is dealt once per pair of fields and its partners lie
in the same share. Within a share the fingerprints are sorted by Gray rank, which puts values
with few differing bits side by side. Every 16 neighbours form a node that holds the bits they
all share; nodes are grouped again up to one root. A search walks down from the root and adds
up the differences on the bits each node settles; a node above ``k`` is dropped with everything
below it.

Only distinct fingerprints are compared, so copies of one text cost nothing, and a fingerprint
has at most a few thousand others within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.text import LOWER, map_texts
from interaction_prep.operators.graph_algorithms import connected_components
from interaction_prep.session import materialize

FAN_OUT = 16
BITS = 64


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, text_hash)`` with the 64-bit SimHash as a signed long.

    Shingles are runs of ``shingle_words`` lower-cased words, repeats included, hashed with
    XXH64 (seed 42). A text with fewer words is one shingle; one without words gives zero.
    """
    lower = LOWER.tobytes()

    def fingerprint(text: bytes | None) -> int:
        words = (text or b"").translate(lower).split()
        if not words:
            return 0
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        width = min(shingle_words, len(words))
        counts = np.zeros(BITS, dtype=np.int64)
        n = len(words) - width + 1
        for at in range(0, n, 1 << 16):
            spans = zip(starts[at : min(n, at + (1 << 16))].tolist(), ends[at + width - 1 :].tolist())
            hashes = [xxhash.xxh64_intdigest(line[lo:hi], 42) for lo, hi in spans]
            octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
        return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)

    def run(batch: pa.RecordBatch, _data: np.ndarray, _starts: np.ndarray) -> pa.RecordBatch:
        found = [fingerprint(x) for x in batch["text"].to_pylist()]
        return pa.record_batch(
            [batch["doc_id"], pa.array(found, pa.int64()), batch["text_hash"]],
            names=["doc_id", "fingerprint", "text_hash"],
        )

    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.xxhash64("text").alias("text_hash")
    )
    return map_texts(rows, run, "doc_id long, fingerprint long, text_hash long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """A tree over fingerprints in Gray order; each node holds the bits its members share."""

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values))]
        pattern, mask = self.values, np.full(len(values), ~np.uint64(0))
        self.levels = [(pattern, mask)]
        while len(pattern) > 1:
            at = np.arange(0, len(pattern), FAN_OUT)
            every = np.bitwise_and.reduceat(pattern, at)
            some = np.bitwise_or.reduceat(pattern, at)
            mask = np.bitwise_and.reduceat(mask, at) & ~(every ^ some)
            pattern = pattern[at] & mask
            self.levels.append((pattern, mask))

    def within(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, member) of all pairs that differ in at most ``bits`` bits."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        pattern, mask = self.levels[-1]
        apart = np.bitwise_count((queries ^ pattern[0]) & mask[0]).astype(np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            near = apart <= bits
            query, node, apart = query[near], node[near], apart[near]
            below, inside = self.levels[level - 1]
            settled = self.levels[level][1][node]
            child = node[:, None] * FAN_OUT + np.arange(FAN_OUT)
            real = child < len(below)
            counts = real.sum(axis=1)
            query, apart, settled = (np.repeat(x, counts) for x in (query, apart, settled))
            node = child[real]
            fresh = inside[node] & ~settled
            apart = apart + np.bitwise_count((queries[query] ^ below[node]) & fresh)
        near = apart <= bits
        return query[near], node[near]


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node reachable over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def fingerprint_links(distinct: DataFrame, max_bits: int, share_rows: int = 1 << 13, queries: int = 1 << 10) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints within ``max_bits`` bits.

    Of the links inside a share only a spanning set is returned. Small shares are searched together,
    ``share_rows`` or more at a time, by ``queries`` fingerprints at once.
    """
    cuts = np.linspace(0, BITS, max_bits + 3).astype(int)
    fields = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = [signed(a | b) for a, b in combinations(fields, 2)]
    dealt = distinct.select(
        "fingerprint", F.posexplode(F.array([F.lit(m).cast("long") for m in masks])).alias("pair", "mask")
    ).select("pair", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint")
    dealt = dealt.repartition("pair", "shared").sortWithinPartitions("pair", "shared")

    def links(share: pd.DataFrame) -> pd.DataFrame:
        index = GrayIndex(np.unique(share["fingerprint"].to_numpy(np.int64)).view(np.uint64))
        found = [np.zeros((2, 0), dtype=np.int64)]
        for at in range(0, len(index.values), queries):
            a, b = index.within(index.values[at : at + queries], max_bits)
            found.append(np.stack([a + at, b])[:, a + at < b])
        label = smallest_linked(len(index.values), *np.concatenate(found, axis=1))
        moved = np.flatnonzero(label != np.arange(len(label)))
        values = index.values.view(np.int64)
        return pd.DataFrame({"src": values[moved], "dst": values[label[moved]]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole shares, several at a time: the last one of a batch may go on in the next."""
        held: list[pd.DataFrame] = []
        for frame in frames:
            last = frame.iloc[-1]
            open_share = (frame["pair"] == last["pair"]) & (frame["shared"] == last["shared"])
            held.append(frame[~open_share])
            if len(held[-1]) and sum(map(len, held)) >= share_rows:
                yield links(pd.concat(held))
                held = []
            held.append(frame[open_share])
        if held:
            yield links(pd.concat(held))

    return dealt.mapInPandas(run, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id, text_hash, kept)`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Null and empty texts have
    fingerprint zero and link like any other. ``kept`` marks the document with the smallest id of
    each component (null ids last, then by ``text_hash``); repeated rows are all marked. An empty
    table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(row).alias("first")))
    nodes = distinct.select(F.col("fingerprint").alias("node"))
    found = connected_components(nodes, fingerprint_links(distinct, max_bits))
    named = distinct.join(found, F.col("fingerprint") == F.col("node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("keeper"))
    named = materialize(named.join(smallest, "component").select("fingerprint", "keeper"))
    return prints.join(named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("text_hash") == F.col("keeper.text_hash"))).alias("kept"),
    )


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The kept row of every group of near copies, with all its columns."""
    groups = near_duplicates(docs, shingle_words, max_bits).where("kept")
    chosen = groups.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    # Whole rows travel as one column, so their names cannot clash with those used here.
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.struct("*").alias("row"))
    same = (F.col("hash") == F.col("kept_hash")) & F.col("id").eqNullSafe(F.col("kept_id"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
