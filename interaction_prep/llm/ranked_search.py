"""Ranked search of all documents for a set of query texts, with a tree of documents by terms.

Documents are gathered into blocks. A block keeps, per document, only the terms that queries use,
the most frequent terms first. Documents sorted by these vectors form a prefix tree: those that
start with the same terms share a path. Every node knows, for each term below it, the highest
number of occurrences in one document, and the smallest length measure ``m`` of its documents.
Together they bound the score of any document below. The search for a query descends into the most
promising node first and skips all that cannot beat the ten best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep.llm.text import LOWER, RollingHash, joined, pack, slices, unpack
from interaction_prep.session import materialize

# Bytes of a term: ASCII digits and letters, and everything beyond ASCII.
TERM = np.zeros(256, dtype=bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Numbers of leading terms at which the tree may branch, the least documents of a node there, and
# how many times as many nodes a level needs to be worth a stop on the way down.
DEPTHS = (1, 2, 4, 8, 16, 32, 64)
LEAST = 32
FAN_OUT = 8
# Stands for a null document id in arrays; sorts first, as null does.
NO_ID = -(1 << 63)


def term_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term of ``data``, with A to Z lower-cased, and where it starts.

    ``data`` ends with a byte that is in no term.
    """
    edges = np.flatnonzero(np.diff(TERM[data], prepend=False))
    return RollingHash(LOWER[data]).ranges(edges[0::2], edges[1::2]), edges[0::2]


def restricted_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Blocks of documents with how often each holds the terms whose sorted hashes are ``terms``."""

    def counted(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        data, starts = joined(part["text"])
        hashes, at = term_hashes(data)
        doc = np.searchsorted(starts, at, side="right") - 1
        term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[term] == hashes
        pairs, tf = np.unique(doc[known] * len(terms) + term[known], return_counts=True)
        return np.bincount(doc, minlength=part.num_rows), *np.divmod(pairs, len(terms)), tf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, docs_, terms_, tfs = [], [], [], []
            before = 0
            for part in slices(batch):
                n, doc, term, tf = counted(part)
                for column, values in zip((sizes, docs_, terms_, tfs), (n, doc + before, term, tf)):
                    column.append(values)
                before += part.num_rows
            if not before:
                continue
            n, doc, term, tf = map(np.concatenate, (sizes, docs_, terms_, tfs))
            row = {
                "documents": int((n > 0).sum()),
                "terms": int(n.sum()),
                "df": pack(np.bincount(term, minlength=len(terms))),
                "ids": pack(np.asarray(batch["doc_id"].fill_null(NO_ID), dtype=np.int64)),
                "n": pack(n),
                "per_doc": pack(np.bincount(doc, minlength=len(n))),
                "term": pack(term.astype(np.int32)),
                "tf": pack(tf),
            }
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    blobs = ("df", "ids", "n", "per_doc", "term", "tf")
    schema = pa.schema([("documents", pa.int64()), ("terms", pa.int64()), *((b, pa.binary()) for b in blobs)])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "documents long, terms long, " + ", ".join(f"{b} binary" for b in blobs))


def document_counts(blocks: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of the ``terms`` stands."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, dtype=np.int64)
        for frame in frames:
            for blob in frame["df"]:
                total += unpack(blob, np.int64)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "df": total[found]})

    counts = blocks.select("df").mapInPandas(run, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = np.zeros(terms, dtype=np.int64)
    for term, n in counts.collect():
        df[term] = n
    return df


def saturation(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences count in a document of length measure ``m``; rises with ``tf``, falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def expand(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges from ``starts`` to ``ends``, one range after the other."""
    sizes = ends - starts
    total = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - total + sizes, sizes)


class DocumentTree:
    """The documents of a block as a prefix tree over their terms, most frequent term first."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, per_doc: np.ndarray, term: np.ndarray, tf: np.ndarray):
        """``term`` and ``tf`` list the documents' terms in a row, each document's in order of frequency."""
        ends = np.cumsum(per_doc)
        paths = term.astype(">u4")
        order = np.array(
            sorted(range(len(ids)), key=lambda i: paths[ends[i] - per_doc[i] : ends[i]].tobytes()), dtype=np.int64
        )
        entries = expand((ends - per_doc)[order], ends[order])
        doc, term, tf = np.repeat(np.arange(len(ids)), per_doc[order]), term[entries], tf[entries]
        self.ids, m = ids[order], m[order]
        by_term = np.argsort(term, kind="stable")
        term, doc, tf = term[by_term].astype(np.int64), doc[by_term], tf[by_term]
        self.levels = []
        starts = np.zeros(1, dtype=np.int64)
        for starts in self._branches(paths, ends[order] - per_doc[order], per_doc[order]):
            node = np.searchsorted(starts, doc, side="right") - 1
            keys = term * len(ids) + node
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            most = np.maximum.reduceat(tf, first) if len(first) else tf
            least = np.minimum.reduceat(m, starts)
            self.levels.append((starts, keys[first], node[first], saturation(most, least[node[first]])))

    def _branches(self, paths: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """First document of every node, level by level; the last level is the documents themselves.

        Neighbouring branches with fewer than ``LEAST`` documents share a node, and levels with
        few more nodes than the one above are left out.
        """
        columns = np.arange(DEPTHS[-1])
        padded = np.append(paths.astype(np.int64), -1)
        head = padded[np.where(columns < sizes[:, None], at[:, None] + columns, len(paths))]
        differ = head[1:] != head[:-1]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), DEPTHS[-1])
        above = [0]
        for depth in DEPTHS:
            parents, starts = set(above), [0]
            for place in (np.flatnonzero(common < depth) + 1).tolist():
                if place in parents or place - starts[-1] >= LEAST:
                    starts.append(place)
            if len(starts) >= FAN_OUT * len(above):
                yield np.array(starts)
                above = starts
        yield np.arange(len(at))

    def search(self, term: np.ndarray, weight: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best`` with the documents of this tree: the ``k`` highest as (-score, id), ascending."""

        def visit(level: int, lo: int, hi: int) -> None:
            """Score the nodes from ``lo`` to ``hi`` of a level and enter those that can still matter."""
            nonlocal best
            starts, keys, nodes, values = self.levels[level]
            base = term * len(self.ids)
            left, right = np.searchsorted(keys, base + lo), np.searchsorted(keys, base + hi)
            entries = expand(left, right)
            score = np.zeros(hi - lo, dtype=np.int64)
            np.add.at(score, nodes[entries] - lo, np.repeat(weight, right - left) * values[entries])
            least = -best[-1][0] if len(best) == k else 1
            promising = np.flatnonzero(score >= least)
            if level == len(self.levels) - 1:
                found = zip((-score[promising]).tolist(), self.ids[lo + promising].tolist())
                best = sorted([*best, *found])[:k]
                return
            below = self.levels[level + 1][0]
            for node in promising[np.argsort(-score[promising], kind="stable")].tolist():
                if len(best) == k and score[node] < -best[-1][0]:
                    break
                end = starts[lo + node + 1] if lo + node + 1 < len(starts) else len(self.ids)
                visit(level + 1, *np.searchsorted(below, [starts[lo + node], end]).tolist())

        visit(0, 0, len(self.levels[0][0]))
        return best


def _best_per_block(docs: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: the best documents of every task for each query."""
    found = [Counter(term_hashes(np.frombuffer(text.encode() + b" ", dtype=np.uint8))[0].tolist()) for _, text in queries]
    terms = np.array(sorted(set().union(*found)), dtype=np.uint64)
    if not len(terms):
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    blocks = materialize(restricted_vectors(docs, terms))
    n_docs, n_terms = blocks.agg(F.sum("documents"), F.sum("terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 0
    df = document_counts(blocks, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], dtype=np.int64)
    # Terms are renumbered by falling document frequency.
    by_frequency = np.argsort(-df, kind="stable")
    rank = np.argsort(by_frequency)
    sought = []
    for (item, _), counts in zip(queries, found):
        at = np.searchsorted(terms, np.array(list(counts), dtype=np.uint64))
        sought.append((item, rank[at], weights[at] * np.array(list(counts.values()), dtype=np.int64)))

    def tree(block: tuple) -> DocumentTree:
        n, per_doc = unpack(block.n, np.int64), unpack(block.per_doc, np.int64)
        term, tf = rank[unpack(block.term, np.int32)], unpack(block.tf, np.int64)
        order = np.lexsort([term, np.repeat(np.arange(len(n)), per_doc)])
        m = 100 - 75 + 75 * n * n_docs // max(n_terms, 1)
        return DocumentTree(unpack(block.ids, np.int64), m, per_doc, term[order], tf[order])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in sought]
        for frame in frames:
            for block in frame.itertuples():
                documents = tree(block)
                for i, (_, term, weight) in enumerate(sought):
                    if len(term):
                        best[i] = documents.search(term, weight, best[i], k)
        rows = [(item, doc_id, -score) for (item, _, _), found in zip(sought, best) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"])

    return blocks.mapInPandas(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, query_bytes: int = 1 << 22) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each item the ``k`` documents that match its text best.

    Terms are runs of digits, letters and characters beyond ASCII; case does not matter for A to Z.
    A term weighs more the fewer documents hold it, and counts less the longer the document
    is. Only scores above 0 are returned; equal ones rank by ``doc_id``, null first. Null texts have
    no terms. Repeated documents rank each time; an item id that repeats takes its smallest text.
    Items are handled in parts of about ``query_bytes`` bytes of text, each against all documents, so a
    task never holds more queries than that.
    """
    texts = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long")).agg(F.min("text").alias("text"))
    parts: list[list[tuple[int, str]]] = [[]]
    size = 0
    for item, text in materialize(texts.select("item_id", F.coalesce("text", F.lit("")))).toLocalIterator():
        if size > query_bytes:
            parts.append([])
            size = 0
        parts[-1].append((item, text))
        size += len(text.encode())
    found = _best_per_block(docs, parts[0], k)
    for part in parts[1:]:
        found = found.unionByName(_best_per_block(docs, part, k))
    found = found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
