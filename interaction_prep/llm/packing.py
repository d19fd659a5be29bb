"""Pack documents into training sequences of a fixed number of tokens.

Every sequence is filled best-fit: the next piece, longest first, goes where it leaves the least
room. Open sequences are kept in order of the room they have left. From the first one with enough
room the search moves on until one is compatible: a sequence holds no two copies of one text and
takes no more of a source that has had its quota there, and it carries both facts as bitmaps. If
none is compatible, a new sequence begins.

A source's quota grows with its share of the corpus. A source that dominates therefore fills whole
sequences, and few sequences stay half empty for want of others.

Documents are dealt to shards by hash and each shard packs its own, so a shard is small enough for
one task and a large source or group of copies is spread over all shards.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.text import word_spans

PACKED_SCHEMA = (
    "sequence_id long, slot int, doc_id long, source string, first_token long, n_tokens long, text string"
)


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, quotas: list[int]) -> list[int]:
    """Bin of every piece, given in the order to place them.

    ``sources`` and ``clusters`` number the sources and groups of copies from zero. A bin is closed
    to a source once it holds ``quotas[source]`` tokens of it.
    """
    room: list[tuple[int, int]] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    held: list[Counter] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        at = bisect_left(room, (size, -1))
        while at < len(room):
            bin_ = room[at][1]
            if not (source_bits[bin_] >> source | cluster_bits[bin_] >> cluster) & 1:
                break
            at += 1
        if at < len(room):
            left, bin_ = room.pop(at)
        else:
            left, bin_ = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
            held.append(Counter())
        held[bin_][source] += size
        if held[bin_][source] >= quotas[source]:
            source_bits[bin_] |= 1 << source
        cluster_bits[bin_] |= 1 << cluster
        if left > size:
            insort(room, (left - size, bin_))
        placed.append(bin_)
    return placed


def source_quotas(sizes: list[int], sources: list[int], capacity: int, source_share: float) -> list[int]:
    """Tokens of each source after which a sequence takes no more of it: ``source_share`` of the
    sequence, or twice the source's share of all tokens if that is more."""
    tokens = np.bincount(sources, weights=sizes)
    return np.ceil(capacity * np.clip(2 * tokens / max(tokens.sum(), 1), source_share, 1)).astype(int).tolist()


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    source_share: float = 0.25,
    cluster: str | None = None,
    shard_chars: int = 8_000_000,
) -> DataFrame:
    """Pieces of documents with the sequence and slot each one fills.

    Tokens are words. A document longer than ``capacity`` is cut into full pieces and a rest. Texts
    are copies if they are equal but for case and white space, or if they agree in the column that
    ``cluster`` names, such as the groups of near copies that ``simhash`` finds; a null there falls
    back on the text. ``source_quotas`` says how much of one source a sequence takes. Null and blank
    texts have no tokens and are left out; a null source is a source of its own. Rows that repeat
    are packed apart. An empty table gives an empty result.
    """
    plain = F.trim(F.lower(F.regexp_replace("text", r"\s+", " ")))
    copies = F.xxhash64(plain)
    if cluster:
        copies = F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster)).otherwise(copies)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("text").cast("string"),
        copies.alias("cluster"),
    )
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-total // shard_chars))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)))

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        sources = pd.factorize(shard["source"], use_na_sentinel=False)[0].tolist()
        clusters = pd.factorize(shard["cluster"])[0].tolist()
        pieces = []
        for i, text in enumerate(shard["text"]):
            raw = (text or "").encode()
            starts, _ = word_spans(np.frombuffer(raw + b" ", dtype=np.uint8))
            for first in range(0, len(starts), capacity):
                last = min(len(starts), first + capacity)
                end = starts[last] if last < len(starts) else len(raw)
                pieces.append((last - first, i, first, raw[starts[first] : end].decode()))
        pieces.sort(key=lambda x: (-x[0], x[1], x[2]))
        of = [x[1] for x in pieces]
        sizes, source_of = [x[0] for x in pieces], [sources[i] for i in of]
        quotas = source_quotas(sizes, source_of, capacity, source_share)
        bins = best_fit(sizes, source_of, [clusters[i] for i in of], capacity, quotas)
        out = pd.DataFrame(
            {
                "sequence_id": np.array(bins, dtype=np.int64) + (int(shard["shard"].iloc[0]) << 32),
                "doc_id": shard["doc_id"].astype("Int64").to_numpy()[of],
                "source": shard["source"].to_numpy()[of],
                "first_token": np.array([x[2] for x in pieces], dtype=np.int64),
                "n_tokens": np.array([x[0] for x in pieces], dtype=np.int64),
                "text": [x[3] for x in pieces],
            }
        )
        out.insert(1, "slot", out.groupby("sequence_id").cumcount().astype(np.int32))
        return out

    return dealt.groupBy("shard").applyInPandas(pack_shard, PACKED_SCHEMA)
