"""Score documents with an interpolated bigram model learned from the corpus.

The probability of a token mixes three estimates: its share among the tokens that follow the
previous token, its share of all tokens, and one in V + 1 (a known token or the unknown one).
The mixture depends on how often the context was seen: contexts fall into buckets by the power
of two of their count. Its weights come from expectation-maximisation over held-out counts:
every training document is held out in turn by deleting its own counts from the corpus counts.
That way all training documents serve for both counts and weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.blocks import (
    ask,
    asked_keys,
    bucket_count,
    for_blocks,
    in_order,
    keep_partitioned,
    questions,
    text_blocks,
)
from interaction_prep.llm.text import LOWER, RollingHash, mix, pack, unpack, word_spans

END = np.uint64(2)
STEPS_PER_OCTAVE = 4
SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, text_score_per_token double"
)


def _tokens(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token keys, the key of each token's pair with its predecessor, document index, first flags.

    Keys of single tokens are even and keys of pairs odd. Each document ends with ``END``,
    which also stands before its first token.
    """
    data = LOWER[unpack(row.texts, np.uint8)]
    doc_starts = unpack(row.starts, np.int64)
    starts, ends = word_spans(data)
    docs = len(doc_starts) - 1
    doc = np.searchsorted(doc_starts, starts, side="right") - 1
    token = np.full(len(starts) + docs, END, dtype=np.uint64)
    token[np.arange(len(starts)) + doc] = RollingHash(data).ranges(starts, ends) & ~np.uint64(1)
    counts = np.bincount(doc, minlength=docs) + 1
    of = np.repeat(np.arange(docs), counts)
    before = np.roll(token, 1)
    before[np.cumsum(counts) - counts] = END
    pair = mix(before * np.uint64(0xD6E8FEB86659FD93) + token) | np.uint64(1)
    return token, pair, before, of


def _held_out(row: pd.Series, folds: int, held_fold: int) -> np.ndarray:
    import zlib

    ids, nulls = unpack(row.doc_ids, np.int64), unpack(row.nulls, np.uint8)
    return np.array(
        [not n and zlib.crc32(b"%d" % i) % folds == held_fold for i, n in zip(ids.tolist(), nulls)],
        dtype=bool,
    )


def score_documents(docs: DataFrame, folds: int = 5, held_fold: int = 1) -> DataFrame:
    """Log10 probability of every text under the model and under a smoothed unigram baseline.

    Documents whose ``crc32(doc_id) % folds`` equals ``held_fold`` are scored but never learned
    from; a null id counts as a training document. A null or empty text is one end token. An
    empty table gives an empty result; repeated rows are scored one by one.
    """
    blocks = text_blocks(docs, block_bytes=4 << 20)
    buckets = bucket_count(blocks)

    def count_keys(row: pd.Series) -> pd.DataFrame:
        token, pair, _, of = _tokens(row)
        learned = ~_held_out(row, folds, held_fold)[of]
        keys, which = np.unique(np.concatenate([token, pair]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([learned, learned]), len(keys))
        return questions(row.block, keys, counts.astype(np.uint32), buckets)

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        keys = asked_keys(asked)
        counts = np.concatenate([unpack(x, np.uint32) for x in asked["notes"]])
        found, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts, len(found))
        single = totals[(found & np.uint64(1)) == 0]
        parts = np.split(totals[which].astype(np.int64), np.cumsum([len(k) for k in keys])[:-1])
        out = asked[["bucket", "block"]].assign(counts=[pack(p) for p in parts], tokens=0, types=0)
        out.iloc[0, 3:] = [int(single.sum()), int((single > 0).sum())]
        return out

    answers = keep_partitioned(
        ask(blocks, count_keys)
        .groupBy("bucket")
        .applyInPandas(add_up, "bucket int, block long, counts binary, tokens long, types long"),
        "block",
    )
    total = answers.agg(F.sum("tokens"), F.sum("types")).first()
    n_train, n_types = total[0] or 0, total[1] or 0

    def estimates(row: pd.Series, received: pd.DataFrame, delete_own: bool):
        token, pair, before, of = _tokens(row)
        keys, which = np.unique(np.concatenate([token, pair]), return_inverse=True)
        counts = in_order(received, "counts", np.int64)
        if len(counts) != len(keys):
            raise RuntimeError("a block received answers to other questions than it asked")
        c_token, c_pair = counts[which[: len(token)]], counts[which[len(token) :]]
        c_before = counts[np.searchsorted(keys, before)]
        n = np.full(len(token), n_train)
        if delete_own:
            own = of.astype(np.int64) * len(keys)
            seen, place, times = np.unique(
                np.concatenate([own, own]) + which, return_inverse=True, return_counts=True
            )
            c_token = c_token - times[place[: len(token)]]
            c_pair = c_pair - times[place[len(token) :]]
            c_before = c_before - times[np.searchsorted(seen, own + np.searchsorted(keys, before))]
            n = n - np.bincount(of)[of]
        after = np.divide(c_pair, c_before, out=np.zeros(len(token)), where=c_before > 0)
        alone = np.divide(c_token, n, out=np.zeros(len(token)), where=n > 0)
        bucket = np.frexp(c_before.astype(float))[1]
        return after * (n_types + 1), alone * (n_types + 1), bucket, c_token, of

    def steps(ratio: np.ndarray) -> np.ndarray:
        """Ratios on a logarithmic grid; zero has a step of its own."""
        with np.errstate(divide="ignore"):
            grid = np.rint(np.log2(ratio) * STEPS_PER_OCTAVE)
        return np.where(ratio > 0, grid, -999).astype(np.int64)

    def held_out_counts(row: pd.Series, received: pd.DataFrame) -> pd.DataFrame:
        after, alone, bucket, _, of = estimates(row, received, delete_own=True)
        learned = ~_held_out(row, folds, held_fold)[of]
        after, alone, bucket = after[learned], alone[learned], bucket[learned].astype(np.int64)
        code = (bucket * 4096 + steps(after) + 2048) * 4096 + steps(alone) + 2048
        code, times = np.unique(code, return_counts=True)
        return pd.DataFrame({"code": code, "times": times})

    histogram = (
        for_blocks(blocks, answers, held_out_counts, "code long, times long")
        .groupBy("code")
        .agg(F.sum("times").alias("times"))
    )
    weights = mixture_weights(histogram)

    def score(row: pd.Series, received: pd.DataFrame) -> pd.DataFrame:
        after, alone, bucket, c_token, of = estimates(row, received, delete_own=False)
        w = weights[bucket]
        p = (w[:, 0] * after + w[:, 1] * alone + w[:, 2]) / (n_types + 1)
        base = (c_token + 0.5) / (n_train + 0.5 * (n_types + 1))
        ids = pd.Series(unpack(row.doc_ids, np.int64), dtype="Int64")
        ids[unpack(row.nulls, np.uint8).astype(bool)] = pd.NA
        n = np.bincount(of)
        total = np.bincount(of, np.log10(p))
        return pd.DataFrame(
            {
                "doc_id": ids,
                "held_out": _held_out(row, folds, held_fold),
                "n_tokens": n,
                "n_known": np.bincount(of, c_token > 0).astype(np.int64),
                "train_tokens": n_train,
                "base_score": np.bincount(of, np.log10(base)),
                "score": total,
                "text_score_per_token": total / n,
            }
        )

    return for_blocks(blocks, answers, score, SCORE_SCHEMA)


def mixture_weights(histogram: DataFrame, tolerance: float = 1e-6) -> np.ndarray:
    """Weights per context bucket (pair, single token, uniform) that fit the held-out counts.

    The histogram has a row per bucket and pair of grid steps, so its size is bounded by the
    grid, not by the corpus. A bucket without held-out tokens takes those of the bucket below.
    """
    rows = histogram.toPandas()
    code = rows["code"].to_numpy(np.int64)
    times = rows["times"].to_numpy(float)
    alone, after, bucket = code % 4096 - 2048, code // 4096 % 4096 - 2048, code // 4096**2
    ratio = lambda step: np.where(step == -999, 0.0, 2.0 ** (step / STEPS_PER_OCTAVE))
    odds = np.stack([ratio(after), ratio(alone), np.ones(len(code))], axis=1)
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    for b in range(65):
        mine = bucket == b
        w = np.array([0.4, 0.4, 0.2]) if b else np.array([0.0, 0.8, 0.2])
        if not mine.any():
            weights[b] = weights[b - 1] if b > 1 else weights[b]
            continue
        p, t = odds[mine], times[mine] / times[mine].sum()
        while True:
            share = p * w
            new = t @ (share / share.sum(axis=1, keepdims=True))
            done = np.abs(new - w).max() < tolerance
            w = new
            if done:
                break
        weights[b] = np.maximum(w, 1e-9) / np.maximum(w, 1e-9).sum()
        weights[b, 0] *= b > 0
    return weights
