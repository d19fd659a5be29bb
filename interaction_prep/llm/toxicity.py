"""Toxicity scores from weak supervision.

Voters are short patterns: whole words of a lexicon, and words and word stems that stand out in
a labelled sample. A voter fires on a document that holds its pattern. A generative model
estimates by expectation-maximisation how often each voter fires on toxic and on clean
documents; voters that fire together (a word and its stem, say) share one voice in proportion
to their correlation. The model's posteriors label the sample, and a linear classifier trained
on them scores every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.labels import in_fold, labelled_sample
from interaction_prep.llm.text import LOWER, RollingHash, joined, map_texts, slices

# Insults in English, German, French and Spanish.
LEXICON = (
    "idiot moron stupid scum trash loser clown pathetic worthless disgusting dumb jerk "
    "idioten dumm dummkopf trottel abschaum versager widerlich "
    "idiote imbécile débile connard ordure minable dégoûtant "
    "idiota imbécil estúpido basura escoria payaso asqueroso"
).split()
STEMS = (4, 5, 6)
CODE_BITS = 22
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 256)]] = True


def patterns(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and word stems of the joined texts, and the document of each.

    A word is a run of letters, digits and non-ASCII characters, lower-cased.
    """
    data = LOWER[data]
    edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False))
    lo, hi = edges[0::2], edges[1::2]
    doc = np.searchsorted(starts, lo, side="right") - 1
    hashes = RollingHash(data)
    code = [hashes.ranges(lo, hi) >> np.uint64(65 - CODE_BITS)]
    of = [doc]
    for width in STEMS:
        long = hi - lo > width
        stem = hashes.ranges(lo[long], lo[long] + width) >> np.uint64(65 - CODE_BITS)
        code.append(stem + np.uint64(1 << (CODE_BITS - 1)))
        of.append(doc[long])
    return np.concatenate(code).astype(np.int64), np.concatenate(of)


def _lexicon_codes() -> np.ndarray:
    data, starts = joined(pa.array([w.encode() for w in LEXICON]))
    code, _ = patterns(data, starts)
    return code[code < 1 << (CODE_BITS - 1)]


def choose_voters(sample: DataFrame, voters: int) -> np.ndarray:
    """Codes of the patterns that stand out most in toxic documents, with the lexicon's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << CODE_BITS), dtype=np.int32)
        for batch in batches:
            for part in slices(batch):
                code, of = patterns(*joined(part["text"]))
                toxic = np.asarray(part["label"]) > 0.5
                pairs = np.unique((of << CODE_BITS) + code)
                np.add.at(counts, (toxic[pairs >> CODE_BITS].astype(int), pairs & ((1 << CODE_BITS) - 1)), 1)
        seen = np.flatnonzero(counts[1])
        yield pa.record_batch(
            [seen, counts[1][seen].astype(np.int64), counts[0][seen].astype(np.int64)],
            names=["code", "toxic", "clean"],
        )

    size = sample.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = (size[0] or 0) + 1, size[1] - (size[0] or 0) + 1
    rate = F.log((F.col("toxic") + 0.1) / toxic) - F.log((F.col("clean") + 0.1) / clean)
    best = (
        sample.mapInArrow(count, "code long, toxic long, clean long")
        .groupBy("code")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (rate > 1.5))
        .orderBy((rate * F.sqrt("toxic")).desc(), "code")
        .limit(voters)
        .toPandas()["code"]
    )
    return np.union1d(best.to_numpy(np.int64), _lexicon_codes())


def label_model(fires: np.ndarray, labels: np.ndarray, tolerance: float = 1e-5) -> np.ndarray:
    """Posterior that each document is toxic, from which voters fired on it.

    Starts from the voters' rates on the labelled documents, then re-estimates rates and
    posteriors in turn. A voter that does not fire abstains. A voter's evidence is divided by its summed squared correlations. The
    label itself is one more voter, right nineteen times in twenty.
    """
    own = np.log(19) * (2 * labels - 1)
    votes = fires.astype(np.float32)
    centred = votes - votes.mean(axis=0)
    centred /= np.maximum(np.linalg.norm(centred, axis=0), 1e-6)
    voice = 1 / np.maximum(((centred.T @ centred) ** 2).sum(axis=0), 1)
    posterior = labels.astype(np.float64)
    while True:
        share = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        on = (posterior @ votes + 0.1) / (posterior.sum() + 1)
        off = ((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 1)
        odds = own + np.log(share / (1 - share)) + votes @ (np.log(on / off) * voice)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < tolerance:
            return new
        posterior = 0.5 * (posterior + new) if np.abs(new - posterior).max() > 0.5 else new


def linear_classifier(fires: np.ndarray, target: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Logistic regression weights (the last is the intercept), by accelerated gradient steps."""
    rows, group, times = np.unique(fires, axis=0, return_inverse=True, return_counts=True)
    x = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    share = times / len(fires)
    goal = np.bincount(group, target, len(rows)) / times
    w = ahead = np.zeros(x.shape[1])
    step = 4 / np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2
    for i in range(5000):
        slope = x.T @ (share * (1 / (1 + np.exp(-(x @ ahead))) - goal)) + ridge * np.append(ahead[:-1], 0)
        new = ahead - step * slope
        ahead = new + i / (i + 3) * (new - w)
        w = new
        if np.abs(slope).max() < 1e-6:
            break
    return w


def fit(
    docs: DataFrame, labels: DataFrame, folds: int, held_fold: int, sample_rows: int, voters: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Train on the labelled documents; the result scores the joined texts of a batch."""
    sample = labelled_sample(docs, labels, "toxic", folds, held_fold, sample_rows)
    codes = choose_voters(sample, voters)

    def firing(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        slot = np.full(1 << CODE_BITS, -1, dtype=np.int16)
        slot[codes] = np.arange(len(codes))
        fires = np.zeros((len(starts) - 1, len(codes)), dtype=bool)
        code, of = patterns(data, starts)
        found = slot[code]
        fires[of[found >= 0], found[found >= 0]] = True
        return fires

    def votes(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        rows = np.packbits(firing(data, starts), axis=1)
        return pa.record_batch([[x.tobytes() for x in rows], batch["label"]], names=["votes", "label"])

    known: pd.DataFrame = map_texts(sample, votes, "votes binary, label double").toPandas()
    if len(known):
        packed = np.frombuffer(b"".join(known["votes"]), np.uint8).reshape(len(known), -1)
        fires = np.unpackbits(packed, axis=1, count=len(codes)).astype(bool)
        weights = linear_classifier(fires, label_model(fires, known["label"].to_numpy()))
    else:
        weights = np.append(np.full(len(codes), 6.0), -3.0)

    def score(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(firing(data, starts) @ weights[:-1] + weights[-1])))

    return score


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_fold: int = 0,
    sample_rows: int = 12000,
    voters: int = 512,
    threshold: float = 0.5,
) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each text has toxicity label 1.

    Voters, label model and classifier are fitted on at most ``sample_rows`` labelled documents
    outside the held-out fold. Null and empty texts fire no voter and get the score of a
    document without evidence. Without labelled documents only the lexicon votes.
    """
    toxicity = fit(docs, labels, folds, held_fold, sample_rows, voters)

    def score(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        result = toxicity(data, starts)
        return pa.record_batch(
            [batch["doc_id"], batch["held_out"], result, (result >= threshold).astype(np.int32)],
            names=["doc_id", "held_out", "score", "predicted"],
        )

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("binary"),
        in_fold("doc_id", folds, held_fold).alias("held_out"),
    )
    return map_texts(rows, score, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_fold: int = 0,
    sample_rows: int = 12000,
    voters: int = 512,
    threshold: float = 0.5,
) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    toxicity = fit(docs, labels, folds, held_fold, sample_rows, voters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(toxicity(*joined(part["text"].cast(pa.binary()))) < threshold))

    return docs.mapInArrow(keep, docs.schema)
