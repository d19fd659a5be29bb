"""Quality scores by a vote of the nearest labelled documents.

Documents become vectors of character trigrams and word repetitions, reduced to the leading
latent dimensions of a labelled sample. The sample's vectors go to every task (their number is
a parameter), each document is compared with all of them by cosine in blocks, and the labels of
the nearest ones are averaged, weighted by similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.labels import in_fold, labelled_sample
from interaction_prep.llm.text import RollingHash, map_texts, word_spans

TERMS = 2048
REPEATS = 16


def term_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Term frequencies of each document: hashed byte trigrams, then how often words repeat.

    The last ``REPEATS`` terms count words equal to the one 1, 2, ... places before.
    """
    docs = len(starts) - 1
    counts = np.zeros((docs, TERMS + REPEATS), dtype=np.float32)
    sizes = np.diff(starts)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        code = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D))
        code = (code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 11)
        of = np.repeat(np.arange(docs, dtype=np.int32), sizes)[: len(code)]
        # Trigrams that begin in the last two bytes of a text would reach into the next one.
        within = np.ones(len(data), dtype=bool)
        within[starts[1:] - 1] = within[starts[1:] - 2] = False
        within = within[: len(code)]
        counts[:, :TERMS] = np.bincount((of * TERMS + code)[within], minlength=docs * TERMS).reshape(docs, TERMS)
    lo, hi = word_spans(data)
    words = RollingHash(data).ranges(lo, hi)
    doc = np.searchsorted(starts, lo, side="right") - 1
    for back in range(1, REPEATS + 1):
        same = (words[back:] == words[:-back]) & (doc[back:] == doc[:-back])
        counts[:, TERMS + back - 1] = np.bincount(doc[back:][same], minlength=docs)
    counts /= np.maximum(sizes, 1)[:, None]
    counts[:, TERMS:] *= 4
    return np.sqrt(counts)


def latent_space(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors of ``matrix``, by subspace iteration."""
    width = min(dimensions, *matrix.shape)
    basis = np.random.default_rng(7).standard_normal((matrix.shape[1], width))
    for _ in range(8):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_fold: int = 0,
    sample_rows: int = 6000,
    dimensions: int = 64,
    neighbours: int = 15,
    threshold: float = 0.3,
) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each text has quality label 1.

    At most ``sample_rows`` labelled documents outside the held-out fold serve as neighbours.
    Null and empty texts have no terms and take the sample's mean label, as do all documents
    if nothing is labelled. Repeated rows are scored one by one.
    """
    sample = labelled_sample(docs, labels, "quality", folds, held_fold, sample_rows)

    def vectors(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        rows = term_counts(data, starts).astype(np.float16)
        return pa.record_batch([batch["doc_id"], [x.tobytes() for x in rows], batch["label"]], names=["doc_id", "terms", "label"])

    # In a fixed order, so that scores do not depend on how the tables are partitioned.
    known = map_texts(sample, vectors, "doc_id long, terms binary, label double").toPandas().sort_values(["doc_id", "terms"])
    marks = known["label"].to_numpy(np.float32)
    prior = float(marks.mean()) if len(marks) else 0.5
    raw = np.frombuffer(b"".join(known["terms"]), np.float16).reshape(-1, TERMS + REPEATS)
    matrix = raw.astype(np.float64)
    mean = matrix.mean(axis=0) if len(matrix) else np.zeros(TERMS + REPEATS)
    spread = 1 / (matrix.std(axis=0) + 0.01) if len(matrix) else np.ones_like(mean)
    basis = latent_space((matrix - mean) * spread, dimensions) if len(matrix) else np.zeros((len(mean), 1))

    def project(terms: np.ndarray) -> np.ndarray:
        latent = ((terms - mean) * spread) @ basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    around = project(matrix) if len(matrix) else np.zeros((0, 1))
    context = docs.sparkSession.sparkContext.broadcast((around.T.copy(), marks))

    def score(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        to, votes = context.value
        in_order = np.arange(len(votes)) * (5e-10 / max(len(votes), 1))
        result = np.full(batch.num_rows, prior)
        filled = np.flatnonzero(np.diff(starts) > 1)
        if len(votes) and len(filled):
            latent = project(term_counts(data, starts)[filled])
            k = min(neighbours, len(votes))
            for at in range(0, len(filled), 256):
                # Rounded, with equal neighbours in the order of the sample, so that the choice does not
                # depend on which texts are multiplied together.
                cosine = np.round(latent[at : at + 256] @ to, 9)
                near = np.argpartition(cosine - in_order, len(votes) - k, axis=1)[:, -k:]
                weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6)
                result[filled[at : at + 256]] = (weight * votes[near]).sum(axis=1) / weight.sum(axis=1)
        result = np.clip(result, 0, 1)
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
