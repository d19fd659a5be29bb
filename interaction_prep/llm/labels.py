"""Labelled training documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interaction_prep.session import materialize


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True where ``crc32`` of the id's text, modulo ``folds``, is ``fold``; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_fold: int, rows: int
) -> DataFrame:
    """At most ``rows`` training documents as ``(doc_id, text, label)``, checkpointed.

    The held-out fold is left out. The choice is by hash of the id, so it does not depend on
    the order of the tables. Null ids and labels are skipped; an id with several labels takes
    the smallest.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .where(~in_fold("doc_id", folds, held_fold))
        .groupBy("doc_id")
        .agg(F.min(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return materialize(texts.join(F.broadcast(chosen), "doc_id"))
