"""Negative samples, holdout splits and the training set.

Every draw is a hash of a seed and row values, so a seed gives the same result on every
run, partitioning and recomputation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep import settings
from interaction_prep.functions.draws import floyd_ranks, seeded_hash, skip_sorted


def negative_samples(
    item_sets: DataFrame,
    catalogue_size: int,
    seed: int = settings.DEFAULT_SEED,
    key: str = "customer_id",
) -> DataFrame:
    """``(key, positives, negatives)``: ``min(k, N - k)`` products outside the positives.

    Products are indexed 0..N-1. For k positives, ranks are drawn uniformly without
    replacement from the ``N - k`` non-positives by Floyd's algorithm, and each rank is
    mapped to a product index by stepping over the sorted positives. The cost per
    customer is O(k^2), independent of the catalogue: the catalogue is never copied to
    customers or gathered into one value.
    """
    positives = F.array_sort(F.col("positives"))
    k = F.size(positives)
    free = F.lit(int(catalogue_size)) - k
    m = F.least(k, free)
    ranks = floyd_ranks(seed, F.col(key), free, m)
    negatives = F.transform(ranks, lambda r: skip_sorted(r, positives))
    return item_sets.select(key, "positives", negatives.alias("negatives"))


def training_set(samples: DataFrame, source_sets: DataFrame) -> DataFrame:
    """Target positives and negatives with the customer's source item set attached."""
    source = source_sets.select("customer_id", F.col("positives").alias("source_positives"))
    return samples.join(source, "customer_id").select(
        "customer_id", "positives", "negatives", "source_positives"
    )


class HoldoutSplit(NamedTuple):
    test: DataFrame
    train: DataFrame


def label_holdout(interactions: DataFrame, seed: int = settings.DEFAULT_SEED) -> DataFrame:
    """``(customer_id, product_id, split)``: one ``test`` row per customer, others ``train``.

    The held-out row has the smallest seeded hash of its product; equal rows are
    interchangeable, so the result is the same on every run and partitioning.
    """
    w = Window.partitionBy("customer_id").orderBy(
        seeded_hash(seed, "customer_id", "product_id"), F.col("product_id")
    )
    return interactions.select(
        "customer_id",
        "product_id",
        F.when(F.row_number().over(w) == 1, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def holdout_split(interactions: DataFrame, seed: int = settings.DEFAULT_SEED) -> HoldoutSplit:
    """The labelled rows as two named outputs, ``test`` and ``train``."""
    labelled = label_holdout(interactions, seed)
    return HoldoutSplit(
        test=labelled.where(F.col("split") == "test").drop("split"),
        train=labelled.where(F.col("split") == "train").drop("split"),
    )
