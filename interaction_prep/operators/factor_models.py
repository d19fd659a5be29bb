"""Latent-factor models: product vectors and recommendations from implicit feedback.

Factors are fitted by alternating least squares, which spreads customers and products over all
tasks. A score is the product of a customer's and a product's vector. The whole catalogue is
ranked in blocks of customers and products, so scores of pairs only ever stand in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep import settings
from interaction_prep.operators.block_ranking import best_of_blocks
from interaction_prep.operators.candidates import NO_RECOMMENDATIONS, best_scored
from interaction_prep.session import materialize


def fit_factors(ratings: DataFrame, rank: int = 16, seed: int = settings.DEFAULT_SEED) -> ALSModel:
    """Implicit ALS on ``(user, item, strength)``."""
    return ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
        rank=rank, maxIter=10, regParam=0.05, seed=seed,
    ).fit(ratings)


def item_embeddings(cooccurrence: DataFrame, size: int = 32, seed: int = settings.DEFAULT_SEED) -> DataFrame:
    """``(product_id_index, vector)`` for every product of the item graph.

    ``cooccurrence`` holds each edge once as ``(item_a, item_b, customers)``. The symmetric matrix
    of these counts is factorised, so products with like neighbours get like vectors.
    """
    strength = F.col("customers").cast("float").alias("strength")
    both_ends = cooccurrence.select(F.col("item_a").alias("user"), F.col("item_b").alias("item"), strength).unionByName(
        cooccurrence.select(F.col("item_b").alias("user"), F.col("item_a").alias("item"), strength)
    )
    if both_ends.isEmpty():
        return cooccurrence.sparkSession.createDataFrame([], "product_id_index int, vector array<double>")
    return fit_factors(both_ends, size, seed).itemFactors.select(
        F.col("id").alias("product_id_index"), F.col("features").cast("array<double>").alias("vector")
    )


def als_recommendations(
    owned: DataFrame, customer_index: DataFrame, k: int = 10, seed: int = settings.DEFAULT_SEED
) -> DataFrame:
    """Top ``k`` products per customer beyond the ``(customer_id, product_id_index)`` of ``owned``.

    They are the model's own best of all products.
    """
    if owned.isEmpty():
        return owned.sparkSession.createDataFrame([], NO_RECOMMENDATIONS)
    users = owned.select("customer_id").distinct().join(customer_index, "customer_id").select(
        "customer_id", F.col("customer_id_index").alias("user")
    )
    ratings = owned.join(users, "customer_id").select(
        "user", F.col("product_id_index").alias("item"), F.lit(1.0).cast("float").alias("strength")
    )
    model = fit_factors(ratings, seed=seed)

    tastes = users.join(model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste")), "user")
    held = owned.groupBy("customer_id").agg(F.collect_set("product_id_index").alias("known"))
    seekers = tastes.join(held, "customer_id").select(F.col("customer_id").alias("seeker"), "known", "taste")
    traits = model.itemFactors.select(F.col("id").alias("partner"), F.col("features").alias("traits"))

    def score(_, customers: pd.DataFrame, products: pd.DataFrame) -> np.ndarray:
        scores = np.stack(customers["taste"]).astype(float) @ np.stack(products["traits"]).astype(float).T
        # Rounded as the final ranking rounds, so that ties are the same.
        return np.copysign(np.floor(1e6 * np.abs(scores) + 0.5) / 1e6, scores)

    best = best_of_blocks(materialize(seekers), materialize(traits), [], score, k)
    return best_scored(
        best.select(F.col("seeker").alias("customer_id"), F.col("partner").alias("product_id_index"), "score"), k
    )
