"""Target-domain recommendations for customers known in a source domain too.

Two graphs carry the evidence: which target products the holders of a source product own, and
which target products are owned together. A logistic regression learns from the training set's
positives and negatives how much either graph and plain popularity count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.operators.candidates import (
    NO_RECOMMENDATIONS,
    best_scored,
    enough_popular_items,
    related_items,
)
from interaction_prep.operators.block_ranking import best_of_blocks
from interaction_prep.operators.grid_join import grid_join
from interaction_prep.session import materialize

PAIR = ["customer_id", "product_id_index"]
FEATURES = ["popularity", "from_source", "from_target"]


def _evidence(held: DataFrame, related: DataFrame, name: str, pairs: DataFrame | None = None) -> DataFrame:
    """Per customer and product, the summed shares of their items' holders who own the product.

    ``<name>_others`` leaves the customer out of the owners, for products the customer owns. Only
    ``pairs`` are described, if given. All pairs are far more than the input where an item is
    popular; they are spread over tasks.
    """
    shares = _shares(held, related)
    if pairs is None:
        found = grid_join(held, materialize(shares), "item")
    else:
        found = pairs.select(*PAIR).distinct().join(held, "customer_id").join(shares, ["item", "product_id_index"])
    return found.groupBy(*PAIR).agg(
        F.sum(F.col("together") / F.col("_holders")).alias(name),
        F.sum((F.col("together") - 1) / F.col("_holders")).alias(f"{name}_others"),
    )


def _shares(held: DataFrame, related: DataFrame) -> DataFrame:
    """``related`` with the number of customers who hold each item."""
    return related.join(held.groupBy("item").agg(F.count(F.lit(1)).alias("_holders")), "item")


def cross_domain_recommendations(training: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` unseen target products per customer of ``training``.

    ``training`` holds ``customer_id``, the target ``positives`` and ``negatives``, and
    ``source_positives``. A product the customer owns is described without the customer's own
    part in the counts, so the model learns from what others did. All products that anything speaks
    for are ranked, in blocks of customers and products.
    """
    if training.isEmpty():
        return training.sparkSession.createDataFrame([], NO_RECOMMENDATIONS)
    owned = materialize(
        training.select("customer_id", F.explode(F.array_distinct("positives")).alias("product_id_index"))
    )
    sources = training.select("customer_id", F.explode(F.array_distinct("source_positives")).alias("item"))
    targets = owned.select("customer_id", F.col("product_id_index").alias("item"))
    evidence = {
        "from_source": (sources, materialize(related_items(sources, owned))),
        # A product says nothing about itself.
        "from_target": (targets, materialize(related_items(targets, owned).where("item != product_id_index"))),
    }
    owners = materialize(owned.groupBy("product_id_index").agg(F.count(F.lit(1)).alias("_owners")))

    def described(pairs: DataFrame, own: bool) -> DataFrame:
        suffix, less = ("_others", 1) if own else ("", 0)
        known = pairs.join(owners, "product_id_index", "left")
        for name, (held, related) in evidence.items():
            found = _evidence(held, related, name, pairs).select(*PAIR, F.col(name + suffix).alias(name))
            known = known.join(found, PAIR, "left")
        return known.select(
            F.log1p(F.coalesce("_owners", F.lit(less)) - less).alias("popularity"),
            *(F.log1p(F.coalesce(name, F.lit(0.0))).alias(name) for name in evidence),
        )

    refused = training.select("customer_id", F.explode("negatives").alias("product_id_index"))
    examples = described(owned, True).withColumn("label", F.lit(1.0)).unionByName(
        described(refused, False).withColumn("label", F.lit(0.0))
    )
    model = LogisticRegression(regParam=0.01).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(materialize(examples))
    )
    intercept, weights = float(model.intercept), dict(zip(FEATURES, map(float, model.coefficients)))

    # What speaks for a product: the items that lead to it, with their shares.
    products = owners.withColumn("_popular", F.col("product_id_index").isin(enough_popular_items(owned, k)))
    for name, (held, related) in evidence.items():
        led = F.collect_list(F.struct("item", (F.col("together") / F.col("_holders")).alias("share")))
        lists = _shares(held, related).groupBy("product_id_index").agg(led.alias("_led"))
        items, shares = F.col("_led.item"), F.col("_led.share")
        products = products.join(lists, "product_id_index", "left").select(
            *products.columns,
            F.coalesce(items, F.array().cast("array<int>")).alias(f"{name}_links"),
            F.coalesce(shares, F.array().cast("array<double>")).alias(f"{name}_share"),
        )

    def score(sums: dict, customers: pd.DataFrame, products: pd.DataFrame) -> np.ndarray:
        logit = intercept + weights["popularity"] * np.log1p(products["_owners"].to_numpy())
        candidate = products["_popular"].to_numpy()
        for name, found in sums.items():
            candidate = candidate | (found > 0)
            logit = logit + weights[name] * np.log1p(found)
        # Rounded as the final ranking rounds, so that ties are the same.
        return np.where(candidate, np.floor(1e6 / (1 + np.exp(-logit)) + 0.5) / 1e6, -np.inf)

    customers = training.select(
        F.col("customer_id").alias("seeker"),
        F.array_distinct("positives").alias("known"),
        F.array_distinct("source_positives").alias("from_source"),
        F.array_distinct("positives").alias("from_target"),
    )
    best = best_of_blocks(customers, products.withColumnRenamed("product_id_index", "partner"), list(evidence), score, k)
    return best_scored(
        best.select(F.col("seeker").alias("customer_id"), F.col("partner").alias("product_id_index"), "score"), k
    )
