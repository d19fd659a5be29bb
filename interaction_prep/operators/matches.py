"""Products of two domains liked by the same customers, and recommendations from them.

Trusted customers have a bounded number of products in a domain (the density ceiling), so pairing a
customer's products of both domains costs a bounded number of rows per customer, however popular
a product is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep.functions.topk import top_k_per_group
from interaction_prep.session import materialize

# Matches of one product are looked up this many at a time.
MATCH_BLOCK = 32


def item_matches(source: DataFrame, target: DataFrame, min_shared: int = 2) -> DataFrame:
    """``(source_product_id, target_product_id, shared_customers, jaccard)`` of all products of two
    domains with at least ``min_shared`` customers in common.

    Both inputs are ``(customer_id, product_id)`` rows of shared customers; repeats count once.
    """
    s = materialize(source.select("customer_id", F.col("product_id").alias("source_product_id")).distinct())
    t = materialize(target.select("customer_id", F.col("product_id").alias("target_product_id")).distinct())
    shared = (
        s.join(t, "customer_id")
        .groupBy("source_product_id", "target_product_id")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
        .where(F.col("shared_customers") >= min_shared)
    )
    holders = lambda side, name: side.groupBy(f"{name}_product_id").agg(F.count(F.lit(1)).alias(f"_{name}"))
    either = F.col("_source") + F.col("_target") - F.col("shared_customers")
    return (
        shared.join(holders(s, "source"), "source_product_id")
        .join(holders(t, "target"), "target_product_id")
        .select("source_product_id", "target_product_id", "shared_customers", (F.col("shared_customers") / either).alias("jaccard"))
    )


def best_matches(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` target products most like each source product, ranked from 1."""
    order = [F.desc("jaccard"), F.asc("target_product_id")]
    return top_k_per_group(matches, ["source_product_id"], order, k, spread_cols=["target_product_id"])


def recommend_from_matches(held: DataFrame, seen: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """``(customer_id, product_id, score, rank)``: the target products that best match what customers hold.

    ``held`` are source ``(customer_id, product_id)`` rows, ``seen`` target products never to
    recommend. The score is the greatest Jaccard of a match, not a sum, so of each held product only
    the first ``k`` matches can count, and one more for each product the customer has seen.
    """
    held = held.select("customer_id", F.col("product_id").alias("source_product_id")).distinct()
    seen = seen.where("product_id IS NOT NULL").join(held.select("customer_id").distinct(), "customer_id", "left_semi")
    seen = materialize(seen.select("customer_id", "product_id").distinct())
    reach = seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_seen"))
    needed = k + F.coalesce("_seen", F.lit(0))

    order = Window.partitionBy("source_product_id").orderBy(F.desc("jaccard"), "target_product_id")
    ranked = matches.withColumn("_place", F.row_number().over(order) - 1)
    ranked = materialize(ranked.withColumn("_block", F.floor(F.col("_place") / MATCH_BLOCK).cast("int")))
    blocks = ranked.groupBy("source_product_id").agg(F.max("_block").alias("_last"))
    wanted = (
        held.join(reach, "customer_id", "left")
        .join(blocks, "source_product_id")
        .withColumn("_needed", needed)
        .withColumn(
            "_block",
            F.explode(F.sequence(F.lit(0), F.least("_last", F.floor((F.col("_needed") - 1) / MATCH_BLOCK).cast("int")))),
        )
    )
    candidates = (
        wanted.join(ranked, ["source_product_id", "_block"])
        .where("_place < _needed")
        .groupBy("customer_id", F.col("target_product_id").alias("product_id"))
        .agg(F.max("jaccard").alias("score"))
        .join(seen, ["customer_id", "product_id"], "left_anti")
    )
    return top_k_per_group(candidates, ["customer_id"], [F.desc("score"), F.asc("product_id")], k).select(
        "customer_id", "product_id", "score", "rank"
    )
