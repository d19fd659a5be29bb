"""Most similar customers by MinHash banding, where a few may be missed.

Customers with equal item sets are as alike as can be, so they form one class and only different
sets are compared. Sets that agree in all minimum hashes of any band become candidates, and every
candidate's Jaccard is computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep import settings
from interaction_prep.functions.topk import top_k_per_group
from interaction_prep.operators.grid_join import grid_join
from interaction_prep.session import materialize


def approx_similar_customers(
    item_sets: DataFrame, k: int = 10, bands: int = 32, rows: int = 3, seed: int = settings.DEFAULT_SEED
) -> DataFrame:
    """``(customer_id, other_customer_id, jaccard, rank)``: up to ``k`` similar customers of each one.

    ``item_sets`` has one row per customer with their items in ``positives``. Two sets of Jaccard j
    are compared with probability ``1 - (1 - j**rows)**bands``: 0.986 at 0.5 by default. ``jaccard``
    is exact; ties go to the smaller id. Customers without items are like nobody.
    """
    owned = item_sets.where("customer_id IS NOT NULL").select(
        "customer_id", F.array_sort(F.array_distinct("positives")).alias("items")
    )
    owned = materialize(owned.where(F.size("items") > 0))
    # Of a class, nobody needs more than the first k besides themselves.
    firsts = top_k_per_group(owned, ["items"], [F.asc("customer_id")], k + 1, spread_cols=["customer_id"])
    classes = materialize(
        firsts.groupBy("items")
        .agg(F.array_sort(F.collect_list("customer_id")).alias("members"))
        .withColumn("set_id", F.col("members")[0])
    )
    members = classes.select("set_id", F.posexplode("members").alias("_place", "other_customer_id")).where(f"_place < {k}")

    near = _near_sets(classes, bands, rows, seed)
    # A class of more than k customers fills their rankings by itself.
    open_sets = classes.where(F.size("members") <= k).select("set_id")
    near = near.join(open_sets, "set_id", "left_semi")
    order = [F.desc("jaccard"), F.asc("other_customer_id")]
    others = top_k_per_group(
        near.join(members.withColumnRenamed("set_id", "other_set"), "other_set").select("set_id", "other_customer_id", "jaccard"),
        ["set_id"],
        order,
        k,
        spread_cols=["other_customer_id"],
    ).select("set_id", F.struct("jaccard", "other_customer_id").alias("found"))
    others = others.groupBy("set_id").agg(F.collect_list("found").alias("others"))

    # At most 2 k + 1 candidates a customer, so they travel as one array.
    same = F.transform("members", lambda m: F.struct(F.lit(1.0).alias("jaccard"), m.alias("other_customer_id")))
    lists = materialize(
        classes.join(others, "set_id", "left").select(
            "items", F.concat(same, F.coalesce("others", F.array().cast("array<struct<jaccard: double, other_customer_id: string>>"))).alias("found")
        )
    )
    found = owned.join(lists, "items").select("customer_id", F.explode("found").alias("found"))
    found = found.select("customer_id", "found.other_customer_id", "found.jaccard").where("customer_id <> other_customer_id")
    return top_k_per_group(found, ["customer_id"], order, k).select("customer_id", "other_customer_id", "jaccard", "rank")


def _near_sets(classes: DataFrame, bands: int, rows: int, seed: int) -> DataFrame:
    """``(set_id, other_set, jaccard)`` of different sets that share a band, listed from both."""
    smallest = lambda h: F.array_min(F.transform("items", lambda item: F.xxhash64(h, item)))
    keys = [F.xxhash64(*(smallest(F.lit(seed + band * rows + r)) for r in range(rows)), F.lit(band)) for band in range(bands)]
    buckets = materialize(classes.select("set_id", F.explode(F.array(*keys)).alias("_bucket")))
    pairs = (
        grid_join(buckets, buckets.withColumnRenamed("set_id", "other_set"), "_bucket")
        .where("set_id < other_set")
        .select("set_id", "other_set")
        .distinct()
    )
    sets = classes.select("set_id", "items")
    other_sets = classes.select(F.col("set_id").alias("other_set"), F.col("items").alias("other_items"))
    shared = F.size(F.array_intersect("items", "other_items"))
    scored = materialize(
        pairs.join(sets, "set_id")
        .join(other_sets, "other_set")
        .select("set_id", "other_set", (shared / (F.size("items") + F.size("other_items") - shared)).alias("jaccard"))
        .where("jaccard > 0")
    )
    return scored.unionByName(scored.select(F.col("other_set").alias("set_id"), F.col("set_id").alias("other_set"), "jaccard"))
