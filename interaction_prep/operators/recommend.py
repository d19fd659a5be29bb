"""Exact rankings from the interaction data (item-graph neighbours, similar customers) and the
hit rate of recommendations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep.functions.topk import top_k_per_group
from interaction_prep.operators.block_ranking import best_of_blocks
from interaction_prep.session import materialize


def _customer_items(item_sets: DataFrame, set_col: str = "positives") -> DataFrame:
    return item_sets.select("customer_id", F.explode(F.array_distinct(set_col)).alias("item"))


def _popular_last(owned: DataFrame, weight: DataFrame) -> DataFrame:
    """Each customer's items numbered from 0 in ``_pos``, those of smallest ``_weight`` first.

    ``_n`` is the customer's number of items, which the density ceiling bounds, and ``_hub`` the last.
    """
    weighed = owned.join(weight, "item")
    mine = Window.partitionBy("customer_id")
    return weighed.select(
        "customer_id",
        "item",
        (F.row_number().over(mine.orderBy("_weight", "item")) - 1).alias("_pos"),
        F.count(F.lit(1)).over(mine).alias("_n"),
        F.max(F.struct("_weight", "item")).over(mine)["item"].alias("_hub"),
    )


def two_hop_item_recommendations(
    item_sets: DataFrame, undirected_edges: DataFrame, k: int = 10
) -> DataFrame:
    """Per customer, the ``k`` non-positive items adjacent to most of their positives.

    ``undirected_edges`` lists each edge from both ends as ``(src, dst)``. The score of a
    candidate is the number of the customer's positives adjacent to it; ties go to the
    smaller index.

    A popular item neighbours much of the catalogue, so a customer's item of most neighbours, the
    hub, is not expanded whole. Items that only it leads to score 1, and among those the smallest
    indexes win: its first ``k`` neighbours beyond the customer's own items are all that can be chosen.
    Whether it also neighbours an item found through another positive is looked up once per hub and
    positive, for all customers who hold both.
    """
    edges = materialize(undirected_edges)
    degrees = edges.groupBy(F.col("src").alias("item")).agg(F.count(F.lit(1)).alias("_weight"))
    placed = materialize(_popular_last(_customer_items(item_sets), degrees))
    hub = placed.where(F.col("_pos") == F.col("_n") - 1)
    known = placed.where(F.col("customer_id").isNotNull())
    others = known.where(F.col("_pos") < F.col("_n") - 1)

    next_to_hub = edges.select(F.col("src").alias("_hub"), "dst", F.lit(1).alias("_too"))
    reached = (
        others.select("_hub", "item")
        .distinct()
        .join(edges, F.col("item") == F.col("src"))
        .join(next_to_hub, ["_hub", "dst"], "left")
        .select("_hub", "item", "dst", F.coalesce("_too", F.lit(0)).alias("_too"))
    )
    widest = placed.agg(F.max("_n")).first()[0] or 0
    nearest = top_k_per_group(
        edges, ["src"], [F.col("dst").asc()], k + widest, rank_col="_place", spread_cols=["dst"]
    )

    through_others = others.join(reached, ["_hub", "item"]).selectExpr(
        "customer_id", "dst AS product_id_index", "1 AS _links", "_too", "false AS _own"
    )
    through_hub = hub.join(nearest, (F.col("item") == F.col("src")) & (F.col("_place") <= k + F.col("_n"))).selectExpr(
        "customer_id", "dst AS product_id_index", "0 AS _links", "0 AS _too", "false AS _own"
    )
    own = known.selectExpr("customer_id", "item AS product_id_index", "0 AS _links", "0 AS _too", "true AS _own")
    # Split by customer alone, links are added up and candidates ranked where they arrive. A customer
    # has at most one candidate per product, so none outgrows a task. What only the hub leads to scores 1.
    candidates = (
        through_others.unionByName(through_hub)
        .unionByName(own)
        .repartition("customer_id")
        .groupBy("customer_id", "product_id_index")
        .agg(F.greatest(F.sum("_links") + F.max("_too"), F.lit(1)).alias("score"), F.max("_own").alias("_own"))
        .where(~F.col("_own"))
    )
    return top_k_per_group(
        candidates, ["customer_id"], [F.col("score").desc(), F.col("product_id_index").asc()], k
    ).select("customer_id", "product_id_index", "score", "rank")


def customer_similarity_topk(item_sets: DataFrame, k: int = 10) -> DataFrame:
    """Per customer, up to ``k`` other customers by Jaccard of their item sets, ties by smaller id.

    A popular item makes nearly all customers partners of each other. Their shared items are counted
    in blocks of customers, so no row is ever written for a pair outside a block's best ``k``. The
    result is exact.
    """
    sets = materialize(
        _customer_items(item_sets)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set("item").alias("items"))
        .where(F.size("items") > 0)
    )

    def jaccard(sums: dict, own: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        shared = sums["items"]
        either = own["items"].map(len).to_numpy()[:, None] + others["items_links"].map(len).to_numpy() - shared
        return np.where(shared > 0, shared / either, -np.inf)

    found = best_of_blocks(
        sets.select(F.col("customer_id").alias("seeker"), F.array("customer_id").alias("known"), "items"),
        sets.select(F.col("customer_id").alias("partner"), F.col("items").alias("items_links")),
        ["items"],
        jaccard,
        k,
    )
    return top_k_per_group(
        found.select(
            F.col("seeker").alias("customer_id"),
            F.col("partner").alias("other_customer_id"),
            F.col("score").alias("jaccard"),
        ),
        ["customer_id"],
        [F.col("jaccard").desc(), F.col("other_customer_id").asc()],
        k,
    ).select("customer_id", "other_customer_id", "jaccard", "rank")


# Reference SQL (DuckDB) of two_hop_item_recommendations and customer_similarity_topk lives
# with the other two-domain statements in ``catalog_sql``.


def hit_rate(recommendations: DataFrame, held_out: DataFrame, model: str) -> DataFrame:
    """One row: customers evaluated, those whose held-out product is recommended, and the share.

    ``recommendations`` holds ``(customer_id, product_id_index)``; ``held_out`` one row
    per evaluated customer with the product they are expected to get.
    """
    hits = held_out.join(recommendations, ["customer_id", "product_id_index"], "left_semi")
    counts = held_out.select(F.lit(False).alias("_hit")).unionByName(hits.select(F.lit(True).alias("_hit")))
    return counts.agg(
        F.lit(model).alias("model"),
        F.count_if(~F.col("_hit")).alias("customers"),
        F.count_if(F.col("_hit")).alias("hits"),
    ).withColumn("hit_rate", F.try_divide(F.col("hits"), F.col("customers")).cast("double"))
