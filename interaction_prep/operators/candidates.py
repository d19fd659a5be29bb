"""Candidate products for the recommenders, and the ranking of scored ones.

A product is related to an item if a holder of the item owns it. Products without any relation to
a customer's items differ only in popularity, so the most popular ones stand for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.functions.topk import top_k_per_group

NO_RECOMMENDATIONS = "customer_id string, product_id_index int, score double, rank int"


def related_items(held: DataFrame, owned: DataFrame) -> DataFrame:
    """``(item, product_id_index, together)``: how many holders of each item own each product.

    ``held`` holds ``(customer_id, item)``, ``owned`` ``(customer_id, product_id_index)``. The
    density ceiling bounds how many of either a customer has.
    """
    return held.join(owned, "customer_id").groupBy("item", "product_id_index").agg(
        F.count(F.lit(1)).alias("together")
    )


def popular_items(owned: DataFrame, n: int) -> list[int]:
    """The ``n`` products owned by most customers, ties by smaller index."""
    counts = owned.groupBy("product_id_index").agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.orderBy(F.col("_n").desc(), "product_id_index").limit(n).collect()]


def enough_popular_items(owned: DataFrame, k: int) -> list[int]:
    """So many of the most popular products that ``k`` are new to everyone."""
    widest = owned.groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0
    return popular_items(owned, k + widest)


def popular_for_everyone(owned: DataFrame, k: int) -> DataFrame:
    """``(customer_id, product_id_index)``: enough popular products that ``k`` are new to everyone."""
    popular = F.array(*(F.lit(p) for p in enough_popular_items(owned, k))).cast("array<int>")
    return owned.select("customer_id").distinct().select("customer_id", F.explode(popular).alias("product_id_index"))


def most_popular_recommendations(owned: DataFrame, k: int = 10) -> DataFrame:
    """Per customer, the ``k`` most popular products they do not own: the baseline to beat."""
    owners = owned.groupBy("product_id_index").agg(F.count(F.lit(1)).cast("double").alias("score"))
    fresh = popular_for_everyone(owned, k).join(owned, ["customer_id", "product_id_index"], "left_anti")
    return best_scored(fresh.join(owners, "product_id_index"), k)


def best_scored(scored: DataFrame, k: int) -> DataFrame:
    """Top ``k`` of ``(customer_id, product_id_index, score)`` per customer.

    Scores are rounded before they are ranked, so the order in which doubles were summed does
    not decide between near ties.
    """
    rounded = scored.select("customer_id", "product_id_index", F.round("score", 6).alias("score"))
    return top_k_per_group(
        rounded, ["customer_id"], [F.col("score").desc(), F.col("product_id_index").asc()], k
    ).select("customer_id", "product_id_index", "score", "rank")
