"""Customers and products reached from a set of customers over shared reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.session import materialize


def reach(interactions: DataFrame, customers: DataFrame, hops: int = 3) -> DataFrame:
    """``(node_type, node_id, hops)``: breadth-first search over who reviewed what.

    It starts at ``customers`` (hop 0) and goes by turns to the products they reviewed and to the
    customers who reviewed those. A node has the smallest number of hops that leads to it. Every step
    only asks which nodes have a link to the last ones (a semi join), so a popular product costs one
    row per reviewer. ``interactions`` are ``(customer_id, product_id)`` rows; nulls link nothing.
    """
    links = materialize(interactions.select("customer_id", "product_id").dropna().distinct())
    last = materialize(customers.select("customer_id").dropna().distinct())
    seen = {"customer": last, "product": None}
    found = [last.select(F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id"), F.lit(0).alias("hops"))]
    for hop in range(1, hops + 1):
        here, there = ("customer", "product") if hop % 2 else ("product", "customer")
        next_ones = links.join(last, f"{here}_id", "left_semi").select(f"{there}_id").distinct()
        if seen[there] is not None:
            next_ones = next_ones.join(seen[there], f"{there}_id", "left_anti")
        last = materialize(next_ones)
        seen[there] = last if seen[there] is None else seen[there].unionByName(last)
        found.append(last.select(F.lit(there).alias("node_type"), F.col(f"{there}_id").alias("node_id"), F.lit(hop).alias("hops")))
    return reduce(DataFrame.unionByName, found)
