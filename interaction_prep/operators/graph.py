"""Item sets per customer and the co-occurrence graphs built from them.

Edge rows are the primary form: each customer's sorted item set expands into its pairs
with generators (``posexplode`` and ``explode``), pairs are counted with a map-side
partial aggregation, and adjacency lists are grouped from the distinct edges. A customer
contributes at most ``k (k - 1) / 2`` pairs for ``k`` items, and the density ceiling
bounds ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.functions.pairs import array_pair_strings, array_pair_strings_in_batches
from interaction_prep.operators.grid_join import grid_join
from interaction_prep.session import materialize


def customer_item_sets(interactions: DataFrame, product_index: DataFrame) -> DataFrame:
    """``(customer_id, positives)``: ascending distinct product indexes per customer."""
    return (
        interactions.join(product_index, "product_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_id_index")).alias("positives"))
    )


def item_pairs(item_sets: DataFrame, in_batches: bool = False) -> DataFrame:
    """``(customer_id, pairs)``: every pair of a customer's products as ``"x-y"`` strings.

    ``in_batches`` expands the sets on Arrow batches instead of in the JVM; the result is the same.
    """
    expand = array_pair_strings_in_batches if in_batches else array_pair_strings
    return item_sets.select("customer_id", expand("positives").alias("pairs"))


def item_edges(item_sets: DataFrame, set_col: str = "positives") -> DataFrame:
    """``(item_a, item_b)`` for every pair a < b inside one set, one row per set and pair."""
    sorted_sets = item_sets.select(F.array_sort(F.array_distinct(set_col)).alias("_s"))
    return sorted_sets.select(F.posexplode("_s").alias("_i", "item_a"), "_s").select(
        "item_a",
        F.explode(F.slice("_s", F.col("_i") + 2, F.greatest(F.size("_s"), F.lit(1)))).alias(
            "item_b"
        ),
    )


def item_cooccurrence_counts(item_sets: DataFrame) -> DataFrame:
    """``(item_a, item_b, customers)``: pairs a < b and how many customers hold both."""
    return item_edges(item_sets).groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("customers")
    )


def adjacency(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, neighbors)`` grouped from distinct edge rows, neighbors ascending."""
    return edges.groupBy(F.col(src).alias("node")).agg(
        F.sort_array(F.collect_list(dst)).alias("neighbors")
    )


def item_graph(item_sets: DataFrame) -> DataFrame:
    """Adjacency list from each smaller index to its larger co-reviewed indexes."""
    edges = item_edges(item_sets).distinct()
    return adjacency(edges, "item_a", "item_b")


def undirected_edges(item_sets: DataFrame) -> DataFrame:
    """Distinct edges listed from both ends as ``(src, dst)``."""
    edges = item_edges(item_sets).distinct()
    return edges.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")).unionByName(
        edges.select(F.col("item_b").alias("src"), F.col("item_a").alias("dst"))
    )


def item_graph_symmetric(item_sets: DataFrame) -> DataFrame:
    """The item graph with every edge listed from both ends."""
    return adjacency(undirected_edges(item_sets), "src", "dst")


def product_customers(interactions: DataFrame, customer_index: DataFrame) -> DataFrame:
    """Distinct ``(product_id, customer_id_index)`` of a domain's interactions."""
    return (
        interactions.join(customer_index, "customer_id")
        .select("product_id", "customer_id_index")
        .distinct()
    )


def customer_graph(interactions: DataFrame, customer_index: DataFrame) -> DataFrame:
    """``(product_id, customers_edges)``: every ``"x-y"`` pair x < y of a product's customers.

    The array form holds a product's pairs in one value, so a product with n reviewers
    yields n (n - 1) / 2 strings in one row; ``customer_graph_edges`` is the row form.
    """
    grouped = product_customers(interactions, customer_index).groupBy("product_id").agg(
        F.sort_array(F.collect_list("customer_id_index")).alias("_c")
    )
    return grouped.select("product_id", array_pair_strings("_c").alias("customers_edges"))


def customer_graph_edges(interactions: DataFrame, customer_index: DataFrame) -> DataFrame:
    """``(product_id, customer_a, customer_b)`` for every pair a < b of a product's customers.

    The pairs of a popular product are quadratic in its reviewers, so its reviewers are joined
    in blocks that many tasks share.
    """
    pc = materialize(product_customers(interactions, customer_index))
    a = pc.select("product_id", F.col("customer_id_index").alias("customer_a"))
    b = pc.select("product_id", F.col("customer_id_index").alias("customer_b"))
    pairs = grid_join(a, b, "product_id").where(F.col("customer_a") < F.col("customer_b"))
    return pairs.select("product_id", "customer_a", "customer_b")
