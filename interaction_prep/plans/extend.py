"""Extend two aligned domains by their neighbours: who else reviewed the shared customers' products,
and what else those customers reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep.operators.density import trusted_interactions_by_category
from interaction_prep.operators.overlap import shared_customers
from interaction_prep.operators.reach import reach
from interaction_prep.plans.align import check_distinct_domains
from interaction_prep.plans.layout import extended_path, pair_path
from interaction_prep.session import materialize
from interaction_prep.sources.sinks import write_parquet


def extend_domains(
    spark: SparkSession, reviews: DataFrame, output_root: str, source: str, target: str, hops: int = 3
) -> DataFrame:
    """Write each domain's customers and products within ``hops`` of the shared customers.

    Returns all of them as ``(domain, node_type, node_id, hops)``, read back from the four folders
    below the pair's folder. A rerun replaces them.
    """
    check_distinct_domains(source, target)
    trusted = materialize(trusted_interactions_by_category(reviews, [source, target]))
    sides = {
        name: trusted.where(F.col("product_category") == category).select("customer_id", "product_id")
        for name, category in (("source", source), ("target", target))
    }
    shared = materialize(shared_customers(sides["source"], sides["target"]))
    root = pair_path(output_root, source, target)
    result = None
    for domain, interactions in sides.items():
        reached = reach(interactions, shared, hops)
        for node_type in ("customer", "product"):
            nodes = reached.where(F.col("node_type") == node_type).select("node_id", "hops")
            path = write_parquet(nodes, extended_path(root, domain, node_type))
            part = spark.read.schema(nodes.schema).parquet(path)
            part = part.select(F.lit(domain).alias("domain"), F.lit(node_type).alias("node_type"), "node_id", "hops")
            result = part if result is None else result.unionByName(part)
    return result
