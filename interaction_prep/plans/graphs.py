"""Build item sets, item graphs and the target training set from aligned domains."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from interaction_prep import settings
from interaction_prep.operators.graph import customer_item_sets, item_graph
from interaction_prep.operators.sampling import negative_samples, training_set
from interaction_prep.plans.align import Alignment, read_alignment
from interaction_prep.plans.layout import graph_path
from interaction_prep.session import materialize
from interaction_prep.sources.sinks import write_parquet


class GraphOutputs(NamedTuple):
    source_item_sets: DataFrame
    target_item_sets: DataFrame
    source_graph: DataFrame
    target_graph: DataFrame
    training: DataFrame


def build_graphs(al: Alignment, seed: int = settings.DEFAULT_SEED) -> GraphOutputs:
    """Item sets are materialised once: the graphs and the training set all read them."""
    source_sets = materialize(customer_item_sets(al.source_interactions, al.source_product_index))
    target_sets = materialize(customer_item_sets(al.target_interactions, al.target_product_index))
    n_target = al.target_product_index.count()
    samples = negative_samples(target_sets, n_target, seed)
    return GraphOutputs(
        source_item_sets=source_sets,
        target_item_sets=target_sets,
        source_graph=item_graph(source_sets),
        target_graph=item_graph(target_sets),
        training=training_set(samples, source_sets),
    )


def write_graphs(out: GraphOutputs, pair_root: str) -> None:
    write_parquet(out.source_item_sets, graph_path(pair_root, "source_item_sets"))
    write_parquet(out.source_graph, graph_path(pair_root, "source_item_graph"))
    write_parquet(out.target_graph, graph_path(pair_root, "target_item_graph"))
    write_parquet(out.training, graph_path(pair_root, "training_set"))


def build_item_graphs(
    spark: SparkSession, pair_root: str, seed: int = settings.DEFAULT_SEED
) -> GraphOutputs:
    """Read an aligned pair folder, write item sets, both item graphs and the training set."""
    out = build_graphs(read_alignment(spark, pair_root), seed)
    write_graphs(out, pair_root)
    return out
