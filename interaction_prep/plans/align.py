"""Align two dense domains: trusted customers active in both, their interactions, and
contiguous indexes of those customers and of each domain's products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep.operators.density import trusted_interactions_by_category, trusted_reviews
from interaction_prep.operators.indexing import contiguous_indexes
from interaction_prep.operators.overlap import distinct_items, shared_customers, shared_interactions
from interaction_prep.plans.layout import aligned_path, dense_path, pair_path
from interaction_prep.session import materialize
from interaction_prep.sources.sinks import write_parquet
from interaction_prep.sources.tables import read_parquet


class Alignment:
    """Shared customers of two domains, their interactions, and the three indexes.

    Indexes are numbered on first use, so a caller that needs only the interactions never
    pays for numbering.
    """

    def __init__(
        self,
        shared: DataFrame,
        source_interactions: DataFrame,
        target_interactions: DataFrame,
        customer_index: DataFrame | None = None,
        source_product_index: DataFrame | None = None,
        target_product_index: DataFrame | None = None,
    ):
        self.shared = shared
        self.source_interactions = source_interactions
        self.target_interactions = target_interactions
        self._indexes = {
            "customer_index": customer_index,
            "source_product_index": source_product_index,
            "target_product_index": target_product_index,
        }

    def _index(self, name: str) -> DataFrame:
        missing = {k for k, v in self._indexes.items() if v is None}
        if name in missing:
            sources = {
                "customer_index": (self.shared, "customer_id", "customer_id_index"),
                "source_product_index": (distinct_items(self.source_interactions), "product_id", "product_id_index"),
                "target_product_index": (distinct_items(self.target_interactions), "product_id", "product_id_index"),
            }
            built = contiguous_indexes({k: sources[k] for k in sorted(missing)})
            self._indexes.update(built)
        return self._indexes[name]

    @property
    def customer_index(self) -> DataFrame:
        return self._index("customer_index")

    @property
    def source_product_index(self) -> DataFrame:
        return self._index("source_product_index")

    @property
    def target_product_index(self) -> DataFrame:
        return self._index("target_product_index")


def check_distinct_domains(source: str, target: str) -> None:
    if source == target:
        raise ValueError(f"source and target must differ, both are {source!r}")


def align(source_dense: DataFrame, target_dense: DataFrame) -> Alignment:
    """Align two domains from their dense reviews."""
    return align_trusted(trusted_reviews(source_dense), trusted_reviews(target_dense))


def align_trusted(source_trusted: DataFrame, target_trusted: DataFrame) -> Alignment:
    """Align two domains from their trusted ``(customer_id, product_id)`` rows.

    Both are materialised together as one narrow tagged table, so the shared customers,
    the interactions and the product indexes all read it without recomputing the density
    steps.
    """
    both = materialize(
        source_trusted.select(F.lit(True).alias("_source"), "customer_id", "product_id").unionByName(
            target_trusted.select(F.lit(False).alias("_source"), "customer_id", "product_id")
        )
    )
    s = both.where(F.col("_source")).select("customer_id", "product_id")
    t = both.where(~F.col("_source")).select("customer_id", "product_id")
    shared = materialize(shared_customers(s, t))
    return Alignment(
        shared=shared,
        source_interactions=shared_interactions(s, shared),
        target_interactions=shared_interactions(t, shared),
    )


def align_categories(reviews: DataFrame, source: str, target: str) -> Alignment:
    """Align two categories of the raw review table, both trusted in one materialised pass."""
    check_distinct_domains(source, target)
    both = materialize(trusted_interactions_by_category(reviews, [source, target]))

    def side(category: str) -> DataFrame:
        return both.where(F.col("product_category") == category).select("customer_id", "product_id")

    s, t = side(source), side(target)
    shared = materialize(shared_customers(s, t))
    return Alignment(
        shared=shared,
        source_interactions=shared_interactions(s, shared),
        target_interactions=shared_interactions(t, shared),
    )


def alignment_rows(al: Alignment) -> DataFrame:
    """One row per interaction with its domain and both indexes."""

    def indexed(interactions: DataFrame, products: DataFrame, domain: str) -> DataFrame:
        return (
            interactions.join(al.customer_index, "customer_id")
            .join(products, "product_id")
            .select(
                F.lit(domain).alias("domain"),
                "customer_id",
                "product_id",
                "customer_id_index",
                "product_id_index",
            )
        )

    return indexed(al.source_interactions, al.source_product_index, "source").unionByName(
        indexed(al.target_interactions, al.target_product_index, "target")
    )


_OUTPUTS = {
    "source_interactions": "source/interactions",
    "target_interactions": "target/interactions",
    "customer_index": "customers_index",
    "source_product_index": "source/products_index",
    "target_product_index": "target/products_index",
}


def write_alignment(al: Alignment, pair_root: str) -> None:
    for field, name in _OUTPUTS.items():
        write_parquet(getattr(al, field), aligned_path(pair_root, name))


def read_alignment(spark: SparkSession, pair_root: str) -> Alignment:
    parts = {f: read_parquet(spark, aligned_path(pair_root, n)) for f, n in _OUTPUTS.items()}
    return Alignment(shared=parts["customer_index"].select("customer_id"), **parts)


def align_domains(
    spark: SparkSession, dense_root: str, output_root: str, source: str, target: str
) -> str:
    """Read both domains' dense reviews, write the aligned outputs; returns the pair folder."""
    check_distinct_domains(source, target)
    al = align(
        read_parquet(spark, dense_path(dense_root, source)),
        read_parquet(spark, dense_path(dense_root, target)),
    )
    root = pair_path(output_root, source, target)
    write_alignment(al, root)
    return root
