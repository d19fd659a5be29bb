"""Densify one or several categories: raw reviews to dense reviews with customer stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep import settings
from interaction_prep.operators.density import dense_reviews, dense_reviews_for_bands
from interaction_prep.plans.layout import dense_path
from interaction_prep.session import temporary_folder
from interaction_prep.sources.sinks import write_parquet
from interaction_prep.sources.tables import read_reviews, scan_category


def densify(
    reviews: DataFrame,
    category: str,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> DataFrame:
    """Dense reviews of ``category`` from the whole review table."""
    return dense_reviews(scan_category(reviews, category), floor, ceiling)


def densify_category(
    spark: SparkSession,
    reviews_path: str,
    output_root: str,
    category: str = settings.DEFAULT_CATEGORY,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> str:
    """Read reviews (schema checked), write the category's dense reviews to its own folder.

    The folder is replaced on every run, so a rerun after a stop yields the same output.
    Returns the folder.
    """
    reviews = read_reviews(spark, reviews_path)
    dense = densify(reviews, category, floor, ceiling)
    return write_parquet(dense, dense_path(output_root, category))


def densify_categories(
    spark: SparkSession,
    reviews_path: str,
    output_root: str,
    categories: list[str] | None = None,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> dict[str, str]:
    """Write the dense reviews of several categories (default: all), each to its own folder.

    The dense reviews of all categories are found in one pass over the reviews and kept apart by
    category in a temporary folder, so each category's write reads its own rows only. Folders of
    listed categories are replaced, others stay. Returns the folder of each category.
    """
    reviews = read_reviews(spark, reviews_path)
    if categories is None:
        named = reviews.select("product_category").where(F.col("product_category").isNotNull()).distinct()
        categories = [r[0] for r in named.collect()]
    categories = sorted(set(categories))
    if not categories:
        return {}
    dense = dense_reviews_for_bands(reviews, [(c, floor, ceiling) for c in categories]).drop("floor", "ceiling")
    with temporary_folder(spark, "dense-by-category") as folder:
        write_parquet(dense, folder, ["product_category"])
        stored = spark.read.schema(dense.schema).parquet(folder)
        # Partition folders hold an empty name as NULL; no dense review has a missing category.
        return {
            c: write_parquet(
                stored.where(F.col("product_category").eqNullSafe(c or None)).drop("product_category"),
                dense_path(output_root, c),
            )
            for c in categories
        }
