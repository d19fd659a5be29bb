"""Read the input tables of a data directory, checking their declared schemas.

A data directory holds one entry per table, either ``<name>.parquet`` (a file or a
folder of part files) or ``<name>/``. A review table stored split by category
(``product_category=<name>/`` folders) is read the same way, and a category filter then
prunes the folders that are not needed.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep import schemas

REVIEWS_TABLE = "product_reviews"
CLUB_REVIEWS_TABLE = "club_reviews"
PURCHASES_TABLE = "purchase_history"
UPDATES_TABLE = "review_updates"
DOMAIN_PAIRS_TABLE = "domain_pairs"


def table_path(data_dir: str, name: str, spark: SparkSession) -> str:
    """Locate table ``name`` inside ``data_dir``: ``<name>.parquet`` if present, else ``<name>``.

    The session opens each candidate, so any file system it can read works, the default one too.
    """
    candidates = [posixpath.join(data_dir, f"{name}.parquet"), posixpath.join(data_dir, name)]
    for candidate in candidates:
        try:
            spark.read.parquet(candidate)
            return candidate
        except AnalysisException:
            continue
    return candidates[0]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Product reviews, one row per delivered review record, schema checked."""
    return schemas.conform(read_parquet(spark, path), schemas.REVIEWS, "product_reviews")


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    return schemas.conform(read_parquet(spark, path), schemas.PURCHASES, "purchase_history")


def read_review_updates(spark: SparkSession, path: str) -> DataFrame:
    return schemas.conform(read_parquet(spark, path), schemas.REVIEW_UPDATES, "review_updates")


def read_domain_pairs(spark: SparkSession, path: str) -> DataFrame:
    return schemas.conform(read_parquet(spark, path), schemas.DOMAIN_PAIRS, "domain_pairs")


def category_is(category: str) -> Column:
    """Exact match on the category: case and white space matter, NULL never matches."""
    return F.col("product_category") == F.lit(category)


def scan_category(reviews: DataFrame, category: str) -> DataFrame:
    """Rows of one category, without the category column.

    The equality filter is pushed into the Parquet scan: on a table split by category it
    prunes every other folder, on a flat table it skips row groups by their statistics.
    """
    return reviews.where(category_is(category)).select(*schemas.REVIEW_COLUMNS)


def reviews_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, table_path(data_dir, REVIEWS_TABLE, spark))


def club_reviews_in(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_reviews(spark, table_path(data_dir, CLUB_REVIEWS_TABLE, spark))
    return reviews.select(schemas.REVIEWS.fieldNames())


def purchases_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, table_path(data_dir, PURCHASES_TABLE, spark))


def review_updates_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_review_updates(spark, table_path(data_dir, UPDATES_TABLE, spark))


def domain_pairs_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_domain_pairs(spark, table_path(data_dir, DOMAIN_PAIRS_TABLE, spark))
