"""Declared schemas of the input tables and a check that a table carries them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# Raw review columns in table order, without the category that names the domain.
REVIEW_COLUMNS = [f.name for f in REVIEWS.fields if f.name != "product_category"]

# Raw review columns after the two join keys, as dense reviews carry them.
REVIEW_PAYLOAD = [c for c in REVIEW_COLUMNS if c not in ("customer_id", "product_id")]

CUSTOMER_STATS_COLUMNS = [
    "products_count",
    "products_distinct",
    "pp_counts",
    "reviews_count",
    "verified_purchase_count",
    "purchase_rate",
]

PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

REVIEW_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("is_removed", T.BooleanType()),
    ]
)

DOMAIN_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.IntegerType()),
        T.StructField("source_category", T.StringType()),
        T.StructField("target_category", T.StringType()),
        T.StructField("min_products", T.IntegerType()),
        T.StructField("max_products", T.IntegerType()),
    ]
)

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, _TIMESTAMPS):
        return isinstance(actual, _TIMESTAMPS)
    return actual == declared


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check that ``df`` has every declared column with its declared type.

    Extra columns pass through untouched; a missing column or a wrong type raises
    ``SchemaMismatch`` naming the table and every offending column.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df
