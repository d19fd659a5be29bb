"""Customers two domains share, and what they did in each domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.operators.activity import positive_reviews
from interaction_prep.session import materialize


def distinct_customers(rows: DataFrame) -> DataFrame:
    return rows.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def shared_customers(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct non-NULL ``customer_id`` present in both inputs; NULL never matches.

    Both sides are reduced to distinct keys before the semi join, so a customer with
    many reviews in both domains never multiplies rows.
    """
    return distinct_customers(source).join(distinct_customers(target), "customer_id", "left_semi")


def shared_interactions(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customer_id, product_id)`` of the rows by the given customers; repeats kept."""
    return rows.join(customers, "customer_id", "left_semi").select("customer_id", "product_id")


def distinct_items(interactions: DataFrame) -> DataFrame:
    """A domain's product vocabulary."""
    return interactions.select("product_id").distinct()


def overlap_summary(source_dense: DataFrame, target_dense: DataFrame) -> DataFrame:
    """One row: shared customers of two dense domains and the products they reviewed in each.

    The three counts come from one aggregate over tagged values, so no one-row results
    have to be combined afterwards. The shared customers are checkpointed: dense reviews
    hold every customer's rows, bots included, and a checkpointed key list lets adaptive
    execution split such a hot customer in the semi joins.
    """
    shared = materialize(shared_customers(source_dense, target_dense))

    def tagged(df: DataFrame, tag: str, column: str) -> DataFrame:
        return df.select(F.lit(tag).alias("tag"), F.col(column).alias("value"))

    values = (
        tagged(shared, "c", "customer_id")
        .unionByName(tagged(source_dense.join(shared, "customer_id", "left_semi"), "s", "product_id"))
        .unionByName(tagged(target_dense.join(shared, "customer_id", "left_semi"), "t", "product_id"))
    )

    def distinct_of(tag: str):
        return F.count_distinct(F.when(F.col("tag") == tag, F.col("value")))

    return values.agg(
        distinct_of("c").alias("shared_customers"),
        distinct_of("s").alias("source_products"),
        distinct_of("t").alias("target_products"),
    )


def pairwise_category_overlap(reviews: DataFrame) -> DataFrame:
    """Customers with positive reviews in both of two categories, for every category pair.

    Works on distinct (category, customer) rows: a customer contributes at most one pair
    per two categories they are active in, however many reviews they wrote.
    """
    active = (
        positive_reviews(reviews)
        .where(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
        .select("product_category", "customer_id")
        .distinct()
    )
    sizes = active.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"))
    a = active.select(F.col("product_category").alias("category_a"), "customer_id")
    b = active.select(F.col("product_category").alias("category_b"), "customer_id")
    shared = (
        a.join(b, "customer_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
    )
    na = sizes.select(F.col("product_category").alias("category_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("product_category").alias("category_b"), F.col("n").alias("nb"))
    return (
        shared.join(na, "category_a")
        .join(nb, "category_b")
        .select(
            "category_a",
            "category_b",
            "shared_customers",
            (
                F.col("shared_customers")
                / (F.col("na") + F.col("nb") - F.col("shared_customers"))
            ).alias("jaccard"),
        )
    )


# Reference SQL (DuckDB) of pairwise_category_overlap.
PAIRWISE_CATEGORY_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT product_category, customer_id FROM product_reviews
           WHERE star_rating >= 4 AND customer_id IS NOT NULL AND product_category IS NOT NULL),
n AS (SELECT product_category, count(*) AS n FROM a GROUP BY product_category),
s AS (SELECT x.product_category AS category_a, y.product_category AS category_b,
             count(*) AS shared_customers
      FROM a x JOIN a y ON x.customer_id = y.customer_id
      WHERE x.product_category < y.product_category GROUP BY 1, 2)
SELECT s.category_a, s.category_b, s.shared_customers,
       CAST(s.shared_customers AS DOUBLE) / (na.n + nb.n - s.shared_customers) AS jaccard
FROM s JOIN n na ON na.product_category = s.category_a
       JOIN n nb ON nb.product_category = s.category_b
"""


def cross_domain_profile(source_trusted: DataFrame, target_trusted: DataFrame) -> DataFrame:
    """Per customer with trusted reviews in both domains, what each domain shows of them: distinct
    products, verified share, first and last review date."""

    def side(trusted: DataFrame, name: str) -> DataFrame:
        return trusted.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.countDistinct("product_id").alias(f"{name}_products"),
            F.max("purchase_rate").alias(f"{name}_purchase_rate"),
            F.min("review_date").alias(f"{name}_first_date"),
            F.max("review_date").alias(f"{name}_last_date"),
        )

    columns = [f"{name}_{c}" for c in ("products", "purchase_rate") for name in ("source", "target")]
    columns += [f"{name}_{c}_date" for name in ("source", "target") for c in ("first", "last")]
    return side(source_trusted, "source").join(side(target_trusted, "target"), "customer_id").select(
        "customer_id", *columns
    )
