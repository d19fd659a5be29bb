"""Approximate profiles with bounded error from compact summaries.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) per category;
* percentiles: Greenwald-Khanna summaries (``percentile_approx``);
* category overlap: theta sketches. Each category's customers go into one sketch, and a pair's
  shared and united customers are estimated from the two sketches;
* similar items: MinHash with banding. Each band of ``rows`` minimum hashes becomes one
  bucket key; products sharing a bucket in any band become candidates, and only
  candidates have their exact Jaccard computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep import settings
from interaction_prep.operators.activity import customer_stats_by_category, positive_reviews
from interaction_prep.session import materialize

def approx_domain_cardinality(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per category, HyperLogLog++ estimates of distinct customers and products."""
    return reviews.where(F.col("product_category").isNotNull()).groupBy("product_category").agg(
        F.approx_count_distinct("customer_id", rsd).alias("users_count"),
        F.approx_count_distinct("product_id", rsd).alias("items_count"),
    )


def approx_products_distinct_percentiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category, p50, p90 and p99 of customers' distinct positively reviewed products."""
    stats = customer_stats_by_category(reviews)
    q = F.percentile_approx("products_distinct", [0.5, 0.9, 0.99], accuracy)
    return stats.groupBy("product_category").agg(q.alias("_q")).select(
        "product_category",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_category_jaccard(reviews: DataFrame, log_entries: int = 18) -> DataFrame:
    """Estimated customer Jaccard of every category pair that shares a customer.

    A sketch keeps at most ``2 ** log_entries`` hashes (2 MB by default) however many customers a
    category has, and is exact below that. A pair of Jaccard 0.01 then has about 2,600 shared
    hashes, a relative standard error near 2%. Sketches are compared pair by pair: there is one
    per category, and the result has a row per pair.
    """
    sketches = materialize(
        positive_reviews(reviews)
        .where(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.theta_sketch_agg("customer_id", log_entries).alias("_customers"))
    )
    a = sketches.select(F.col("product_category").alias("category_a"), F.col("_customers").alias("_a"))
    b = sketches.select(F.col("product_category").alias("category_b"), F.col("_customers").alias("_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("_a", "_b"))
    either = F.theta_sketch_estimate(F.theta_union("_a", "_b", log_entries))
    return (
        a.join(b, F.col("category_a") < F.col("category_b"))
        .select("category_a", "category_b", (shared / either).alias("jaccard"))
        .where(F.col("jaccard") > 0)
    )


def approx_similar_items(
    domain_reviews: DataFrame,
    min_customers: int = 5,
    min_jaccard: float = 0.4,
    bands: int = 20,
    rows: int = 2,
    seed: int = settings.DEFAULT_SEED,
) -> DataFrame:
    """Product pairs of one domain with customer-set Jaccard at least ``min_jaccard``.

    With 20 bands of 2 hashes a pair of Jaccard 0.5 becomes a candidate with probability
    1 - (1 - 0.5**2)**20 > 0.99. Candidates are verified exactly, so every returned
    pair's Jaccard is exact and at least ``min_jaccard``.
    """
    pc = (
        positive_reviews(domain_reviews)
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "customer_id")
        .distinct()
    )
    sizes = pc.groupBy("product_id").agg(F.count(F.lit(1)).alias("_size")).where(
        F.col("_size") >= min_customers
    )
    kept = pc.join(sizes.select("product_id"), "product_id", "left_semi")
    minima = kept.groupBy("product_id").agg(
        *(F.min(F.xxhash64(F.lit(seed), F.lit(h), "customer_id")).alias(f"_m{h}") for h in range(bands * rows))
    )
    keys = [F.xxhash64(*(f"_m{band * rows + r}" for r in range(rows))) for band in range(bands)]
    buckets = minima.select("product_id", F.posexplode(F.array(*keys)).alias("_band", "_bucket"))
    left = buckets.select(F.col("product_id").alias("product_a"), "_band", "_bucket")
    right = buckets.select(F.col("product_id").alias("product_b"), "_band", "_bucket")
    candidates = (
        left.join(right, ["_band", "_bucket"])
        .where(F.col("product_a") < F.col("product_b"))
        .select("product_a", "product_b")
        .distinct()
    )
    ca = kept.select(F.col("product_id").alias("product_a"), "customer_id")
    cb = kept.select(F.col("product_id").alias("product_b"), "customer_id")
    shared = (
        candidates.join(ca, "product_a")
        .join(cb, ["product_b", "customer_id"])
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    sa = sizes.select(F.col("product_id").alias("product_a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("product_id").alias("product_b"), F.col("_size").alias("_sb"))
    return (
        shared.join(sa, "product_a")
        .join(sb, "product_b")
        .select(
            "product_a",
            "product_b",
            (F.col("_shared") / (F.col("_sa") + F.col("_sb") - F.col("_shared"))).alias("jaccard"),
        )
        .where(F.col("jaccard") >= min_jaccard)
    )
