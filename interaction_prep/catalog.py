"""Every query as a function of ``(spark, data_dir)`` over a directory of tables.

``data_dir`` holds ``product_reviews``, ``club_reviews``, ``purchase_history``, ``review_updates`` and
``domain_pairs`` (see ``sources.tables``). Parameters default to the library defaults;
the functions return lazy DataFrames except where an operator must materialise an
intermediate result (contiguous indexes, iterative graph algorithms).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep import schemas, settings
from interaction_prep.operators import (
    activity,
    candidates,
    cross_domain,
    density,
    factor_models,
    graph,
    graph_algorithms,
    history,
    indexing,
    matches,
    overlap,
    profiling,
    quality,
    ratings_over_time,
    recommend,
    review_states,
    sampling,
    similar_customers,
    sketches,
)
from interaction_prep.plans import quality_jobs
from interaction_prep.plans.align import (
    Alignment,
    align_categories,
    alignment_rows,
    check_distinct_domains,
    read_alignment,
)
from interaction_prep.plans.densify import densify
from interaction_prep.session import materialize, scratch_folder
from interaction_prep.sources import tables
from interaction_prep.streaming import jobs as streams

S = settings.DEFAULT_SOURCE
T = settings.DEFAULT_TARGET
C = settings.DEFAULT_CATEGORY


def _domain(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    return tables.scan_category(tables.reviews_in(spark, data_dir), category)


# -- scans and activity -------------------------------------------------------------

def scan_category(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Rows of one category, without the category column."""
    return _domain(spark, data_dir, category)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole review table as stored, after the declared-schema check."""
    return tables.reviews_in(spark, data_dir)


def sink_parquet_overwrite(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the review table twice to the same folder and read it back: the second write
    replaces the first, so the result holds each row once."""
    from interaction_prep.sources.sinks import write_parquet

    path = f"{output_root or scratch_folder(spark, 'sink')}/product_reviews"
    reviews = tables.reviews_in(spark, data_dir)
    write_parquet(reviews, path)
    write_parquet(reviews, path)
    return spark.read.parquet(path)


def positive_reviews(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Reviews of one category rated four stars or more."""
    return activity.positive_reviews(_domain(spark, data_dir, category))


def customer_stats(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Per customer of one category: product, parent, review and verified counts over positive reviews."""
    return activity.customer_stats(_domain(spark, data_dir, category))


def customer_stats_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer stats of every category at once."""
    return activity.customer_stats_by_category(tables.reviews_in(spark, data_dir))


def dense_customers(
    spark: SparkSession,
    data_dir: str,
    category: str = C,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> DataFrame:
    """Customers of one category with floor to ceiling distinct positively reviewed products."""
    return activity.dense_customers(customer_stats(spark, data_dir, category), floor, ceiling)


def bot_accounts(
    spark: SparkSession, data_dir: str, category: str = C, ceiling: int = settings.DENSE_CEILING
) -> DataFrame:
    """Customers of one category above the ceiling of distinct positively reviewed products."""
    return activity.bot_accounts(customer_stats(spark, data_dir, category), ceiling)


# -- density ------------------------------------------------------------------------

def dense_products(
    spark: SparkSession,
    data_dir: str,
    category: str = C,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> DataFrame:
    """Products that dense customers of one category reviewed at any rating."""
    domain = _domain(spark, data_dir, category)
    dense = activity.dense_customers(activity.customer_stats(domain), floor, ceiling)
    return density.dense_products(domain, dense)


def dense_products_narrow(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Dense products with a 9-10 band, which exercises both the floor and the ceiling."""
    return dense_products(spark, data_dir, category, 9, 10)


def dense_reviews(
    spark: SparkSession,
    data_dir: str,
    category: str = C,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
) -> DataFrame:
    """Positive reviews of dense products, dense customers' stats attached."""
    return densify(tables.reviews_in(spark, data_dir), category, floor, ceiling)


def dense_reviews_narrow(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Dense reviews with a 9-10 band."""
    return dense_reviews(spark, data_dir, category, 9, 10)


def reviews_for_pairs(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Positive reviews matching the (product, customer) pairs of the dense reviews."""
    pairs = dense_reviews(spark, data_dir, category).select("product_id", "customer_id")
    return density.reviews_for_pairs(_domain(spark, data_dir, category), pairs)


def trusted_reviews(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Dense reviews by customers with enough products and a mostly verified history."""
    return density.trusted_reviews(dense_reviews(spark, data_dir, category))


# -- two domains --------------------------------------------------------------------

def _alignment(spark: SparkSession, data_dir: str, source: str, target: str) -> Alignment:
    return align_categories(tables.reviews_in(spark, data_dir), source, target)


def _pick(domain: str, source_value, target_value):
    if domain not in ("source", "target"):
        raise ValueError(f"domain must be 'source' or 'target', not {domain!r}")
    return source_value if domain == "source" else target_value


def align_domains(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, output_root: str | None = None
) -> DataFrame:
    """Run the densify and align jobs into ``output_root`` (a fresh folder by default) and read back the interactions of customers trusted in both domains, with customer and product indexes."""
    from interaction_prep.plans.align import align_domains as run_align
    from interaction_prep.plans.densify import densify_category as run_densify

    root = output_root or scratch_folder(spark, "align")
    reviews_path = tables.table_path(data_dir, tables.REVIEWS_TABLE, spark)
    for category in (source, target):
        run_densify(spark, reviews_path, root, category)
    return alignment_rows(read_alignment(spark, run_align(spark, root, root, source, target)))


def shared_customers(spark: SparkSession, data_dir: str, source: str = S, target: str = T) -> DataFrame:
    """Customers with trusted reviews in both the source and the target category."""
    return _alignment(spark, data_dir, source, target).shared


def shared_interactions(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "target"
) -> DataFrame:
    """One domain's trusted (customer, product) rows by shared customers, repeats kept."""
    al = _alignment(spark, data_dir, source, target)
    return _pick(domain, al.source_interactions, al.target_interactions)


def distinct_items(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "target"
) -> DataFrame:
    """One domain's product vocabulary among the shared customers' interactions."""
    return overlap.distinct_items(shared_interactions(spark, data_dir, source, target, domain))


def customer_index(spark: SparkSession, data_dir: str, source: str = S, target: str = T) -> DataFrame:
    """Shared customers numbered from zero in key order."""
    return _alignment(spark, data_dir, source, target).customer_index


def product_index(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "target"
) -> DataFrame:
    """One domain's products numbered from zero in key order."""
    al = _alignment(spark, data_dir, source, target)
    return _pick(domain, al.source_product_index, al.target_product_index)


def global_customer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer of the review table numbered from zero in key order."""
    return indexing.contiguous_index(
        tables.reviews_in(spark, data_dir), "customer_id", "customer_index", "bigint"
    )


def indexed_interactions(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "target"
) -> DataFrame:
    """One domain's interactions as (customer index, product index)."""
    al = _alignment(spark, data_dir, source, target)
    return indexing.indexed_interactions(
        _pick(domain, al.source_interactions, al.target_interactions),
        al.customer_index,
        _pick(domain, al.source_product_index, al.target_product_index),
    )


def _item_sets(al: Alignment, domain: str) -> DataFrame:
    return graph.customer_item_sets(
        _pick(domain, al.source_interactions, al.target_interactions),
        _pick(domain, al.source_product_index, al.target_product_index),
    )


def customer_item_sets(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "source"
) -> DataFrame:
    """Per shared customer, the ascending product indexes reviewed in one domain."""
    return _item_sets(_alignment(spark, data_dir, source, target), domain)


def overlap_summary(spark: SparkSession, data_dir: str, source: str = S, target: str = T) -> DataFrame:
    """Customers two categories share in their dense reviews, and their products in each."""
    reviews = tables.reviews_in(spark, data_dir)
    return overlap.overlap_summary(densify(reviews, source), densify(reviews, target))


def pairwise_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared customers and Jaccard of every pair of categories."""
    return overlap.pairwise_category_overlap(tables.reviews_in(spark, data_dir))


def customer_cross_domain_profile(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T
) -> DataFrame:
    """Each shared customer's products, verified share and review dates in both domains."""
    check_distinct_domains(source, target)
    return overlap.cross_domain_profile(
        trusted_reviews(spark, data_dir, source), trusted_reviews(spark, data_dir, target)
    )


# -- graphs -------------------------------------------------------------------------

def item_pairs(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, in_batches: bool = False
) -> DataFrame:
    """Every pair of each customer's item set as 'x-y' strings."""
    return graph.item_pairs(customer_item_sets(spark, data_dir, source, target, "source"), in_batches)


def item_pairs_vectorized(spark: SparkSession, data_dir: str, source: str = S, target: str = T) -> DataFrame:
    """``item_pairs`` computed on Arrow batches instead of the
    native expression; same output, kept to compare costs."""
    return item_pairs(spark, data_dir, source, target, in_batches=True)


def item_graph(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "source"
) -> DataFrame:
    """Item co-occurrence graph as adjacency lists from each smaller index."""
    return graph.item_graph(customer_item_sets(spark, data_dir, source, target, domain))


def item_graph_symmetric(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "source"
) -> DataFrame:
    """Item co-occurrence graph listed from both ends of every edge."""
    return graph.item_graph_symmetric(customer_item_sets(spark, data_dir, source, target, domain))


def item_cooccurrence_counts(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "source"
) -> DataFrame:
    """Item graph edges weighted by the customers who hold both items."""
    return graph.item_cooccurrence_counts(customer_item_sets(spark, data_dir, source, target, domain))


def customer_graph(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "target"
) -> DataFrame:
    """Per product, every pair of its reviewers' customer indexes as 'x-y' strings."""
    al = _alignment(spark, data_dir, source, target)
    return graph.customer_graph(
        _pick(domain, al.source_interactions, al.target_interactions), al.customer_index
    )


def customer_graph_edges(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "target"
) -> DataFrame:
    """The customer graph as one row per product and customer pair."""
    al = _alignment(spark, data_dir, source, target)
    return graph.customer_graph_edges(
        _pick(domain, al.source_interactions, al.target_interactions), al.customer_index
    )


# -- sampling -----------------------------------------------------------------------

def negative_samples(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, seed: int = settings.DEFAULT_SEED
) -> DataFrame:
    """Per customer, as many seeded uniform unreviewed target products as reviewed ones."""
    al = _alignment(spark, data_dir, source, target)
    return sampling.negative_samples(
        _item_sets(al, "target"), al.target_product_index.count(), seed
    )


def training_set(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, seed: int = settings.DEFAULT_SEED
) -> DataFrame:
    """Target positives and negatives with the customer's source item set."""
    al = _alignment(spark, data_dir, source, target)
    samples = sampling.negative_samples(
        _item_sets(al, "target"), al.target_product_index.count(), seed
    )
    return sampling.training_set(samples, _item_sets(al, "source"))


def holdout_split(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, seed: int = settings.DEFAULT_SEED
) -> DataFrame:
    """One seeded held-out target interaction per customer; the rest is training."""
    al = _alignment(spark, data_dir, source, target)
    return sampling.label_holdout(al.target_interactions, seed)


# -- matches across domains ---------------------------------------------------------

def cross_domain_item_matches(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, k: int = 10
) -> DataFrame:
    """Per source product the target products liked by most of the same customers."""
    al = _alignment(spark, data_dir, source, target)
    found = matches.item_matches(al.source_interactions, al.target_interactions)
    return matches.best_matches(found, k).select(
        "source_product_id", "target_product_id", "shared_customers", "jaccard", "rank"
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, k: int = 10
) -> DataFrame:
    """Target products for customers trusted in the source domain only, from matches across domains."""
    check_distinct_domains(source, target)
    reviews = tables.reviews_in(spark, data_dir)
    trusted = materialize(density.trusted_interactions_by_category(reviews, [source, target]))
    in_source = trusted.where(F.col("product_category") == source).drop("product_category")
    in_target = trusted.where(F.col("product_category") == target).drop("product_category")
    shared = materialize(overlap.shared_customers(in_source, in_target))
    found = matches.item_matches(
        overlap.shared_interactions(in_source, shared), overlap.shared_interactions(in_target, shared)
    )
    seen = tables.scan_category(reviews, target)
    return matches.recommend_from_matches(in_source.join(shared, "customer_id", "left_anti"), seen, found, k)


# -- profiling ----------------------------------------------------------------------

def domain_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and products of every category."""
    return profiling.domain_cardinality(tables.reviews_in(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Count, mean, sample deviation, min and max of distinct products and verified share."""
    return profiling.describe_columns(
        customer_stats(spark, data_dir, category), ["products_distinct", "purchase_rate"]
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers, products, positive and verified reviews and date range per category."""
    return profiling.category_profile(tables.reviews_in(spark, data_dir))


def products_distinct_histogram(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Customers per number of distinct positively reviewed products."""
    return profiling.products_distinct_histogram(customer_stats(spark, data_dir, category))


def verified_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's rows flagged as verified purchases."""
    return profiling.verified_rate_by_category(tables.reviews_in(spark, data_dir))


def category_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews, reviewers and products per category and review year."""
    return profiling.category_activity_by_year(tables.reviews_in(spark, data_dir))


def top_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most reviewed products of each category."""
    return profiling.top_reviewed_products(tables.reviews_in(spark, data_dir), k)


# -- data quality -------------------------------------------------------------------

def validate_reviews(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write valid and quarantined reviews to ``output_root`` and read back each review row with the first validation rule it fails, NULL when valid."""
    root = output_root or scratch_folder(spark, "validate")
    path = tables.table_path(data_dir, tables.REVIEWS_TABLE, spark)
    valid, quarantined = quality_jobs.validate_reviews_job(spark, path, root)
    passed = spark.read.parquet(valid).select("review_id", F.lit(None).cast("string").alias("reason"))
    return passed.unionByName(spark.read.parquet(quarantined).select("review_id", "reason"))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review id."""
    return quality.dedupe_reviews(tables.reviews_in(spark, data_dir))


def review_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews delivered more than once, with their number of copies."""
    return quality.review_duplicates_report(tables.reviews_in(spark, data_dir))


def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product pairs reviewed under at least two review ids."""
    return quality.repeat_reviews(tables.reviews_in(spark, data_dir))


def apply_review_updates(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Upsert the review changes into a table in ``output_root`` and read it back: deduplicated reviews with each review's latest change applied."""
    root = output_root or scratch_folder(spark, "updates")
    reviews_path = tables.table_path(data_dir, tables.REVIEWS_TABLE, spark)
    updates_path = tables.table_path(data_dir, tables.UPDATES_TABLE, spark)
    return spark.read.parquet(quality_jobs.apply_review_updates_job(spark, reviews_path, updates_path, root))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's current rating after all review changes."""
    return profiling.product_ratings(
        quality.apply_review_updates(tables.reviews_in(spark, data_dir), tables.review_updates_in(spark, data_dir))
    )


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each review has had, with the time span in which it held."""
    return review_states.review_history(tables.reviews_in(spark, data_dir), tables.review_updates_in(spark, data_dir))


# -- purchase history ---------------------------------------------------------------

def ratings_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the number of reviews and the mean rating its product had by then."""
    return ratings_over_time.ratings_at_purchase(
        tables.purchases_in(spark, data_dir), tables.reviews_in(spark, data_dir), tables.review_updates_in(spark, data_dir)
    )


def purchase_history_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its buyer's price ranks, running statistics and day gaps."""
    return history.purchase_history_windows(tables.purchases_in(spark, data_dir))


def price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each purchase by ascending price within its buyer, with gaps."""
    return history.annotate(tables.purchases_in(spark, data_dir), "price_rank")


def price_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each purchase by descending price within its buyer, without gaps."""
    return history.annotate(tables.purchases_in(spark, data_dir), "price_dense_rank")


def running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer's mean price to date, same-day purchases included."""
    return history.annotate(tables.purchases_in(spark, data_dir), "running_avg")


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer's spend to date, same-day purchases included."""
    return history.annotate(tables.purchases_in(spark, data_dir), "running_sum")


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer's highest price to date, same-day purchases included."""
    return history.annotate(tables.purchases_in(spark, data_dir), "running_max")


def moving_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Higher price of each purchase and the buyer's previous one."""
    return history.annotate(tables.purchases_in(spark, data_dir), "moving_max")


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer's purchases to date, same-day purchases included."""
    return history.annotate(tables.purchases_in(spark, data_dir), "running_count")


def days_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the buyer's previous purchase."""
    return history.annotate(tables.purchases_in(spark, data_dir), "days_since_previous")


def days_until_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until the buyer's next purchase."""
    return history.annotate(tables.purchases_in(spark, data_dir), "days_until_next")


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per buyer and calendar month."""
    return history.monthly_spend(tables.purchases_in(spark, data_dir))


def late_purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases logged more than a day after their date."""
    return history.late_purchase_records(tables.purchases_in(spark, data_dir))


def purchases_backing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, verified reviews and those backed by an earlier logged purchase."""
    return history.purchases_backing_reviews(
        tables.reviews_in(spark, data_dir), tables.purchases_in(spark, data_dir)
    )


# -- graph algorithms and recommendations --------------------------------------------

def _nodes(product_index: DataFrame) -> DataFrame:
    return product_index.select(F.col("product_id_index").alias("node"))


def _undirected(item_sets: DataFrame) -> DataFrame:
    return graph.undirected_edges(item_sets)


def item_graph_components(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "source"
) -> DataFrame:
    """Connected components of a domain's item graph, labelled by smallest index."""
    al = _alignment(spark, data_dir, source, target)
    products = _pick(domain, al.source_product_index, al.target_product_index)
    comps = graph_algorithms.connected_components(_nodes(products), _undirected(_item_sets(al, domain)))
    return comps.select(F.col("node").alias("product_id_index"), "component")


def item_pagerank(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "source"
) -> DataFrame:
    """PageRank of a domain's products over the undirected item graph."""
    al = _alignment(spark, data_dir, source, target)
    products = _pick(domain, al.source_product_index, al.target_product_index)
    ranks = graph_algorithms.pagerank(_nodes(products), _undirected(_item_sets(al, domain)))
    return ranks.select(F.col("node").alias("product_id_index"), "rank")


def label_propagation_communities(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, domain: str = "source"
) -> DataFrame:
    """Communities of a domain's products by label propagation."""
    al = _alignment(spark, data_dir, source, target)
    products = _pick(domain, al.source_product_index, al.target_product_index)
    comms = graph_algorithms.label_propagation(_nodes(products), _undirected(_item_sets(al, domain)))
    return comms.select(F.col("node").alias("product_id_index"), "community")


def graph_random_walks(
    spark: SparkSession,
    data_dir: str,
    source: str = S,
    target: str = T,
    length: int = 10,
    walks_per_node: int = 2,
    seed: int = settings.DEFAULT_SEED,
) -> DataFrame:
    """Walks over the source item graph and over the target customer graph.

    Customer-graph walks move from customer to customer through a product both reviewed,
    walking the bipartite customer-product graph two hops at a time.
    """
    al = _alignment(spark, data_dir, source, target)
    item_adj = graph.item_graph_symmetric(_item_sets(al, "source"))
    item_walks = graph_algorithms.random_walks(item_adj, length, walks_per_node, seed)
    reviewed = al.target_interactions.join(al.customer_index, "customer_id")
    customer_walks = graph_algorithms.bipartite_walks(
        reviewed, "customer_id_index", "product_id", length, walks_per_node, seed
    )
    return item_walks.select(F.lit("item").alias("graph"), "*").unionByName(
        customer_walks.select(F.lit("customer").alias("graph"), "*")
    )


def item_graph_embeddings(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, seed: int = settings.DEFAULT_SEED
) -> DataFrame:
    """Vectors of the source domain's products, near for products with like graph neighbours."""
    sets = _item_sets(_alignment(spark, data_dir, source, target), "source")
    return factor_models.item_embeddings(graph.item_cooccurrence_counts(sets), seed=seed)


def k_core_interactions(
    spark: SparkSession, data_dir: str, category: str = C, k_customer: int = 3, k_product: int = 3
) -> DataFrame:
    """The largest set of pairs where every customer and product has enough partners."""
    pairs = activity.positive_reviews(_domain(spark, data_dir, category)).where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return graph_algorithms.k_core(pairs, k_customer, k_product, "customer_id", "product_id")


def two_hop_item_recommendations(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, k: int = 10
) -> DataFrame:
    """Top products per customer by how many of their items neighbour them."""
    sets = _item_sets(_alignment(spark, data_dir, source, target), "target")
    return recommend.two_hop_item_recommendations(sets, graph.undirected_edges(sets), k)


def customer_similarity_topk(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, k: int = 10
) -> DataFrame:
    """Most similar customers by Jaccard of their target products."""
    sets = _item_sets(_alignment(spark, data_dir, source, target), "target")
    return recommend.customer_similarity_topk(sets, k)


def approx_customer_similarity_topk(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, k: int = 10
) -> DataFrame:
    """Similar customers by Jaccard of their target products, over the reviews of shop and club; a few may be missing."""
    reviews = tables.reviews_in(spark, data_dir).select(schemas.REVIEWS.fieldNames())
    reviews = reviews.unionByName(tables.club_reviews_in(spark, data_dir))
    sets = _item_sets(align_categories(reviews, source, target), "target")
    return similar_customers.approx_similar_customers(sets, k)


def als_recommender(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, k: int = 10
) -> DataFrame:
    """Implicit ALS trained on the target domain's interactions; top ``k`` unseen products."""
    al = _alignment(spark, data_dir, source, target)
    owned = al.target_interactions.join(al.target_product_index, "product_id").select(
        "customer_id", "product_id_index"
    ).distinct()
    return factor_models.als_recommendations(materialize(owned), al.customer_index, k)


def cross_domain_recommender(
    spark: SparkSession,
    data_dir: str,
    source: str = S,
    target: str = T,
    k: int = 10,
    seed: int = settings.DEFAULT_SEED,
) -> DataFrame:
    """Target recommendations learnt from source item sets, both product graphs and popularity."""
    training = materialize(training_set(spark, data_dir, source, target, seed))
    return cross_domain.cross_domain_recommendations(training, k)


def recommender_hit_rate(
    spark: SparkSession,
    data_dir: str,
    source: str = S,
    target: str = T,
    k: int = 10,
    seed: int = settings.DEFAULT_SEED,
) -> DataFrame:
    """Hit rate at ``k`` of the cross-domain and ALS recommenders and of a most-popular list.

    One target interaction per shared customer is held out (seeded); all models learn
    from the rest. Customers whose held-out product is also among their remaining
    positives (a repeat review) are not evaluated, since no model recommends a product a
    customer already holds. One row per model.
    """
    al = _alignment(spark, data_dir, source, target)
    labelled = sampling.label_holdout(al.target_interactions, seed).join(al.target_product_index, "product_id")
    train = labelled.where(F.col("split") == "train")
    owned = materialize(train.select("customer_id", "product_id_index").distinct())
    held_out = materialize(
        labelled.where(F.col("split") == "test")
        .select("customer_id", "product_id_index")
        .join(owned, ["customer_id", "product_id_index"], "left_anti")
    )
    train_sets = owned.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("product_id_index")).alias("positives")
    )
    samples = sampling.negative_samples(train_sets, al.target_product_index.count(), seed)
    training = materialize(sampling.training_set(samples, _item_sets(al, "source")))
    models = {
        "cross_domain": cross_domain.cross_domain_recommendations(training, k),
        "als": factor_models.als_recommendations(owned, al.customer_index, k, seed),
        "most_popular": candidates.most_popular_recommendations(owned, k),
    }
    rates = [recommend.hit_rate(ranked, held_out, name) for name, ranked in models.items()]
    return reduce(DataFrame.unionByName, rates)


# -- approximate profiles ------------------------------------------------------------

def approx_domain_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct customers and products per category."""
    return sketches.approx_domain_cardinality(tables.reviews_in(spark, data_dir))


def approx_products_distinct_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of customers' distinct products per category."""
    return sketches.approx_products_distinct_percentiles(tables.reviews_in(spark, data_dir))


def approx_category_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-pair Jaccard estimated from one theta sketch of customers per category."""
    return sketches.approx_category_jaccard(tables.reviews_in(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Product pairs with customer Jaccard of 0.4 or more, found by MinHash banding."""
    return sketches.approx_similar_items(_domain(spark, data_dir, category))


# -- streaming ----------------------------------------------------------------------

def _drain(spark: SparkSession, name: str, start) -> DataFrame:
    """Run a stream over everything available, then return its result table."""
    root = scratch_folder(spark, name)
    output = f"{root}/output"
    query = start(output, f"{root}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return output


def stream_customer_stats(spark: SparkSession, data_dir: str, category: str = C) -> DataFrame:
    """Customer stats of one category maintained over a stream of review files."""
    path = tables.table_path(data_dir, tables.REVIEWS_TABLE, spark)
    output = _drain(
        spark,
        "stream-customer-stats",
        lambda out, ck: streams.customer_stats_stream(spark, path, out, ck, category),
    )
    from interaction_prep.streaming.snapshots import SnapshotTable

    result = SnapshotTable(spark, f"{output}/stats", ["customer_id"]).read()
    if result is None:
        return activity.customer_stats(spark.createDataFrame([], schemas.REVIEWS))
    return result.select("customer_id", *schemas.CUSTOMER_STATS_COLUMNS)


def _drained_table(spark: SparkSession, output: str, keys: list[str], empty: DataFrame) -> DataFrame:
    from interaction_prep.streaming.snapshots import SnapshotTable

    result = SnapshotTable(spark, output, keys).read()
    return empty if result is None else result.select(*empty.columns)


def stream_review_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every review from a stream of changes."""
    path = tables.table_path(data_dir, tables.UPDATES_TABLE, spark)
    output = _drain(
        spark, "stream-review-state", lambda out, ck: streams.review_state_stream(spark, path, out, ck)
    )
    empty = spark.createDataFrame([], schemas.REVIEW_UPDATES).select(
        "review_id", "update_id", "updated_at", "star_rating", "helpful_votes", "total_votes", "is_removed"
    )
    return _drained_table(spark, output, ["review_id"], empty)


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per date from the purchase log read as a stream."""
    path = tables.table_path(data_dir, tables.PURCHASES_TABLE, spark)
    output = _drain(
        spark, "stream-daily-spend", lambda out, ck: streams.daily_spend_stream(spark, path, out, ck)
    )
    empty = spark.createDataFrame([], schemas.PURCHASES).groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("spend")
    )
    return _drained_table(spark, output, ["date"], empty)


def stream_category_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per category and year over a stream of review files."""
    path = tables.table_path(data_dir, tables.REVIEWS_TABLE, spark)
    output = _drain(
        spark,
        "stream-category-year-counts",
        lambda out, ck: streams.category_year_counts_stream(spark, path, out, ck),
    )
    empty = spark.createDataFrame([], schemas.REVIEWS).groupBy(
        "product_category", F.year("review_date").alias("review_year")
    ).agg(F.count(F.lit(1)).alias("reviews"))
    return _drained_table(spark, output, ["product_category", "review_year"], empty)


# -- batch jobs ---------------------------------------------------------------------

def densify_category(
    spark: SparkSession,
    data_dir: str,
    category: str = C,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
    output_root: str | None = None,
) -> DataFrame:
    """Run the densify job into ``output_root`` (a fresh folder by default); read it back."""
    from interaction_prep.plans.densify import densify_category as run

    root = output_root or scratch_folder(spark, "densify")
    path = run(spark, tables.table_path(data_dir, tables.REVIEWS_TABLE, spark), root, category, floor, ceiling)
    return spark.read.parquet(path)


def densify_categories(
    spark: SparkSession,
    data_dir: str,
    categories: list[str] | None = None,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
    output_root: str | None = None,
) -> DataFrame:
    """Densify several categories (default: all) into ``output_root`` and read them back together."""
    from interaction_prep.plans.densify import densify_categories as run

    root = output_root or scratch_folder(spark, "densify-categories")
    path = tables.table_path(data_dir, tables.REVIEWS_TABLE, spark)
    folders = run(spark, path, root, categories, floor, ceiling)
    parts = [spark.read.parquet(p).select(F.lit(c).alias("product_category"), "*") for c, p in folders.items()]
    empty = densify(spark.createDataFrame([], schemas.REVIEWS), C).select(F.lit(C).alias("product_category"), "*")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def add_review_delivery(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store ``product_reviews`` split by category in ``output_root`` (a fresh folder by default), add the delivery ``club_reviews`` and read the store back."""
    from interaction_prep.plans.deliveries import add_review_delivery as add, read_store

    store = f"{output_root or scratch_folder(spark, 'deliveries')}/{tables.REVIEWS_TABLE}"
    for table in (tables.REVIEWS_TABLE, tables.CLUB_REVIEWS_TABLE):
        add(spark, tables.read_reviews(spark, tables.table_path(data_dir, table, spark)), store)
    return read_store(spark, store)


def refresh_dense_reviews(
    spark: SparkSession,
    data_dir: str,
    category: str = C,
    floor: int = settings.DENSE_FLOOR,
    ceiling: int = settings.DENSE_CEILING,
    output_root: str | None = None,
) -> DataFrame:
    """Apply the review changes to the dense reviews stored in ``output_root`` (built first if missing); the reviews that entered, left or changed."""
    from interaction_prep.plans.refresh import refresh_dense_reviews as run

    root = output_root or scratch_folder(spark, "refresh")
    reviews, updates = tables.reviews_in(spark, data_dir), tables.review_updates_in(spark, data_dir)
    return run(spark, reviews, updates, root, category, floor, ceiling)


def extend_domains(
    spark: SparkSession, data_dir: str, source: str = S, target: str = T, output_root: str | None = None
) -> DataFrame:
    """Customers and products of both domains within three hops of the shared customers, written to ``output_root`` and read back."""
    from interaction_prep.plans.extend import extend_domains as run

    return run(spark, tables.reviews_in(spark, data_dir), output_root or scratch_folder(spark, "extend"), source, target)


def build_item_graphs(
    spark: SparkSession,
    data_dir: str,
    source: str = S,
    target: str = T,
    seed: int = settings.DEFAULT_SEED,
    output_root: str | None = None,
) -> DataFrame:
    """Run densify (both domains), align and graph jobs through Parquet; read the training set back."""
    from interaction_prep.plans.align import align_domains as run_align
    from interaction_prep.plans.densify import densify_category as run_densify
    from interaction_prep.plans.graphs import build_item_graphs as run_graphs
    from interaction_prep.plans.layout import graph_path

    root = output_root or scratch_folder(spark, "graphs")
    reviews_path = tables.table_path(data_dir, tables.REVIEWS_TABLE, spark)
    for category in (source, target):
        run_densify(spark, reviews_path, root, category)
    pair_root = run_align(spark, root, root, source, target)
    run_graphs(spark, pair_root, seed)
    return spark.read.parquet(graph_path(pair_root, "training_set"))


def run_domain_pairs(
    spark: SparkSession,
    data_dir: str,
    seed: int = settings.DEFAULT_SEED,
    output_root: str | None = None,
) -> DataFrame:
    """Densify, align and build graphs for every requested pair; one outcome row per pair."""
    from interaction_prep.plans.domain_pairs import run_domain_pairs as run

    return run(
        spark,
        tables.table_path(data_dir, tables.REVIEWS_TABLE, spark),
        tables.table_path(data_dir, tables.DOMAIN_PAIRS_TABLE, spark),
        output_root or scratch_folder(spark, "domain-pairs"),
        seed,
    )
