"""Every fully determined query equals its reference SQL run by DuckDB on the same tables,
on the regular tables and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from interaction_prep import catalog, catalog_sql
from interaction_prep.operators import (
    activity,
    density,
    history,
    indexing,
    overlap,
    profiling,
    quality,
    ratings_over_time,
    review_states,
)
from interaction_prep.plans import deliveries
from interaction_prep.streaming import jobs as streams
from tests import oracle

CASES = {
    "scan_parquet": (catalog.scan_parquet, activity.SCAN_PARQUET_SQL),
    "sink_parquet_overwrite": (catalog.sink_parquet_overwrite, activity.SCAN_PARQUET_SQL),
    "scan_category": (catalog.scan_category, activity.SCAN_CATEGORY_SQL),
    "positive_reviews": (catalog.positive_reviews, activity.POSITIVE_REVIEWS_SQL),
    "customer_stats": (catalog.customer_stats, activity.CUSTOMER_STATS_SQL),
    "customer_stats_all_categories": (
        catalog.customer_stats_all_categories,
        activity.CUSTOMER_STATS_ALL_CATEGORIES_SQL,
    ),
    "dense_customers": (catalog.dense_customers, activity.DENSE_CUSTOMERS_SQL),
    "bot_accounts": (catalog.bot_accounts, activity.BOT_ACCOUNTS_SQL),
    "dense_products": (catalog.dense_products, density.DENSE_PRODUCTS_SQL),
    "dense_products_narrow": (catalog.dense_products_narrow, density.DENSE_PRODUCTS_NARROW_SQL),
    "dense_reviews": (catalog.dense_reviews, density.DENSE_REVIEWS_SQL),
    "dense_reviews_narrow": (catalog.dense_reviews_narrow, density.DENSE_REVIEWS_NARROW_SQL),
    "densify_category": (catalog.densify_category, density.DENSE_REVIEWS_SQL),
    "reviews_for_pairs": (catalog.reviews_for_pairs, density.REVIEWS_FOR_PAIRS_SQL),
    "trusted_reviews": (catalog.trusted_reviews, density.TRUSTED_REVIEWS_SQL),
    "align_domains": (catalog.align_domains, catalog_sql.ALIGN_DOMAINS_SQL),
    "shared_customers": (catalog.shared_customers, catalog_sql.SHARED_CUSTOMERS_SQL),
    "shared_interactions": (catalog.shared_interactions, catalog_sql.SHARED_INTERACTIONS_SQL),
    "distinct_items": (catalog.distinct_items, catalog_sql.DISTINCT_ITEMS_SQL),
    "customer_index": (catalog.customer_index, catalog_sql.CUSTOMER_INDEX_SQL),
    "product_index": (catalog.product_index, catalog_sql.PRODUCT_INDEX_SQL),
    "global_customer_index": (catalog.global_customer_index, indexing.GLOBAL_CUSTOMER_INDEX_SQL),
    "indexed_interactions": (catalog.indexed_interactions, catalog_sql.INDEXED_INTERACTIONS_SQL),
    "customer_item_sets": (catalog.customer_item_sets, catalog_sql.CUSTOMER_ITEM_SETS_SQL),
    "overlap_summary": (catalog.overlap_summary, catalog_sql.OVERLAP_SUMMARY_SQL),
    "pairwise_category_overlap": (catalog.pairwise_category_overlap, overlap.PAIRWISE_CATEGORY_OVERLAP_SQL),
    "item_pairs": (catalog.item_pairs, catalog_sql.ITEM_PAIRS_SQL),
    "item_pairs_vectorized": (catalog.item_pairs_vectorized, catalog_sql.ITEM_PAIRS_SQL),
    "item_graph": (catalog.item_graph, catalog_sql.ITEM_GRAPH_SQL),
    "item_graph_symmetric": (catalog.item_graph_symmetric, catalog_sql.ITEM_GRAPH_SYMMETRIC_SQL),
    "item_cooccurrence_counts": (catalog.item_cooccurrence_counts, catalog_sql.ITEM_COOCCURRENCE_COUNTS_SQL),
    "customer_graph": (catalog.customer_graph, catalog_sql.CUSTOMER_GRAPH_SQL),
    "customer_graph_edges": (catalog.customer_graph_edges, catalog_sql.CUSTOMER_GRAPH_EDGES_SQL),
    "two_hop_item_recommendations": (
        catalog.two_hop_item_recommendations,
        catalog_sql.TWO_HOP_ITEM_RECOMMENDATIONS_SQL,
    ),
    "customer_similarity_topk": (catalog.customer_similarity_topk, catalog_sql.CUSTOMER_SIMILARITY_TOPK_SQL),
    "customer_cross_domain_profile": (
        catalog.customer_cross_domain_profile,
        catalog_sql.CUSTOMER_CROSS_DOMAIN_PROFILE_SQL,
    ),
    "add_review_delivery": (catalog.add_review_delivery, deliveries.ADD_REVIEW_DELIVERY_SQL),
    "review_history": (catalog.review_history, review_states.REVIEW_HISTORY_SQL),
    "refresh_dense_reviews": (catalog.refresh_dense_reviews, catalog_sql.REFRESH_DENSE_REVIEWS_SQL),
    "extend_domains": (catalog.extend_domains, catalog_sql.EXTEND_DOMAINS_SQL),
    "cross_domain_item_matches": (catalog.cross_domain_item_matches, catalog_sql.CROSS_DOMAIN_ITEM_MATCHES_SQL),
    "cold_start_recommendations": (catalog.cold_start_recommendations, catalog_sql.COLD_START_RECOMMENDATIONS_SQL),
    "product_ratings": (catalog.product_ratings, profiling.PRODUCT_RATINGS_SQL),
    "domain_cardinality": (catalog.domain_cardinality, profiling.DOMAIN_CARDINALITY_SQL),
    "describe_columns": (catalog.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    "category_profile": (catalog.category_profile, profiling.CATEGORY_PROFILE_SQL),
    "products_distinct_histogram": (catalog.products_distinct_histogram, profiling.PRODUCTS_DISTINCT_HISTOGRAM_SQL),
    "verified_rate_by_category": (catalog.verified_rate_by_category, profiling.VERIFIED_RATE_BY_CATEGORY_SQL),
    "category_activity_by_year": (catalog.category_activity_by_year, profiling.CATEGORY_ACTIVITY_BY_YEAR_SQL),
    "top_reviewed_products": (catalog.top_reviewed_products, profiling.TOP_REVIEWED_PRODUCTS_SQL),
    "validate_reviews": (catalog.validate_reviews, quality.VALIDATE_REVIEWS_SQL),
    "dedupe_reviews": (catalog.dedupe_reviews, quality.DEDUPE_REVIEWS_SQL),
    "review_duplicates_report": (catalog.review_duplicates_report, quality.REVIEW_DUPLICATES_REPORT_SQL),
    "repeat_reviews": (catalog.repeat_reviews, quality.REPEAT_REVIEWS_SQL),
    "apply_review_updates": (catalog.apply_review_updates, quality.APPLY_REVIEW_UPDATES_SQL),
    "purchase_history_windows": (catalog.purchase_history_windows, history.PURCHASE_HISTORY_WINDOWS_SQL),
    "ratings_at_purchase": (catalog.ratings_at_purchase, ratings_over_time.RATINGS_AT_PURCHASE_SQL),
    "price_rank": (catalog.price_rank, history.PRICE_RANK_SQL),
    "price_dense_rank": (catalog.price_dense_rank, history.PRICE_DENSE_RANK_SQL),
    "running_avg": (catalog.running_avg, history.RUNNING_AVG_SQL),
    "running_sum": (catalog.running_sum, history.RUNNING_SUM_SQL),
    "running_max": (catalog.running_max, history.RUNNING_MAX_SQL),
    "moving_max": (catalog.moving_max, history.MOVING_MAX_SQL),
    "running_count": (catalog.running_count, history.RUNNING_COUNT_SQL),
    "days_since_previous": (catalog.days_since_previous, history.DAYS_SINCE_PREVIOUS_SQL),
    "days_until_next": (catalog.days_until_next, history.DAYS_UNTIL_NEXT_SQL),
    "monthly_spend": (catalog.monthly_spend, history.MONTHLY_SPEND_SQL),
    "late_purchase_records": (catalog.late_purchase_records, history.LATE_PURCHASE_RECORDS_SQL),
    "purchases_backing_reviews": (catalog.purchases_backing_reviews, history.PURCHASES_BACKING_REVIEWS_SQL),
    "stream_customer_stats": (catalog.stream_customer_stats, activity.CUSTOMER_STATS_SQL),
    "stream_review_state": (catalog.stream_review_state, streams.STREAM_REVIEW_STATE_SQL),
    "stream_daily_spend": (catalog.stream_daily_spend, streams.STREAM_DAILY_SPEND_SQL),
    "stream_category_year_counts": (catalog.stream_category_year_counts, streams.STREAM_CATEGORY_YEAR_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck001, name):
    fn, sql = CASES[name]
    oracle.assert_same(fn(spark, sf001), duck001, sql)


# The odd tables hold nulls, repeated rows and repeated keys; every query is checked there too.
ODD_CASES = sorted(CASES)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    fn, sql = CASES[name]
    oracle.assert_same(fn(spark, odd_dir), oracle.duck(odd_dir), sql)
