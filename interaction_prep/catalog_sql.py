"""Reference SQL (DuckDB dialect) of the two-domain catalog queries, default parameters.

The statements restate each query's definition over the raw tables, as independent
checks of the Spark plans: source Recorded_Music, target Film_Discs, density band 3-50.
"""

from interaction_prep import settings
from interaction_prep.operators.density import DENSE_REVIEWS_SQL, dense_reviews_sql, trusted_reviews_sql
from interaction_prep.operators.indexing import index_sql
from interaction_prep.operators.quality import APPLY_REVIEW_UPDATES_SQL

_S = settings.DEFAULT_SOURCE
_T = settings.DEFAULT_TARGET
_DOMAINS = {"source": _S, "target": _T}

SHARED_CUSTOMERS_SQL = f"""
SELECT DISTINCT s.customer_id FROM ({trusted_reviews_sql(_S)}) s
WHERE s.customer_id IS NOT NULL
  AND s.customer_id IN (SELECT customer_id FROM ({trusted_reviews_sql(_T)}) t)
"""


def interactions_sql(domain: str) -> str:
    return f"""
SELECT customer_id, product_id FROM ({trusted_reviews_sql(_DOMAINS[domain])}) r
WHERE customer_id IN (SELECT customer_id FROM ({SHARED_CUSTOMERS_SQL}) c)
"""


def product_index_sql(domain: str) -> str:
    return index_sql(interactions_sql(domain), "product_id", "product_id_index")


CUSTOMER_INDEX_SQL = index_sql(SHARED_CUSTOMERS_SQL, "customer_id", "customer_id_index")


def item_sets_sql(domain: str) -> str:
    return f"""
SELECT i.customer_id, list_sort(list(DISTINCT p.product_id_index)) AS positives
FROM ({interactions_sql(domain)}) i JOIN ({product_index_sql(domain)}) p USING (product_id)
GROUP BY i.customer_id
"""


def _customer_items_sql(domain: str) -> str:
    return f"""
SELECT DISTINCT i.customer_id, p.product_id_index AS item
FROM ({interactions_sql(domain)}) i JOIN ({product_index_sql(domain)}) p USING (product_id)
"""


def _edges_sql(domain: str) -> str:
    return f"""
SELECT a.item AS item_a, b.item AS item_b, count(*) AS customers
FROM ({_customer_items_sql(domain)}) a JOIN ({_customer_items_sql(domain)}) b
  ON a.customer_id = b.customer_id AND a.item < b.item
GROUP BY 1, 2
"""


def _pair_strings(list_expr: str) -> str:
    return (
        f"flatten(list_transform(range(len({list_expr})), lambda i: "
        f"list_transform({list_expr}[i + 2:], lambda y: CAST({list_expr}[i + 1] AS VARCHAR) || '-' || CAST(y AS VARCHAR))))"
    )


ALIGN_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{d}' AS domain, i.customer_id, i.product_id, c.customer_id_index, p.product_id_index
FROM ({interactions_sql(d)}) i
JOIN ({CUSTOMER_INDEX_SQL}) c USING (customer_id)
JOIN ({product_index_sql(d)}) p USING (product_id)
"""
    for d in ("source", "target")
)

SHARED_INTERACTIONS_SQL = interactions_sql("target")
DISTINCT_ITEMS_SQL = f"SELECT DISTINCT product_id FROM ({interactions_sql('target')}) i"
PRODUCT_INDEX_SQL = product_index_sql("target")
INDEXED_INTERACTIONS_SQL = f"""
SELECT c.customer_id_index, p.product_id_index
FROM ({interactions_sql('target')}) i
JOIN ({CUSTOMER_INDEX_SQL}) c USING (customer_id)
JOIN ({product_index_sql('target')}) p USING (product_id)
"""
CUSTOMER_ITEM_SETS_SQL = item_sets_sql("source")
ITEM_PAIRS_SQL = f"""
SELECT customer_id, {_pair_strings('positives')} AS pairs FROM ({item_sets_sql('source')}) s
"""
ITEM_COOCCURRENCE_COUNTS_SQL = _edges_sql("source")
ITEM_GRAPH_SQL = f"""
SELECT CAST(item_a AS INTEGER) AS node, list_sort(list(item_b)) AS neighbors
FROM ({_edges_sql('source')}) e GROUP BY item_a
"""
ITEM_GRAPH_SYMMETRIC_SQL = f"""
WITH e AS ({_edges_sql('source')}),
u AS (SELECT item_a AS node, item_b AS other FROM e UNION ALL SELECT item_b, item_a FROM e)
SELECT node, list_sort(list(other)) AS neighbors FROM u GROUP BY node
"""

_PRODUCT_CUSTOMERS_SQL = f"""
SELECT DISTINCT i.product_id, c.customer_id_index
FROM ({interactions_sql('target')}) i JOIN ({CUSTOMER_INDEX_SQL}) c USING (customer_id)
"""
CUSTOMER_GRAPH_SQL = f"""
WITH g AS (SELECT product_id, list_sort(list(customer_id_index)) AS c
           FROM ({_PRODUCT_CUSTOMERS_SQL}) x GROUP BY product_id)
SELECT product_id, {_pair_strings('c')} AS customers_edges FROM g
"""
CUSTOMER_GRAPH_EDGES_SQL = f"""
SELECT a.product_id, a.customer_id_index AS customer_a, b.customer_id_index AS customer_b
FROM ({_PRODUCT_CUSTOMERS_SQL}) a JOIN ({_PRODUCT_CUSTOMERS_SQL}) b
  ON a.product_id = b.product_id AND a.customer_id_index < b.customer_id_index
"""

_SHARED_DENSE_SQL = f"""
SELECT DISTINCT customer_id FROM ({dense_reviews_sql(_S, 3, 50)}) s
WHERE customer_id IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM ({dense_reviews_sql(_T, 3, 50)}) t)
"""
OVERLAP_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({_SHARED_DENSE_SQL}) a) AS shared_customers,
       (SELECT count(DISTINCT product_id) FROM ({dense_reviews_sql(_S, 3, 50)}) s
         WHERE customer_id IN (SELECT customer_id FROM ({_SHARED_DENSE_SQL}) b)) AS source_products,
       (SELECT count(DISTINCT product_id) FROM ({dense_reviews_sql(_T, 3, 50)}) t
         WHERE customer_id IN (SELECT customer_id FROM ({_SHARED_DENSE_SQL}) c)) AS target_products
"""

TWO_HOP_ITEM_RECOMMENDATIONS_SQL = f"""
WITH owned AS ({_customer_items_sql('target')}),
e AS ({_edges_sql('target')}),
u AS (SELECT item_a AS src, item_b AS dst FROM e UNION ALL SELECT item_b, item_a FROM e),
cand AS (SELECT o.customer_id, u.dst AS product_id_index, count(*) AS score
         FROM owned o JOIN u ON o.item = u.src GROUP BY 1, 2),
fresh AS (SELECT * FROM cand c WHERE NOT EXISTS (
            SELECT 1 FROM owned o WHERE o.customer_id = c.customer_id AND o.item = c.product_id_index))
SELECT customer_id, product_id_index, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id_index) AS rank
  FROM fresh) r
WHERE rank <= 10
"""

CUSTOMER_SIMILARITY_TOPK_SQL = f"""
WITH owned AS ({_customer_items_sql('target')}),
k AS (SELECT customer_id, count(*) AS k FROM owned GROUP BY 1),
sh AS (SELECT a.customer_id, b.customer_id AS other_customer_id, count(*) AS shared
       FROM owned a JOIN owned b ON a.item = b.item AND a.customer_id <> b.customer_id
       GROUP BY 1, 2),
j AS (SELECT sh.customer_id, sh.other_customer_id,
             CAST(sh.shared AS DOUBLE) / (ka.k + kb.k - sh.shared) AS jaccard
      FROM sh JOIN k ka ON ka.customer_id = sh.customer_id
              JOIN k kb ON kb.customer_id = sh.other_customer_id)
SELECT customer_id, other_customer_id, jaccard, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY jaccard DESC, other_customer_id) AS rank
  FROM j) r
WHERE rank <= 10
"""


def _domain_profile_sql(domain: str) -> str:
    return f"""
SELECT customer_id, count(DISTINCT product_id) AS {domain}_products, max(purchase_rate) AS {domain}_purchase_rate,
       min(review_date) AS {domain}_first_date, max(review_date) AS {domain}_last_date
FROM ({trusted_reviews_sql(_DOMAINS[domain])}) r WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


CUSTOMER_CROSS_DOMAIN_PROFILE_SQL = f"""
SELECT customer_id, source_products, target_products, source_purchase_rate, target_purchase_rate,
       source_first_date, source_last_date, target_first_date, target_last_date
FROM ({_domain_profile_sql("source")}) s JOIN ({_domain_profile_sql("target")}) t USING (customer_id)
"""


def _trusted_pairs_sql(domain: str) -> str:
    return f"SELECT DISTINCT customer_id, product_id FROM ({trusted_reviews_sql(_DOMAINS[domain])}) r"


def _reach_sql(domain: str) -> str:
    """Nodes of one domain with their distance from the shared customers, hop by hop."""
    return f"""
SELECT '{domain}' AS domain, node_type, node_id, CAST(min(hops) AS INTEGER) AS hops FROM (
  WITH e AS MATERIALIZED ({_trusted_pairs_sql(domain)}),
  c0 AS MATERIALIZED (SELECT customer_id FROM shared),
  p1 AS MATERIALIZED (SELECT DISTINCT product_id FROM e WHERE customer_id IN (FROM c0)),
  c2 AS MATERIALIZED (SELECT DISTINCT customer_id FROM e WHERE product_id IN (FROM p1)),
  p3 AS MATERIALIZED (SELECT DISTINCT product_id FROM e WHERE customer_id IN (FROM c2))
  SELECT 'customer' AS node_type, customer_id AS node_id, 0 AS hops FROM c0
  UNION ALL SELECT 'product', product_id, 1 FROM p1
  UNION ALL SELECT 'customer', customer_id, 2 FROM c2
  UNION ALL SELECT 'product', product_id, 3 FROM p3) n
GROUP BY ALL
"""


EXTEND_DOMAINS_SQL = f"""
WITH shared AS MATERIALIZED ({SHARED_CUSTOMERS_SQL})
SELECT * FROM ({_reach_sql('source')}) s UNION ALL SELECT * FROM ({_reach_sql('target')}) t
"""

# All pairs of a source and a target product with at least two customers in common.
ITEM_MATCHES_SQL = f"""
WITH s AS MATERIALIZED (SELECT DISTINCT * FROM ({interactions_sql('source')}) x),
t AS MATERIALIZED (SELECT DISTINCT * FROM ({interactions_sql('target')}) x),
n AS (SELECT product_id, count(*) AS n FROM s GROUP BY 1),
m AS (SELECT product_id, count(*) AS m FROM t GROUP BY 1),
both_ AS (SELECT s.product_id AS source_product_id, t.product_id AS target_product_id, count(*) AS shared_customers
          FROM s JOIN t USING (customer_id) GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT source_product_id, target_product_id, shared_customers,
       CAST(shared_customers AS DOUBLE) / (n + m - shared_customers) AS jaccard
FROM both_ JOIN n ON n.product_id = source_product_id JOIN m ON m.product_id = target_product_id
"""

CROSS_DOMAIN_ITEM_MATCHES_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY source_product_id
                                  ORDER BY jaccard DESC, target_product_id) AS INTEGER) AS rank
FROM ({ITEM_MATCHES_SQL}) m QUALIFY rank <= 10
"""

COLD_START_RECOMMENDATIONS_SQL = f"""
WITH held AS ({_trusted_pairs_sql('source')}),
c AS (SELECT h.customer_id, m.target_product_id AS product_id, max(m.jaccard) AS score
      FROM held h JOIN ({ITEM_MATCHES_SQL}) m ON m.source_product_id = h.product_id
      WHERE h.customer_id NOT IN (SELECT customer_id FROM ({_trusted_pairs_sql('target')}) t)
      GROUP BY 1, 2)
SELECT customer_id, product_id, score,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
FROM c
WHERE NOT EXISTS (SELECT 1 FROM product_reviews r WHERE r.product_category = '{_T}'
                  AND r.customer_id = c.customer_id AND r.product_id = c.product_id)
QUALIFY rank <= 10
"""

# The category's reviews before and after all changes, each turned into dense reviews.
_DENSE_BEFORE = DENSE_REVIEWS_SQL.replace("FROM product_reviews", "FROM (SELECT DISTINCT * FROM product_reviews)")
_DENSE_AFTER = DENSE_REVIEWS_SQL.replace("FROM product_reviews", f"FROM ({APPLY_REVIEW_UPDATES_SQL})")
REFRESH_DENSE_REVIEWS_SQL = f"""
WITH a AS MATERIALIZED ({_DENSE_BEFORE}), b AS MATERIALIZED ({_DENSE_AFTER}),
gone AS (SELECT * FROM a EXCEPT SELECT * FROM b), come AS (SELECT * FROM b EXCEPT SELECT * FROM a)
SELECT coalesce(come.review_id, gone.review_id) AS review_id,
       coalesce(come.customer_id, gone.customer_id) AS customer_id,
       coalesce(come.product_id, gone.product_id) AS product_id,
       CASE WHEN gone.review_id IS NULL THEN 'added' WHEN come.review_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM gone FULL JOIN come ON gone.review_id = come.review_id
"""
