"""Purchase-history analytics: per-buyer window annotations, monthly spend, late log
records and purchases that back verified reviews.

Annotations partition by buyer (``name``; NULL names form one buyer). Running statistics
include all same-day purchases (a RANGE frame over the date); neighbour-based ones order
a buyer's purchases by date and then ``purchase_id``.

No window ever spans all rows of one buyer, so a buyer with a large share of the log (the
NULL-name buyer, say) never lands in one task:

* each purchase is positioned inside its (buyer, day) group, a small window;
* running statistics come from a per-(buyer, day) table, whose buyer window spans at
  most the buyer's distinct days;
* price ranks come from a per-(buyer, price) table of distinct prices;
* both tables join back to the purchases on null-safe keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASE_COLUMNS = ["purchase_id", "name", "date", "product", "price"]

# Annotation name -> output column.
ANNOTATIONS = {
    "price_rank": "price_rank",
    "price_dense_rank": "price_rank",
    "running_avg": "avg_to_date",
    "running_sum": "accumulating_sum",
    "running_max": "max_to_date",
    "moving_max": "max_of_last2",
    "running_count": "items_to_date",
    "days_since_previous": "days_from_last_purchase",
    "days_until_next": "days_before_next_purchase",
}

_DAILY = {"running_avg", "running_sum", "running_max", "running_count", "moving_max",
          "days_since_previous", "days_until_next"}
_IN_DAY = {"moving_max", "days_since_previous", "days_until_next"}
_PRICES = {"price_rank", "price_dense_rank"}


def _daily(purchases: DataFrame) -> DataFrame:
    """Per buyer and day: running totals to date and the neighbouring days."""
    per_day = purchases.groupBy("name", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price").alias("_sum"),
        F.count("price").alias("_priced"),
        F.max("price").alias("_max"),
        F.max_by("price", "purchase_id").alias("_last"),
    )
    days = Window.partitionBy("name").orderBy("date")
    return per_day.select(
        F.col("name").alias("_d_name"),
        F.col("date").alias("_d_date"),
        F.sum("_n").over(days).alias("items_to_date"),
        F.sum("_sum").over(days).alias("accumulating_sum"),
        F.max("_max").over(days).alias("max_to_date"),
        F.round(F.try_divide(F.sum("_sum").over(days), F.sum("_priced").over(days)), 2).alias(
            "avg_to_date"
        ),
        F.lag("date").over(days).alias("_prev_date"),
        F.lead("date").over(days).alias("_next_date"),
        F.lag("_last").over(days).alias("_prev_last"),
    )


def _prices(purchases: DataFrame) -> DataFrame:
    """Per buyer and distinct price (NULL included): both price ranks."""
    per_price = purchases.groupBy("name", "price").agg(F.count(F.lit(1)).alias("_rows"))
    cheaper_first = Window.partitionBy("name").orderBy(F.col("price").asc_nulls_first())
    dearer_first = Window.partitionBy("name").orderBy(F.col("price").desc_nulls_last())
    earlier = cheaper_first.rowsBetween(Window.unboundedPreceding, -1)
    return per_price.select(
        F.col("name").alias("_p_name"),
        F.col("price").alias("_p_price"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1).cast("int").alias("_rank"),
        F.dense_rank().over(dearer_first).alias("_dense_rank"),
    )


def _annotate(purchases: DataFrame, wanted: list[str]) -> DataFrame:
    """The base columns plus the ``wanted`` annotations, in order, named by ``ANNOTATIONS``
    (``price_dense_rank`` keeps its own name when ranks are asked for together)."""
    rows = purchases.select(*BASE_COLUMNS)
    need = set(wanted)
    if need & _IN_DAY:
        day = Window.partitionBy("name", "date").orderBy("purchase_id")
        rows = rows.select(
            *BASE_COLUMNS,
            F.row_number().over(day).alias("_rn"),
            F.count(F.lit(1)).over(Window.partitionBy("name", "date")).alias("_day_n"),
            F.lag("price").over(day).alias("_prev_in_day"),
        )
    if need & _DAILY:
        daily = _daily(purchases)
        rows = rows.join(
            daily, rows["name"].eqNullSafe(daily["_d_name"]) & (rows["date"] == daily["_d_date"])
        )
    if need & _PRICES:
        prices = _prices(purchases)
        rows = rows.join(
            prices,
            rows["name"].eqNullSafe(prices["_p_name"]) & rows["price"].eqNullSafe(prices["_p_price"]),
        )
    exprs = {
        "price_rank": F.col("_rank"),
        "price_dense_rank": F.col("_dense_rank"),
        "running_avg": F.col("avg_to_date"),
        "running_sum": F.col("accumulating_sum"),
        "running_max": F.col("max_to_date"),
        "running_count": F.col("items_to_date"),
        "moving_max": F.greatest(
            F.col("price"),
            F.when(F.col("_rn") > 1, F.col("_prev_in_day")).otherwise(F.col("_prev_last")),
        ),
        "days_since_previous": F.when(F.col("_rn") > 1, F.lit(0)).otherwise(
            F.datediff(F.col("date"), F.col("_prev_date"))
        ),
        "days_until_next": F.when(F.col("_rn") < F.col("_day_n"), F.lit(0)).otherwise(
            F.datediff(F.col("_next_date"), F.col("date"))
        ),
    }
    both_ranks = _PRICES <= need
    out = []
    for key in wanted:
        column = "price_dense_rank" if key == "price_dense_rank" and both_ranks else ANNOTATIONS[key]
        out.append(exprs[key].alias(column))
    return rows.select(*BASE_COLUMNS, *out)


def annotate(purchases: DataFrame, annotation: str) -> DataFrame:
    """The base purchase columns plus one named annotation."""
    return _annotate(purchases, [annotation])


def purchase_history_windows(purchases: DataFrame) -> DataFrame:
    """Every purchase with all nine annotations."""
    return _annotate(purchases, list(ANNOTATIONS))


def one_per_purchase(purchases: DataFrame) -> DataFrame:
    """One row per ``purchase_id``: rows with equal ids are copies of one another."""
    return purchases.dropDuplicates(["purchase_id"])


def monthly_spend(purchases: DataFrame) -> DataFrame:
    """Distinct purchases and their summed prices per buyer and calendar month."""
    return (
        one_per_purchase(purchases)
        .where(F.col("name").isNotNull())
        .groupBy("name", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("spend"))
    )


def late_purchase_records(purchases: DataFrame, max_days: int = 1) -> DataFrame:
    """Purchases that reached the log more than ``max_days`` after their date."""
    late = F.datediff(F.to_date("recorded_at"), F.col("date"))
    return (
        one_per_purchase(purchases)
        .select("purchase_id", "name", "date", "recorded_at", late.alias("days_late"))
        .where(F.col("days_late") > max_days)
    )


def purchases_backing_reviews(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per category, verified reviews and those with a logged purchase on or before them.

    Purchases are first reduced to each buyer's earliest date per product, so the join is
    an equi-join on (buyer, product) with one row per key on the purchase side; a review
    is backed when that earliest date is on or before the review date.
    """
    verified = (
        reviews.where((F.col("verified_purchase") == "Y") & F.col("product_category").isNotNull())
        .dropDuplicates(["review_id"])
        .select("review_id", "product_category", "customer_id", "product_id", "review_date")
    )
    first_bought = (
        purchases.where(F.col("name").isNotNull() & F.col("product").isNotNull())
        .groupBy(F.col("name").alias("customer_id"), F.col("product").alias("product_id"))
        .agg(F.min("date").alias("_first"))
    )
    keyed = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    # Reviews without a customer or product never match. A third join key, 0 for keyed
    # rows and a hash of the review otherwise, spreads them over many partitions, so a
    # NULL customer on the blockbuster product never forms one hot join key.
    spread = F.when(keyed, F.lit(0)).otherwise(F.pmod(F.xxhash64("review_id"), F.lit(1024)) + 1)
    joined = verified.withColumn("_spread", spread).join(
        first_bought.withColumn("_spread", F.lit(0).cast("long")),
        ["customer_id", "product_id", "_spread"],
        "left",
    )
    return (
        joined.groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("verified_reviews"),
            F.count_if(F.col("_first") <= F.col("review_date")).alias("backed_reviews"),
        )
        .withColumn("backed_share", F.col("backed_reviews") / F.col("verified_reviews"))
    )


# Reference SQL (DuckDB) of the purchase-history queries.
_W = "OVER (PARTITION BY name ORDER BY date)"
_WS = "OVER (PARTITION BY name ORDER BY date, purchase_id"
_ANNOTATION_SQL = {
    "price_rank": ("price_rank", "CAST(rank() OVER (PARTITION BY name ORDER BY price ASC NULLS FIRST) AS INTEGER)"),
    "price_dense_rank": ("price_rank", "CAST(dense_rank() OVER (PARTITION BY name ORDER BY price DESC NULLS LAST) AS INTEGER)"),
    "running_avg": ("avg_to_date", f"round(avg(price) {_W}, 2)"),
    "running_sum": ("accumulating_sum", f"CAST(sum(price) {_W} AS BIGINT)"),
    "running_max": ("max_to_date", f"max(price) {_W}"),
    "moving_max": ("max_of_last2", f"max(price) {_WS} ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)"),
    "running_count": ("items_to_date", f"count(*) {_W}"),
    "days_since_previous": ("days_from_last_purchase", f"CAST(date - lag(date) {_WS}) AS INTEGER)"),
    "days_until_next": ("days_before_next_purchase", f"CAST(lead(date) {_WS}) - date AS INTEGER)"),
}


def annotation_sql(annotation: str) -> str:
    column, expr = _ANNOTATION_SQL[annotation]
    return f"SELECT purchase_id, name, date, product, price, {expr} AS {column} FROM purchase_history"


PRICE_RANK_SQL = annotation_sql("price_rank")
PRICE_DENSE_RANK_SQL = annotation_sql("price_dense_rank")
RUNNING_AVG_SQL = annotation_sql("running_avg")
RUNNING_SUM_SQL = annotation_sql("running_sum")
RUNNING_MAX_SQL = annotation_sql("running_max")
MOVING_MAX_SQL = annotation_sql("moving_max")
RUNNING_COUNT_SQL = annotation_sql("running_count")
DAYS_SINCE_PREVIOUS_SQL = annotation_sql("days_since_previous")
DAYS_UNTIL_NEXT_SQL = annotation_sql("days_until_next")
PURCHASE_HISTORY_WINDOWS_SQL = (
    "SELECT purchase_id, name, date, product, price, "
    + ", ".join(
        f"{expr} AS {'price_dense_rank' if key == 'price_dense_rank' else column}"
        for key, (column, expr) in _ANNOTATION_SQL.items()
    )
    + " FROM purchase_history"
)

MONTHLY_SPEND_SQL = """
SELECT name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS purchases,
       CAST(sum(price) AS BIGINT) AS spend
FROM (SELECT DISTINCT * FROM purchase_history) p WHERE name IS NOT NULL GROUP BY 1, 2
"""

LATE_PURCHASE_RECORDS_SQL = """
SELECT purchase_id, name, date, recorded_at, CAST(CAST(recorded_at AS DATE) - date AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM purchase_history) p
WHERE CAST(recorded_at AS DATE) - date > 1
"""

PURCHASES_BACKING_REVIEWS_SQL = """
WITH v AS (SELECT DISTINCT review_id, product_category, customer_id, product_id, review_date
           FROM product_reviews
           WHERE verified_purchase = 'Y' AND product_category IS NOT NULL),
b AS (SELECT review_id FROM v WHERE EXISTS (
        SELECT 1 FROM purchase_history p
        WHERE p.name = v.customer_id AND p.product = v.product_id AND p.date <= v.review_date))
SELECT product_category, count(*) AS verified_reviews,
       CAST(count(*) FILTER (WHERE review_id IN (SELECT review_id FROM b)) AS BIGINT) AS backed_reviews,
       count(*) FILTER (WHERE review_id IN (SELECT review_id FROM b)) / count(*) AS backed_share
FROM v GROUP BY product_category
"""
