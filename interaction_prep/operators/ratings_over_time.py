"""How products were rated on past days, from reviews and their later changes.

A review is turned into the days on which it started, stopped or changed to count. Added up per
product and day, those steps give the rating on any day as a running sum. A product with very many
reviews then has no more rows than days, and no review is ever paired with a purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from interaction_prep.operators.quality import dedupe_reviews
from interaction_prep.session import materialize

TOTALS = ["reviews", "rated", "stars"]


def rating_steps(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """``(product_id, day, reviews, rated, stars)``: by how much a product's totals differ from the
    day before, at the beginning of ``day``.

    A review counts from the day after ``review_date``, a change from the day after ``updated_at``.
    Of several changes in one day only the last shows. Missing ratings and ratings outside 1 to 5
    add to ``reviews`` only. Reviews without a product or a date never count.
    """
    written = dedupe_reviews(reviews.select("review_id", "product_id", "review_date", "star_rating"))
    written = materialize(written.where("product_id IS NOT NULL AND review_date IS NOT NULL"))
    moment = updates.schema["updated_at"].dataType
    original = written.select(
        "review_id",
        "product_id",
        F.col("review_date").alias("day"),
        F.struct(
            F.lit(None).cast(moment).alias("updated_at"),
            F.lit(None).cast("long").alias("update_id"),
            "star_rating",
            F.lit(False).alias("is_removed"),
        ).alias("state"),
    )
    # One row per review and day, so a review with very many changes is reduced before the join.
    daily = updates.where("updated_at IS NOT NULL").groupBy("review_id", F.to_date("updated_at").alias("changed")).agg(
        F.max(F.struct("updated_at", "update_id", "star_rating", "is_removed")).alias("state")
    )
    changed = materialize(daily).join(written.drop("star_rating"), "review_id").select(
        "review_id", "product_id", F.greatest("changed", "review_date").alias("day"), "state"
    )
    states = original.unionByName(changed).groupBy("review_id", "product_id", "day").agg(F.max("state").alias("state"))

    counts = ~F.coalesce("state.is_removed", F.lit(False))
    star = F.when(counts & F.col("state.star_rating").between(1, 5), F.col("state.star_rating"))
    totals = [counts.cast("long"), star.isNotNull().cast("long"), F.coalesce(star, F.lit(0)).cast("long")]
    before = Window.partitionBy("review_id").orderBy("day")
    steps = states.select("review_id", "product_id", "day", *(t.alias(name) for t, name in zip(totals, TOTALS))).select(
        "product_id", "day", *((F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in TOTALS)
    )
    return steps.groupBy("product_id", F.date_add("day", 1).alias("day")).agg(*(F.sum(c).alias(c) for c in TOTALS))


def ratings_at_purchase(purchases: DataFrame, reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """``(purchase_id, product, date, reviews, mean_rating)``: how many reviews the product of every
    purchase had when its date began, and their mean rating.

    A purchase recorded more than once gives one row. Without reviews, or without a product or a
    date, ``reviews`` is 0 and ``mean_rating`` null.
    """
    bought = materialize(purchases.select("purchase_id", "product", "date").dropDuplicates(["purchase_id"]))
    asked = bought.where("product IS NOT NULL AND date IS NOT NULL").select(
        F.col("product").alias("product_id"), F.col("date").alias("day")
    ).distinct()
    nothing = {c: F.lit(0).cast("long") for c in TOTALS}
    days = rating_steps(reviews, updates).withColumn("_asked", F.lit(False)).unionByName(
        asked.withColumns({**nothing, "_asked": F.lit(True)})
    )
    # Rows of one day are peers, so a day's own steps are in its sum.
    so_far = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("product_id", "day", "_asked", *(F.sum(c).over(so_far).alias(c) for c in TOTALS)).where("_asked")
    known = materialize(known.select(F.col("product_id").alias("product"), F.col("day").alias("date"), *TOTALS))
    return bought.join(known, ["product", "date"], "left").select(
        "purchase_id",
        "product",
        "date",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.try_divide(F.col("stars"), F.col("rated")).cast("double").alias("mean_rating"),
    )


# Reference SQL (DuckDB): every purchase looks through its product's reviews and their changes.
RATINGS_AT_PURCHASE_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, product, date FROM purchase_history),
r AS (SELECT DISTINCT review_id, product_id, review_date, star_rating FROM product_reviews),
s AS (SELECT q.product, q.date, r.review_id, coalesce(u.is_removed, false) AS gone,
             CASE WHEN u.review_id IS NULL THEN r.star_rating ELSE u.star_rating END AS star
      FROM (SELECT DISTINCT product, date FROM p) q
      JOIN r ON r.product_id = q.product AND r.review_date < q.date
      LEFT JOIN review_updates u ON u.review_id = r.review_id AND u.updated_at < q.date
      QUALIFY row_number() OVER (PARTITION BY q.product, q.date, r.review_id
                                 ORDER BY u.updated_at DESC NULLS LAST, u.update_id DESC) = 1),
t AS (SELECT product, date, count(*) AS reviews, avg(star) FILTER (star BETWEEN 1 AND 5) AS mean_rating
      FROM s WHERE NOT gone GROUP BY product, date)
SELECT purchase_id, p.product, p.date, coalesce(reviews, 0) AS reviews, mean_rating
FROM p LEFT JOIN t ON t.product = p.product AND t.date = p.date
"""
