"""Rankings found block by block against ones over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from interaction_prep.operators import cross_domain, factor_models, recommend
from interaction_prep.operators.block_ranking import best_of_blocks


def test_every_block_keeps_its_best_and_ties_go_to_the_smaller_partner(spark):
    rng = np.random.default_rng(5)
    sets = {f"c{n:02d}": sorted({0, *rng.integers(1, 30, 6).tolist()}) for n in range(40)}
    rows = spark.createDataFrame(list(sets.items()), "seeker string, items array<int>")
    found = best_of_blocks(
        rows.withColumn("known", F.array("seeker")),
        rows.select(F.col("seeker").alias("partner"), F.col("items").alias("items_links")),
        ["items"],
        lambda sums, own, others: np.where(sums["items"] > 0, sums["items"], -np.inf),
        k=3,
        block=7,
    ).collect()
    # Six blocks of three partners at most: the pairs themselves never leave a task.
    assert len(found) <= 40 * 6 * 3
    for seeker, items in sets.items():
        got = sorted((-r.score, r.partner) for r in found if r.seeker == seeker)[:3]
        assert got == sorted((-len(set(items) & set(o)), p) for p, o in sets.items() if p != seeker)[:3]


def test_similar_customers_write_no_row_per_pair(spark, monkeypatch):
    """All customers hold one item, so every pair is alike to some degree."""
    written = []

    def counted(*args):
        written.append(best_of_blocks(*args))
        return written[-1]

    monkeypatch.setattr(recommend, "best_of_blocks", counted)
    sets = spark.range(300).selectExpr("cast(id as string) customer_id", "array(0, 1 + id % 7, 10 + id % 11) positives")
    assert recommend.customer_similarity_topk(sets, 2).count() == 600
    assert written[0].count() == 600


def test_recommendations_equal_a_ranking_of_all_pairs(spark, monkeypatch):
    """With many products in small blocks, each customer still gets the best of all of them."""
    rng = np.random.default_rng(8)
    rows = []
    for n in range(50):
        owns = sorted({0, *rng.integers(1, 90, 6).tolist()})
        refused = [p for p in rng.permutation(90).tolist() if p not in owns][: len(owns)]
        rows.append((f"c{n:02d}", owns, refused, sorted({0, *rng.integers(1, 12, 2).tolist()})))
    training = spark.createDataFrame(
        rows, "customer_id string, positives array<int>, negatives array<int>, source_positives array<int>"
    )
    whole = cross_domain.cross_domain_recommendations(training, 4).orderBy("customer_id", "rank").collect()
    small = lambda *args: best_of_blocks(*args, block=16)
    monkeypatch.setattr(cross_domain, "best_of_blocks", small)
    assert cross_domain.cross_domain_recommendations(training, 4).orderBy("customer_id", "rank").collect() == whole
    assert len(whole) == 50 * 4


def test_factor_ranking_writes_no_row_per_pair(spark, monkeypatch):
    """Only a block's best leave it, and they are the best of the whole catalogue."""
    written = []

    def counted(*args):
        written.append(best_of_blocks(*args, block=32))
        return written[-1]

    owned = spark.range(600).selectExpr(
        "concat('c', id % 60) customer_id", "cast(pmod(hash(id), 150) as int) product_id_index"
    ).distinct()
    index = owned.selectExpr("customer_id", "cast(substring(customer_id, 2) as int) customer_id_index").distinct()
    ranked = lambda: factor_models.als_recommendations(owned, index, 3).orderBy("customer_id", "rank").collect()
    whole = ranked()
    monkeypatch.setattr(factor_models, "best_of_blocks", counted)
    assert ranked() == whole and len(whole) == 60 * 3
    # Five blocks of products at most.
    assert written[0].count() <= 60 * 5 * 3
