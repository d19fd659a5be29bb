"""Repeat or thin out documents so that domains get the token shares asked for.

A document need not belong to one domain. A naive Bayes classifier, learned from a labelled
table, gives every document a probability for each domain. Its tokens count towards the domains
in those proportions. Projected gradient steps then look for non-negative rates, starting from
one copy of everything, whose expected token totals match the targets. One step is one
aggregation over the documents; only the totals per domain reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interaction_prep.session import materialize

WORDS = 1 << 14
STEPS_PER_CHECKPOINT = 8


def domain_posteriors(docs: DataFrame, labelled: DataFrame, sample_rows: int) -> tuple[DataFrame, list[str]]:
    """``(doc_id, text_hash, n_tokens, posterior)`` of every document, and the domains in array order."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    tokens = HashingTF(inputCol="words", outputCol="features", numFeatures=WORDS)
    features = tokens.transform(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")))
    row = ["doc_id", "text_hash", F.size("words").alias("n_tokens")]
    chosen = (
        labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", words.alias("words"))
    train = materialize(tokens.transform(sample).select("domain", "features"))
    if train.isEmpty():
        return features.select(*row, F.array(F.lit(1.0)).alias("posterior")), ["all"]
    names = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    model = NaiveBayes(smoothing=0.1, probabilityCol="posterior").fit(names.transform(train))
    scored = model.transform(features).select(*row, vector_to_array("posterior").alias("posterior"))
    return scored, list(names.labels)


def fit_rates(members: DataFrame, targets: np.ndarray, tolerance: float = 1e-4) -> DataFrame:
    """``members`` with a ``rate`` per row, so that expected totals come closest to ``targets``.

    ``members`` has ``n_tokens`` and ``posterior``. Residuals are weighted with the inverse of the
    token-weighted overlap of the domains. That makes a full step safe, and few are needed. The
    loop ends when the totals match or a step no longer brings them closer.
    """
    k = len(targets)
    share = [F.col("posterior")[i] for i in range(k)]
    overlap = [F.sum(share[i] * share[j] * F.col("n_tokens")) for i in range(k) for j in range(k)]
    gram = np.array([x or 0.0 for x in members.agg(*(c.alias(f"c{i}") for i, c in enumerate(overlap))).first()])
    weight = np.linalg.pinv(gram.reshape(k, k), rcond=1e-9)
    state = members.withColumn("rate", F.lit(1.0))
    best, steps = np.inf, 0
    while True:
        totals = state.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * share[i]).alias(f"t{i}") for i in range(k)))
        residual = np.array([x or 0.0 for x in totals.first()]) - targets
        error = float(residual @ weight @ residual)
        if np.abs(residual).max() <= tolerance * max(targets.sum(), 1) or error >= best * (1 - 1e-3):
            return state
        best, steps = error, steps + 1
        slope: Column = reduce(lambda a, b: a + b, (share[i] * float(g) for i, g in enumerate(weight @ residual)))
        state = state.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - slope))
        if steps % STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    weights: dict[str, float] | None = None,
    evenness: float = 0.3,
    sample_rows: int = 10000,
) -> DataFrame:
    """``(doc_id, n_tokens, domain, rate, copies, text_hash)`` for every document.

    ``labelled`` has ``doc_id`` and ``domain``; at most ``sample_rows`` of its rows train the
    classifier. ``weights`` gives each domain's share of the tokens. Without it, shares are moved
    towards each other by ``evenness`` (0 keeps them, 1 makes them equal). The total is such that
    no domain has to shrink. ``copies`` rounds the rate up or down at random by id, so it is right on
    average. A null or empty text has no tokens and keeps one copy or so. Without labelled
    rows there is one domain and every rate is one.
    """
    members, domains = domain_posteriors(docs, labelled, sample_rows)
    members = materialize(members)
    now = members.agg(
        *(F.sum(F.col("posterior")[i] * F.col("n_tokens")).alias(f"t{i}") for i in range(len(domains)))
    ).first()
    now = np.array([max(x or 0.0, 1e-9) for x in now])
    if weights:
        share = np.array([weights.get(d, 0.0) for d in domains])
    else:
        share = (now / now.sum()) ** (1 - evenness)
    share = share / share.sum()
    wanted = share > 0
    targets = share * (now[wanted] / share[wanted]).max()
    fitted = fit_rates(members, targets)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    top = F.array_position("posterior", F.array_max("posterior")).cast("int")
    return fitted.select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.element_at(F.array(*(F.lit(d) for d in domains)), top).alias("domain"),
        "rate",
        F.floor(F.col("rate") + draw).cast("int").alias("copies"),
        "text_hash",
    )


def mixed_corpus(docs: DataFrame, labelled: DataFrame, evenness: float, at_least: int = 1) -> DataFrame:
    """``docs`` with every row repeated as often as its rate asks, but ``at_least`` so many times."""
    rates = mix_to_targets(docs, labelled, evenness=evenness)
    times = F.greatest(F.max("copies"), F.lit(at_least)).alias("times")
    # Written first, so that Spark can split the join where many documents have one text.
    copies = materialize(rates.groupBy("text_hash").agg(times))
    # Whole rows travel as one column, so their names cannot clash with those used here.
    rows = docs.select(F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(copies, "text_hash").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
