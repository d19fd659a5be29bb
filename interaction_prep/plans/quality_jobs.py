"""Quality jobs: split raw reviews into valid and quarantined rows, and merge review
changes into the review table."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from interaction_prep.operators.quality import apply_latest, dedupe_reviews, label_reviews, latest_updates
from interaction_prep.session import materialize
from interaction_prep.sources.sinks import write_parquet
from interaction_prep.sources.tables import read_review_updates, read_reviews
from interaction_prep.streaming.snapshots import SnapshotTable


def validate_reviews_job(spark: SparkSession, reviews_path: str, output_root: str) -> tuple[str, str]:
    """Read reviews under the declared schema (missing columns or wrong types raise), then
    write valid rows unchanged to ``valid/`` and failing rows with their reason to
    ``quarantined/``. The labels are computed once and checkpointed, so both outputs come
    from the same evaluation. Returns both folders."""
    labelled = materialize(label_reviews(read_reviews(spark, reviews_path)))
    valid = posixpath.join(output_root, "valid")
    quarantined = posixpath.join(output_root, "quarantined")
    write_parquet(labelled.where(F.col("reason").isNull()).drop("reason"), valid)
    write_parquet(labelled.where(F.col("reason").isNotNull()), quarantined)
    return valid, quarantined


def apply_review_updates_job(
    spark: SparkSession, reviews_path: str, updates_path: str, output_root: str
) -> str:
    """Upsert a batch of review changes; returns the folder of the updated review table.

    ``output_root/latest_updates`` keeps, per review, the latest change of every batch
    applied so far; a new batch is merged into it by the same maximum, so batches may
    arrive in any order and a batch applied twice changes nothing. Each merge is a new
    version that counts only once it is committed, so a job stopped at any point loses no
    earlier change. The review table ``output_root/reviews`` is then rebuilt from the raw
    reviews at ``reviews_path`` and those changes, which also restores a review whose
    removal a later change undid.
    """
    state = SnapshotTable(spark, posixpath.join(output_root, "latest_updates"), ["review_id"])
    changed = materialize(latest_updates(read_review_updates(spark, updates_path)))
    previous = state.read(only=changed.select("review_id"))
    if previous is not None:
        changed = latest_updates(previous.select(*changed.columns).unionByName(changed))
    state.upsert(changed, max(state.versions(), default=-1) + 1)
    combined = state.read()
    reviews = dedupe_reviews(read_reviews(spark, reviews_path))
    return write_parquet(apply_latest(reviews, combined), posixpath.join(output_root, "reviews"))
