"""The text operators applied to a folder of tables.

Every function takes ``(spark, data_dir)`` and covers the whole ``documents`` or ``embeddings``
table of that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep.llm import (
    byte_pairs,
    language_id,
    language_model,
    mixing,
    packing,
    quality,
    ranked_search,
    repeated_text,
    simhash,
    spelling,
    spot_signatures,
    toxicity,
    vectors,
)
from interaction_prep.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name, spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of the training folds."""
    return language_model.score_documents(_table(spark, data_dir, "documents"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies, for keeping one of each."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document already stands earlier, and a digest of what is left."""
    return repeated_text.measure_repeats(_table(spark, data_dir, "documents"), length=100)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 words."""
    return packing.pack_sequences(_table(spark, data_dir, "documents"), capacity=2048)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by its nearest labelled neighbours."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, folds=5, held_fold=0, threshold=0.3)


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, domain)``: the language community of the documents in the ``labels`` table."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return docs.join(labels.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.col("lang").alias("domain")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat every document so that small domains gain weight."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_to_targets(docs, labelled_domains(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a classifier trained on weak labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return toxicity.score_toxicity(docs, labels, folds=5, held_fold=0, threshold=0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document."""
    found = language_id.identify_languages(_table(spark, data_dir, "documents"), folds=3, held_fold=1)
    return found.drop("spans")


def spot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, how much of it an edit of half the text leaves, and the
    smallest id of the documents with a like fingerprint."""
    return spot_signatures.compare_with_edited(_table(spark, data_dir, "documents"), least=0.8)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's group of near copies, and the one to keep."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word with the far more frequent word it is a variant of.

    One in 199 pairs of document and word loses a letter first, so there are slips to find.
    """
    return spelling.spelling_variants(_table(spark, data_dir, "documents"), slip_every=199)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they give back.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, by default ``byte_bpe_50k.json`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return byte_pairs.encoding_digests(_table(spark, data_dir, "documents"), definition)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best, to see what leaked into a corpus."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
