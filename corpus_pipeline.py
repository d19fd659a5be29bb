"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order; ``run`` applies them to the ``documents`` table of a
folder. Each step writes its result to the checkpoint folder and the next one reads it back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interaction_prep.llm import mixing, packing, repeated_text, simhash, toxicity
from interaction_prep.llm.queries import labelled_domains
from interaction_prep.session import scratch_folder
from interaction_prep.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels", spark)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that already stand earlier; a document stays even if little is left."""
    cut = repeated_text.remove_repeats(docs, length=100)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small domains; every document stays at least once.

    Domains are evened out only a little, since every repeat brings back a copy of a text.
    """
    return mixing.mixed_corpus(docs, labelled_domains(spark, sf_dir), evenness=0.1)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 words."""
    return packing.pack_sequences(docs, capacity=2048)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("cut repeated passages", cut_repeated_passages),
    ("mix domains", mix_domains),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the whole ``documents`` table and return the last one's result."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents", spark))
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
