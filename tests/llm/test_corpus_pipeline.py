"""The corpus pipeline on a small made-up corpus with odd rows and clashing column names."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ba", "do", "fe", "gi", "lu", "mo", "ra", "ti") for b in ("ker", "lan", "mus", "nor", "pel", "sto")]
CLASHING = ["row", "id", "hash", "text_hash", "times", "copies", "col", "_hash", "_text_hash", "_text_is_missing", "missing"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Folder of a corpus, with the passage that two of its documents share."""
    rng = random.Random(9)
    sentence = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows, labels = [], []
    for i in range(400):
        # Made-up words stand in for insults.
        toxic = i % 8 == 0
        rows.append((i, sentence(40) + (" vulgrim idiot vulgrant" if toxic else ""), "en" if i % 4 else "de"))
        labels.append((i, 1, int(toxic)))
    passage = sentence(30)
    rows += [(1001, f"{sentence(60)} {passage} {sentence(60)}", "en"), (1002, f"{sentence(60)} {passage} {sentence(60)}", "en")]
    rows += [(1003, rows[1][1], "en"), (1004, rows[1][1].upper(), "en")]
    rows += [(1005, None, None), (1006, "", "en"), (None, sentence(20), "en"), (1007, sentence(9000), "en")]
    rows += [rows[2]] * 3
    folder = tempfile.mkdtemp(prefix="corpus-test-")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "doc_id", "text", "lang", F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars")
    )
    table.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in CLASHING}).write.parquet(f"{folder}/documents")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels")
    return folder, passage


def test_stages_take_effect_and_keep_clean_documents(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents")
    ids = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        path = tempfile.mkdtemp(prefix="corpus-test-") + "/docs"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        for column in CLASHING:
            changed = docs.where(~F.col(column).eqNullSafe(F.concat(F.lit(f"{column} "), "doc_id")))
            assert changed.isEmpty(), (name, column)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    start, clean, single, cut, mixed = ids
    assert start - clean == set(range(0, 400, 8))
    assert clean - single == {1003, 1004, 1006} and single == cut == mixed
    with_passage = docs.where(F.contains("text", F.lit(passage))).select("doc_id").distinct().collect()
    assert [r.doc_id for r in with_passage] == [1001]


def test_whole_pipeline_packs_what_is_left(spark, corpus):
    got = corpus_pipeline.run(spark, corpus[0]).toPandas()
    assert got.groupby("sequence_id").n_tokens.sum().max() <= 2048
    assert {1, 2, 1001, 1002, 1007} <= set(got.doc_id.dropna()) and got.doc_id.isna().any()
    assert not set(range(0, 400, 8)) & set(got.doc_id.dropna())
