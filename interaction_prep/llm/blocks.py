"""Corpus-wide look-ups from blocks of documents.

Counting or comparing billions of n-grams as single rows costs far more in row overhead than
the n-grams themselves. Here documents are gathered into compressed blocks of a few megabytes.
Each block asks about its distinct keys, dealt by key range to *buckets*; a bucket sees every
block's question about its keys and answers each block. A key reaches its bucket at most once
per block, however often it occurs, so no key is hot.

Blocks are written to the checkpoint folder partitioned by block number, so the answers travel
to the blocks and the texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.text import SLICE_BYTES, joined, pack, slices, unpack
from interaction_prep.session import materialize

BLOCK_SCHEMA = "block long, n_bytes long, doc_ids binary, nulls binary, starts binary, texts binary, others binary"
ASK_SCHEMA = "bucket int, block long, keys binary, notes binary"


def text_blocks(docs: DataFrame, block_bytes: int = SLICE_BYTES, others: bool = False) -> DataFrame:
    """Documents ``(doc_id, text)``, with ``others`` also all other columns, as checkpointed blocks of about ``block_bytes`` bytes.

    A longer document makes a block of its own. Null texts are kept as empty ones; null ids
    are remembered.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, block_bytes):
                data, starts = joined(part["text"])
                ids = part["doc_id"]
                row = {
                    "block": number,
                    "n_bytes": len(data),
                    "doc_ids": pack(np.asarray(ids.fill_null(0), dtype=np.int64)),
                    "nulls": pack(np.asarray(ids.is_null(), dtype=np.uint8)),
                    "starts": pack(starts),
                    "texts": pack(data, level=7),
                    "others": as_bytes(part.drop_columns(["text"])) if others else None,
                }
                number += 1
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema(
        [("block", pa.int64()), ("n_bytes", pa.int64())]
        + [(name, pa.binary()) for name in ("doc_ids", "nulls", "starts", "texts", "others")]
    )
    rows = docs.select(*(docs.columns if others else ["doc_id", "text"]))
    rows = rows.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("binary")})
    return keep_partitioned(rows.mapInArrow(gather, BLOCK_SCHEMA), "block")


def as_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def keep_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` partitioned by ``key``, so later joins on it do not move it again.

    Only a plan fixed before it runs tells Spark how the checkpointed rows are partitioned, so
    adaptive execution pauses for this one job.
    """
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(df.repartition(parts, key))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def bucket_count(blocks: DataFrame, bytes_per_bucket: int = 8 << 20) -> int:
    """Buckets for the keys of all blocks: in proportion to the text, so each fits in a task."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(1, -(-total // bytes_per_bucket))


def questions(block: int, keys: np.ndarray, notes: np.ndarray, buckets: int) -> pd.DataFrame:
    """Deal sorted 64-bit ``keys`` and their notes to buckets by key range."""
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    rows = [
        (bucket, block, pack(np.diff(keys[lo:hi], prepend=np.uint64(0))), pack(notes[lo:hi]))
        for bucket, (lo, hi) in enumerate(zip(cuts, cuts[1:]))
        if hi > lo
    ]
    return pd.DataFrame(rows, columns=["bucket", "block", "keys", "notes"])


def ask(blocks: DataFrame, make: Callable[[pd.Series], pd.DataFrame]) -> DataFrame:
    """Questions of every block; ``make`` turns one block row into rows of ``ASK_SCHEMA``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                yield make(row)

    return blocks.mapInPandas(run, ASK_SCHEMA)


def asked_keys(asked: pd.DataFrame) -> list[np.ndarray]:
    """The keys of each question; they travel as steps from one key to the next."""
    return [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in asked["keys"]]


def in_order(answers: pd.DataFrame, column: str, dtype) -> np.ndarray:
    """The buckets' answers to one block, in the order of the keys it asked about."""
    blobs = answers.sort_values("bucket")[column]
    return np.concatenate([np.zeros(0, dtype=dtype), *(unpack(x, dtype) for x in blobs)])


def for_blocks(blocks: DataFrame, answers: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Apply ``run(block_row, answers)`` to every block with the answers it received."""

    def each(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return run(left.iloc[0], right)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(each, schema)
