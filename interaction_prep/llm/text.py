"""Vectorised text handling inside tasks: words, hashes and packed arrays.

Texts of one block are kept as a single byte array in which every document is followed by a
space, so word boundaries and hashes of a few thousand documents take a handful of numpy calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# A random 64-bit value per byte and an odd base (with its inverse) for rolling hashes.
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal inputs give equal outputs, different ones differ."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, dtype=np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


class RollingHash:
    """Hashes of any byte range of ``data`` from one prefix sum (a polynomial modulo 2^64)."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=self.prefix[1:])
        self.shift = _powers(_BASE_INVERSE, len(data) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.prefix[ends] - self.prefix[starts]) * self.shift[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position that has as many."""
        n = len(self.prefix) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        raw = (self.prefix[length:] - self.prefix[:n]) * self.shift[:n]
        return mix(raw + np.uint64(length))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of non-space bytes; ``data`` ends with a space."""
    space = SPACES[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    return edges[0::2], edges[1::2]


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column with a space after every value, and where each value starts.

    The starts have one more entry than there are values. A null counts as empty.
    """
    texts = [x or b"" for x in column.to_pylist()]
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=starts[1:])
    return data, starts


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of ``text``; a longer text is alone in its part."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
    start, filled = 0, 0
    for i, size in enumerate(sizes):
        if i > start and filled + size > limit:
            yield batch.slice(start, i - start)
            start, filled = i, 0
        filled += size + 1
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame, run: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``run(batch, data, starts)`` to documents in parts of bounded size.

    ``docs`` has ``text`` as binary; ``data`` and ``starts`` are its joined texts.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield run(part, *joined(part["text"]))

    return docs.mapInArrow(each, schema)


def pack(values: np.ndarray, level: int = 1) -> bytes:
    """Compressed bytes of an array. Bytes of equal weight lie together, so that the leading
    bytes of sorted keys and of small numbers take next to no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    raw = np.ascontiguousarray(planes).tobytes()
    codec = pa.Codec("zstd", compression_level=level)
    return len(raw).to_bytes(8, "little") + codec.compress(raw, asbytes=True)


def unpack(blob: bytes, dtype) -> np.ndarray:
    dtype = np.dtype(dtype)
    size = int.from_bytes(blob[:8], "little")
    if size == 0:
        return np.zeros(0, dtype=dtype)
    raw = pa.decompress(blob[8:], decompressed_size=size, codec="zstd", asbytes=True)
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)
