"""Byte-pair encoding of texts and back, with the merges of many words run together.

A text is cut into words as the tokenizer's byte-level splitter does. The bytes of all words that
a task has not met before lie in one flat array of symbols. In every round each word merges its
pair of lowest rank, wherever it stands in the word; ranks come from a binary search over the
tokenizer's sorted pair keys. Words without a known pair leave the array, so a round only costs
what is still unfinished. Texts never leave their task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.text import slices

# How byte-level tokenizers cut a text into words.
WORDS = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
# Words a task remembers before it starts afresh.
KNOWN_WORDS = 1 << 19


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Visible Latin-1 characters stand for themselves; the others get the code points from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class BytePairs:
    """Vocabulary and merges of a byte-level BPE tokenizer, read from its JSON text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level tokenizers without normalizer and prefix space are supported")
        vocab = parts["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        letters = byte_letters()
        self.bytes = np.array([vocab[x] for x in letters], dtype=np.int64)
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.arange(len(merges), dtype=np.int32)[order]
        self.made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        to_byte = {letter: b for b, letter in enumerate(letters)}
        self.tokens = {i: bytes(map(to_byte.__getitem__, token)) for token, i in vocab.items()}
        # Whole strings with an id of their own, which a text may hold; the longest wins.
        self.whole = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.tokens.update((i, text.encode()) for text, i in self.whole.items())

    def pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the symbols at ``at`` with the next one of the same word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = (self.keys[found] == pairs) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.ranks[found], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word starts (with one more entry at the end)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        symbols = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ranks = self.pair_ranks(symbols, owner, np.arange(len(symbols))) if len(symbols) else symbols
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(symbols)))
            kept = lowest < NO_RANK
            done.append((owner[~kept], symbols[~kept]))
            at = np.flatnonzero(kept & (ranks == lowest))
            # In a run such as "aaaa" the same pair overlaps itself: take every second one.
            start_of_run = np.diff(at, prepend=-2) != 1
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(start_of_run, place, 0))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            kept[at + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[at] = changed[at - 1] = True
            symbols, owner, ranks, changed = (x[kept] for x in (symbols, owner, ranks, changed))
            changed = np.flatnonzero(changed)
            ranks[changed] = self.pair_ranks(symbols, owner, changed)
        owner = np.concatenate([np.zeros(0, np.int64), *(o for o, _ in done)])
        ids = np.concatenate([np.zeros(0, np.int64), *(s for _, s in done)])
        order = np.argsort(owner, kind="stable")
        starts = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(np.bincount(owner, minlength=len(words)), out=starts[1:])
        return ids[order].astype(np.uint32), starts

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Encoder:
    """Encodes texts, each distinct word once."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.words = regex.compile(WORDS)
        longest_first = sorted(pairs.whole, key=len, reverse=True)
        self.whole = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.forget()

    def forget(self) -> None:
        self.known = {text: i for i, text in enumerate(self.pairs.whole)}
        self.ids = np.array(list(self.pairs.whole.values()), dtype=np.uint32)
        self.starts = np.arange(len(self.known) + 1)

    def split(self, text: str) -> list[str]:
        if self.whole is None or not self.whole.search(text):
            return self.words.findall(text)
        parts = self.whole.split(text)
        # Every second part is a whole string of the vocabulary.
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words.findall(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        cut = [self.split(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        ids, starts = self.pairs.merge([w.encode() for w in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate([self.starts, starts[1:] + self.starts[-1]])
        self.ids = np.concatenate([self.ids, ids])
        return [self._ids_of(words) for words in cut]

    def _ids_of(self, words: list[str]) -> np.ndarray:
        word = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[word] - ends + sizes, sizes)]


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)``: every text as token ids (32-bit little-endian) and
    the text those ids give back.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Strings that the tokenizer lists
    as added tokens get their own id. Null texts count as empty and have no ids; rows without an
    id and repeated rows are encoded like any other, and an empty table gives an empty result.
    Characters newer than Unicode 16 may be cut into words differently than by other tokenizers.
    """
    pairs = docs.sparkSession.sparkContext.broadcast(BytePairs(definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pairs.value)
        for batch in batches:
            for part in slices(batch):
                texts = [(x or b"").decode("utf-8", "replace") for x in part["text"].to_pylist()]
                ids = encoder.encode(texts)
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                        pa.array([pairs.value.decode(x) for x in ids], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests that show whether two encoders agree."""
    return encode_documents(docs, definition).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
