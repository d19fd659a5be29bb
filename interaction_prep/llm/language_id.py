"""Label the language of documents and of the spans inside them.

A word's script leaves the languages that are written in it. Each of those scores the word by
the character sequences it learned from labelled documents, and a Viterbi search over the words
picks the best sequence of languages, where every switch costs a fixed penalty. So one odd word
does not break a span, but a quoted paragraph gets its own label. A document's language is the
one that covers most of its letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interaction_prep.llm.labels import in_fold
from interaction_prep.llm.text import LOWER, SPACES, joined, map_texts, slices, word_spans

CODE_BITS = 16
SCORE_SCHEMA = (
    "doc_id long, held_out boolean, lang_pred string, score double, "
    "spans array<struct<lang: string, first_word: long, words: long>>"
)
# First UTF-8 byte of a letter at which each script begins: Latin, Greek, Cyrillic, Hebrew,
# Arabic, Indic and Thai, other alphabets, kana, Han, Hangul, rarer characters.
SCRIPT_STARTS = [0x41, 0xCD, 0xD0, 0xD6, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE]
SCRIPTS = len(SCRIPT_STARTS) + 1
_SCRIPT = np.zeros(256, dtype=np.int8)
for _number, _first in enumerate(SCRIPT_STARTS, 1):
    _SCRIPT[_first:] = _number
_SCRIPT[[*range(0x5B, 0x61), *range(0x7B, 0xC3)]] = 0


def has_letter(text: bytes) -> bool:
    """Whether UTF-8 text holds a letter of any script; dashes, symbols and emoji are none."""
    return bool(re.search(rb"[A-Za-z]", text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def sequence_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the three bytes that end at every position; all white space counts as one byte.

    Two spaces stand before every text, whatever text comes before it in ``data``.
    """
    plain = np.where(SPACES[data], 0x20, LOWER[data]).astype(np.uint32)
    plain = np.concatenate([np.full(2, 0x20, dtype=np.uint32), plain])
    second_last = plain[:-2].copy()
    second_last[starts[:-1]] = 0x20
    code = second_last * np.uint32(0x9E3779B1) ^ plain[1:-1] * np.uint32(0x85EBCA77)
    code = (code ^ plain[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return code >> np.uint32(32 - CODE_BITS)


def word_scripts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Script of each word's first letter; 0 if it has none."""
    script = _SCRIPT[data]
    at = np.flatnonzero(script)
    first = np.searchsorted(at, starts)
    found = np.append(at, len(data))[first]
    return np.where(found < ends, np.append(script, 0)[found], 0)


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float, width: int = 256) -> np.ndarray:
    """Language of every word that maximises summed scores less ``penalty`` per switch.

    ``scores`` holds the words of all documents in turn, ``lengths`` how many each has. All
    documents are cut into runs of ``width`` words that advance together. For documents of several
    runs, each run is first summed up for every language it may begin with; linked through
    their ends, these sums tell with which one it does.
    """
    words, langs = scores.shape
    runs = -(-lengths // width)
    first_run = np.cumsum(runs) - runs
    total = int(runs.sum())
    doc_start = np.cumsum(lengths) - lengths
    doc = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.arange(words) - doc_start[doc]
    run, step = first_run[doc] + inside // width, inside % width
    grid = np.zeros((min(width, int(lengths.max(initial=0))), total, langs), dtype=np.float32)
    grid[step, run] = scores
    size = np.bincount(run, minlength=total)
    same = np.arange(langs, dtype=np.int16)

    def advance(value: np.ndarray, which: np.ndarray, came: np.ndarray | None = None) -> np.ndarray:
        """Best sums by last language after the runs ``which``; ``came`` takes the language before each word."""
        for t in range(len(grid)):
            open_run = (t < size[which]).reshape(-1, *[1] * (value.ndim - 1))
            if t:
                top = value.argmax(axis=-1)[..., None]
                switched = np.take_along_axis(value, top, axis=-1) - penalty
                stay = (value >= switched) | ~open_run
                if came is not None:
                    came[t] = np.where(stay, same, top)
                value = np.where(stay, value, switched)
            gain = grid[t, which].reshape(len(which), *[1] * (value.ndim - 2), langs)
            value = value + np.where(open_run, gain, 0)
        return value

    # What each language costs a run that follows a given one; a document's first run follows none.
    follow = np.where(np.eye(langs, dtype=bool), 0, -penalty).astype(np.float32)
    begin = np.zeros((total, langs), dtype=np.float32)
    end = np.full(total, -1)
    several = np.flatnonzero(runs > 1)
    opening = advance(begin[first_run[several]], first_run[several])
    later = np.setdiff1d(np.arange(total), first_run[runs > 0])
    sums = np.zeros((len(later), langs, langs), dtype=np.float32)
    at_once = max(1, (1 << 21) // langs**2)
    for lo in range(0, len(later), at_once):
        some = later[lo : lo + at_once]
        sums[lo : lo + at_once] = advance(np.broadcast_to(follow, (len(some), langs, langs)), some)
    place = 0
    for d, reach in zip(several, opening.astype(np.float64)):
        a, b = first_run[d], first_run[d] + runs[d]
        back = []
        for value in sums[place : place + b - a - 1]:
            options = reach[:, None] + value
            back.append(options.argmax(axis=0))
            reach = options.max(axis=0)
        place += b - a - 1
        end[b - 1] = reach.argmax()
        for r in range(b - 1, a, -1):
            end[r - 1] = back[r - a - 1][end[r]]
            begin[r] = follow[end[r - 1]]

    came = np.zeros((len(grid), total, langs), dtype=np.int16)
    now = np.where(end < 0, advance(begin, np.arange(total), came).argmax(axis=-1), end)
    path = np.zeros((len(grid), total), dtype=np.int16)
    for t in range(len(grid) - 1, -1, -1):
        path[t] = now
        now = came[t][np.arange(total), now] if t else now
    return path[step, run]


def language_tables(docs: DataFrame, folds: int, held_fold: int, rows: int):
    """Languages, log probabilities of byte sequences (code by language) and allowed scripts.

    Learned from at most ``rows`` documents of each language outside the held-out fold.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).where(
        ~in_fold("doc_id", folds, held_fold)
    )
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(draw < share).select("lang", F.col("text").cast("binary"))

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                data, starts = joined(part["text"])
                code = sequence_codes(data, starts)
                lo, hi = word_spans(data)
                script = word_scripts(data, lo, hi) + (1 << CODE_BITS)
                word_doc = np.searchsorted(starts, lo, side="right") - 1
                for i, lang in enumerate(part["lang"].to_pylist()):
                    table = seen.setdefault(lang, np.zeros((1 << CODE_BITS) + SCRIPTS, np.int64))
                    a, b = np.searchsorted(word_doc, [i, i + 1])
                    np.add.at(table, code[starts[i] : starts[i + 1]], 1)
                    np.add.at(table, script[a:b], 1)
        for lang, table in seen.items():
            at = np.flatnonzero(table)
            yield pa.record_batch([[lang] * len(at), at, table[at]], names=["lang", "code", "n"])

    rows_ = (
        sample.mapInArrow(count_codes, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counts)
    table = np.zeros(((1 << CODE_BITS) + SCRIPTS, len(langs)))
    number = {lang: i for i, lang in enumerate(langs)}
    table[rows_["code"].to_numpy(np.int64), rows_["lang"].map(number).to_numpy(np.int64)] = rows_["n"]
    codes, scripts = table[: 1 << CODE_BITS] + 0.5, table[1 << CODE_BITS :]
    allowed = scripts > 0.001 * scripts.sum(axis=0)
    allowed[~allowed.any(axis=1)] = True
    allowed[0] = True
    return langs, np.log(codes / codes.sum(axis=0)).astype(np.float32), allowed


def identify_languages(
    docs: DataFrame,
    folds: int = 3,
    held_fold: int = 1,
    sample_rows: int = 2000,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Language, certainty and language spans of every text.

    ``lang_pred`` is ``und`` for null texts and texts without a letter, and for all texts if no
    document has a language to learn from. ``score`` is the share of the text's letters in words
    of that language. Spans count words from zero and cover the whole text. At most ``sample_rows``
    documents of each language are learned from. Repeated rows are labelled alike, and an empty table
    gives an empty result.
    """
    langs, table, allowed = language_tables(docs, folds, held_fold, sample_rows)
    context = docs.sparkSession.sparkContext.broadcast((table, allowed))

    def label(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        n = batch.num_rows
        lang_pred, score, spans = ["und"] * n, np.zeros(n), [[] for _ in range(n)]
        lo, hi = word_spans(data)
        if langs and len(lo):
            table, allowed = context.value
            code = sequence_codes(data, starts)
            sums = np.zeros((len(data) + 1, len(langs)), dtype=np.float64)
            np.cumsum(table[code], axis=0, out=sums[1:])
            script = word_scripts(data, lo, hi)
            scores = sums[np.minimum(hi + 1, len(data))] - sums[lo]
            scores -= scores.max(axis=1, keepdims=True)
            scores[script == 0] = 0
            scores[~allowed[script]] -= 1e4
            doc = np.searchsorted(starts, lo, side="right") - 1
            path = best_path(scores, np.bincount(doc, minlength=n), switch_penalty)
            is_letter = np.concatenate([[0], np.cumsum(_SCRIPT[data] > 0)])
            letters = is_letter[hi] - is_letter[lo]
            # Every word counts a little, for texts whose only letters are signs such as the micro sign.
            covered = np.bincount(doc * len(langs) + path, letters + 1e-9, n * len(langs)).reshape(n, -1)
            total, best = covered.sum(axis=1), covered.argmax(axis=1)
            score = covered.max(axis=1) / np.maximum(total, 1e-9)
            texts = batch["text"]
            change = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
            first = np.searchsorted(doc, doc[change])
            for i, at, words in zip(doc[change], change - first, np.diff(np.append(change, len(path)))):
                spans[i].append({"lang": langs[path[at + np.searchsorted(doc, i)]], "first_word": at, "words": words})
            for i in np.flatnonzero(total):
                if has_letter(texts[i].as_py()):
                    lang_pred[i] = langs[best[i]]
                else:
                    score[i] = 0
        out = pd.DataFrame({"lang_pred": lang_pred, "score": score})
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))
        return pa.record_batch(
            [batch["doc_id"], batch["held_out"], pa.array(out["lang_pred"]), pa.array(out["score"]), pa.array(spans, kind)],
            names=["doc_id", "held_out", "lang_pred", "score", "spans"],
        )

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("binary"),
        in_fold("doc_id", folds, held_fold).alias("held_out"),
    )
    return map_texts(rows, label, SCORE_SCHEMA)
