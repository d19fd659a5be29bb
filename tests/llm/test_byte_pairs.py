"""Byte-pair encoding against the tokenizers library, which reads the same vocabulary."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from interaction_prep.llm import byte_pairs

TEXTS = [
    "Plain words, twice: plain words.",
    "it's we'll I'M don't",
    "  two  spaces\n\n\ttab   end ",
    "naïve 日本語 Текст 😀 👩‍👩‍👧 x²",
    "before<|endoftext|>after <|endoftext|>",
    "aaaaaaa " * 3 + "-" * 3000,
    "".join("abcdefghij"[(i * i + i // 7) % 10] for i in range(30_000)),
    "\x00\x01\u0085",
    "",
    None,
]


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_and_decoded_text_equal_the_library(spark, definition):
    rows = [(i, text, "kept out") for i, text in enumerate(TEXTS)] + [(None, "no id", ""), (0, TEXTS[0], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = Tokenizer.from_str(definition)
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode()))
        want.append((doc_id, len(ids), *digests))
    got = [tuple(r) for r in byte_pairs.encoding_digests(docs, definition).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_words_met_before_keep_their_ids(definition):
    encoder = byte_pairs.Encoder(byte_pairs.BytePairs(definition))
    first = encoder.encode(["one two three", "two"])
    again = encoder.encode(["three two", "one two three"])
    assert again[1].tolist() == first[0].tolist()
    encoder.forget()
    assert encoder.encode(["two"])[0].tolist() == first[1].tolist()


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode_documents(docs, definition).collect() == []


def test_other_kinds_of_tokenizers_are_refused(definition):
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(definition.replace('"add_prefix_space": false', '"add_prefix_space": true').replace('"add_prefix_space":false', '"add_prefix_space":true'))
