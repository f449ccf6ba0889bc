"""Byte-level BPE against the reference library and an exact round trip."""

from __future__ import annotations

import base64
import os
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.llm.byte_bpe import decode, encode, piece_encoder, round_trip

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts made up for this test.
TEXTS = [
    "", " ", "  ", "\n\n", "a", "It's we'll they've I'm you'd they're 'tis 'reap ''s 's's '", "x  'll\n's\t 're  ",
    "tabs\t\tand  spaces   \n\n  end   ", "naïve café 東京 １２３ ²½ é   　x", "<|endoftext|> *** ### $$$&&&",
    "\x00\x1c\x1d zero", "😀👩‍👩‍👧 flags 🇺🇦", "a" * 3000, "-" * 700 + "'" * 9, "ab" * 900 + " " * 400 + "z", "y'r y'v y'l y're",
]


@pytest.fixture(scope="module")
def library():
    with open(RANK_FILE, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def same(texts, library):
    ids, offsets = piece_encoder(RANK_FILE).encode(texts)
    found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == [library.encode_ordinary(t) for t in texts]
    data, at = piece_encoder(RANK_FILE).decode(ids, offsets)
    assert [data[a:b].decode() for a, b in zip(at[:-1], at[1:])] == texts


def test_fixed_texts(library):
    same(TEXTS, library)
    for text in TEXTS:
        same([text], library)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("'srtevlmda 1.\n\t é# "), max_size=40), min_size=1, max_size=4))
def test_random_texts(library, texts):
    same(texts, library)


def test_columns(spark, library):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = docs.withColumn("ids", encode(F.col("text"), RANK_FILE)).withColumn("back", decode(F.col("ids"), RANK_FILE))
    for row in out.collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert docs.limit(0).withColumn("ids", encode(F.col("text"), RANK_FILE)).count() == 0


def test_round_trip_digests(spark, library):
    docs = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string").repartition(3)
    for text, found in docs.select("text", round_trip(F.col("text"), RANK_FILE)).collect():
        ids = library.encode_ordinary(text or "")
        expected = (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
        assert tuple(found) == expected
