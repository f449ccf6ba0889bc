"""Packing by concatenation: every token in one piece, gapless sequences, and no padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pytest

from starwright.llm.packing import word_encoder
from starwright.llm.stream_packing import pack_stream, tail_windows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tail_is_cut_into_powers_of_two():
    assert tail_windows(64 + 11, 64) == [64, 72, 74, 75]
    assert tail_windows(128, 64) == [128]
    assert tail_windows(0, 64) == [0]


@pytest.mark.parametrize("capacity", [1, 8, 64])
def test_pieces_rebuild_every_document(spark, capacity):
    # Made-up texts: short and empty ones, nulls, repeated rows and one much longer than a sequence.
    texts = [(i, "word " * (i * 7 % 40) + "naïve, it's") for i in range(120)]
    texts += [(200, None), (200, None), (201, ""), (202, "long text " * 900), (202, "long text " * 900), (None, "no id")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "doc_id as start", "'x' as source")
    rows = pack_stream(docs.repartition(5), TOKENIZER, 2, capacity).collect()
    assert rows[0].asDict().keys() == {"doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"}

    encoder = word_encoder(TOKENIZER)
    ids = {key: encoder.encode(text or "") + (2).to_bytes(4, "little") for key, text in texts}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole = ids[r.doc_id]
        assert r.doc_tokens == len(whole) // 4
        assert r.ids_crc32 == zlib.crc32(whole[4 * r.start : 4 * (r.start + r.length)])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    copies = defaultdict(int)
    for key, _ in texts:
        copies[key] += 1
    for key, found in pieces.items():
        assert sum(n for _, n in found) == copies[key] * len(ids[key]) // 4
        assert sum(start == 0 for start, _ in found) == copies[key]
    lengths = []
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        lengths.append(at)
    padded = [n for n in lengths if n != capacity]
    assert all(n & (n - 1) == 0 and n < capacity for n in padded) and len(set(padded)) == len(padded)


def test_empty_table(spark):
    assert pack_stream(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 2, 64).count() == 0
