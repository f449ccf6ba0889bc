"""Packing: ids against the tokenizer itself, the plan's soundness, and every piece in a place of its own."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm.packing import pack, plan_slots, token_pieces, word_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for this test.
TEXTS = ["", "  \n", "It's HERE, we'll see 42 naïve cafés!", "é ́x \x1c a\x1db   c d", "ΣΑΣ İI ß SS", "<|endoftext|> a<|endoftext|>b", "###***$$$ '''s", "word " * 50]


def test_ids_equal_the_tokenizers():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for text in TEXTS:
        found = np.frombuffer(word_encoder(TOKENIZER).encode(text), "<u4").tolist()
        assert found == tokenizer.encode(text, add_special_tokens=False).ids


def check_plan(histogram, capacity):
    seen, filled = Counter(), defaultdict(list)
    for length, rank, n, sequence, offset in plan_slots(histogram, capacity):
        for i in range(n):
            seen[length, rank + i] += 1
            filled[sequence + i].append((offset, length))
    assert set(seen.values()) <= {1} and len(seen) == sum(histogram.values())
    assert all((n, r) in seen for n, c in histogram.items() for r in range(c))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(filled)


def test_plan_fills_sequences():
    draw = random.Random(1)
    for capacity in (1, 7, 64):
        for _ in range(60):
            histogram = {n: draw.choice([1, 2, 3, 50]) for n in range(1, capacity + 1) if draw.random() < 0.5}
            used = check_plan(histogram, capacity)
            tokens = sum(n * c for n, c in histogram.items())
            assert used <= 11 / 9 * -(-tokens // capacity) * 1.2 + 1 or used <= sum(c for n, c in histogram.items() if 2 * n > capacity) + 1 + tokens // (capacity / 2)
    assert check_plan({4: 10, 6: 10}, 10) == 10
    assert check_plan({}, 10) == 0


def test_every_piece_has_a_place(spark):
    rows = [(i % 400, "x " * (i * 7 % 90)) for i in range(1500)] + [(None, None), (None, None), (7, "long " * 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), TOKENIZER, 1, 64)).alias("piece", "ids"))
    placed = pack(pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long")), 64).collect()
    filled = defaultdict(list)
    for r in placed:
        filled[r.sequence_id].append((r.offset, int(r.length)))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in placed) == sum(len((t or "").split()) + 1 for _, t in rows)
    assert pack(pieces.limit(0).withColumn("length", F.lit(1).cast("long")), 64).count() == 0
