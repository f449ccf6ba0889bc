"""Token counts after edits against encoding the edited text as a whole."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from starwright.llm.byte_bpe import piece_encoder
from starwright.llm.token_edits import edited_token_counts, token_trees

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def count(text):
    return len(piece_encoder(RANK_FILE).encode([text])[0])


def test_counts_follow_random_edits():
    # Text made up for this test.
    draw = random.Random(2)
    pieces = ["word", " ", "  ", "\n", "'s", "'re", "12", "é", "...", "\u00a0", "\x1c", "token "]
    for length in (0, 1, 40, 900, 3000):
        text = "".join(draw.choices(pieces, k=length))
        tree = next(token_trees([text], piece_encoder(RANK_FILE)))
        assert tree.tokens == count(text)
        for _ in range(60):
            start, removed, inserted = draw.randint(0, len(text) + 3), draw.choice([0, 1, 3, 700, 2000]), "".join(draw.choices(pieces, k=draw.choice([0, 1, 5, 200])))
            tree.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed :]
            assert tree.tokens == count(text) and "".join(tree.segments) == text


def test_column(spark):
    rows = [(1, "one two three", [(3, 4, "!"), (0, 0, "x")]), (2, None, [(0, 5, "new text")]), (3, "same", None), (3, "same", None), (4, "a b " * 50_000, [(9, 1, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>")
    found = {r.doc_id: r.found for r in docs.select("doc_id", edited_token_counts(F.col("text"), F.col("edits"), RANK_FILE).alias("found")).collect()}
    assert (found[1].n_tokens, found[1].after_edits) == (3, [count("one! three"), count("xone! three")])
    assert (found[2].n_tokens, found[2].after_edits) == (0, [count("new text")]) and found[3].after_edits == []
    assert found[4].encoded_chars < 3000
    assert docs.limit(0).select(edited_token_counts(F.col("text"), F.col("edits"), RANK_FILE)).count() == 0
