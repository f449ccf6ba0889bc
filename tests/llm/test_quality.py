"""Quality measures against plain counting, and the combined verdict against labelled documents."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.llm.quality import judge, keep_sound


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def found(docs):
    m = "m.n_words", "m.word_chars", "m.n_symbols", "m.lines.n_dup_lines", "m.repeats.n_repeat_words"
    return judge(docs).select("doc_id", *m, "base_failed", "kept")


def test_measures_equal_plain_counting(spark):
    # Texts made up for this test.
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "x x x x x x x x", "l one\nl one\r\n\n \nl one\x0b", "é # $$ <b>\n é # $$ <b>",
             "\x1c \xa0 nbsp em 😀 😀", "a b c d e f " * 3000, " ".join(map(str, range(30_000))) + " 1 2 3 4 5 6"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "a", 1), (None, "a b c d e", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, m int")
    expected = sorted([(i, *counted(t)) for i, t, _ in rows], key=str)
    assert sorted([tuple(r)[:-1] for r in found(docs).collect()], key=str) == expected
    assert judge(docs.limit(0)).count() == 0
    assert keep_sound(docs).columns == docs.columns


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels")]


def test_verdict_agrees_with_labels(labelled):
    docs, labels = labelled
    judged = found(docs).where(~F.col("base_failed")).join(labels, "doc_id")
    right = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert right[1] > 0.98 and right[0] < 0.2
    assert keep_sound(docs).count() == found(docs).where("kept").count()
