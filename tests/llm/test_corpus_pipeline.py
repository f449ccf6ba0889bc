"""The corpus pipeline as a chain: planted copies and texts without language go, clean texts are packed once."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_chain(spark, sf0001, tmp_path):
    plain = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).where("lang = 'en'")
    clean = plain.where((F.length("text") > 1500) & (F.length("text") < 9000)).orderBy("doc_id").limit(40).select("doc_id", "text", "lang")
    first = clean.orderBy("doc_id").first()
    # Rows made up for this test: an equal text, a nearly equal one, and texts without words.
    copies = [(900001, f" {first.text} ".replace(" ", "  "), "en"), (900002, first.text + " truly", None)]
    odd = [(900003, None, None), (900004, "", "en"), (900005, "12 34 ... $$", "de"), (None, None, None)]
    rows = clean.union(spark.createDataFrame(copies + odd, clean.schema))
    # Names that the stages use for columns of their own.
    clashing = {name: F.lit("x") for name in ("_found", "_kept_id", "_kept_digest", "measured", "sequence_id", "offset")}
    rows.withColumns(clashing).write.parquet(f"{tmp_path}/documents.parquet")

    docs = rows.withColumns(clashing)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert first.doc_id in kept and not kept & {900001, 900002, 900003, 900004, 900005, None}
    assert kept <= {r.doc_id for r in clean.collect()} and len(kept) > 20
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
