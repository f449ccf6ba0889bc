"""Language identification: held-out accuracy, spans of mixed text, odd rows, and Viterbi against all paths."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.language import SWITCH_PENALTY, LanguageModel, fit_languages, held_out, identify, keep_identified, words_of


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(docs):
    return fit_languages(docs, ~held_out(F.col("doc_id")))


def test_held_out_accuracy(docs, model):
    found = docs.where(held_out(F.col("doc_id"))).select("lang", identify(F.col("text"), model).alias("found")).collect()
    assert len(found) > 150
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.97


def test_mixed_text_and_odd_rows(spark, docs, model):
    texts = {r.lang: r.text for r in docs.where((F.length("text") > 600) & (F.length("text") < 3000)).orderBy("doc_id").collect()}
    rows = [(1, texts["de"] + " " + texts["en"]), (2, None), (3, ""), (4, "123 ... $$"), (5, "x" * 300_000), (5, "x" * 300_000), (None, "слово")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, lang string")
    found = {r.doc_id: r.found for r in table.select("doc_id", identify(F.col("text"), model).alias("found")).collect()}
    assert [s.lang for s in found[1].spans if s.words > 20][:2] == ["de", "en"]
    assert all((found[i].lang, found[i].score, found[i].spans) == ("und", 0.0, []) for i in (2, 3, 4))
    assert found[5].lang in model.languages and found[None].lang in model.languages
    assert table.limit(0).select(identify(F.col("text"), model)).count() == 0
    assert fit_languages(table.where("lang is null"), F.lit(True)).identify(["abc"])[0] == ["und"]


def test_kept_texts(spark, docs, model):
    texts = {r.lang: " ".join(r.text.split()[:40]) for r in docs.where((F.length("text") > 600) & (F.length("text") < 3000)).orderBy("doc_id").collect()}
    mixed = " ".join(texts[lang] for lang in sorted(texts)[:4])
    table = spark.createDataFrame([(1, mixed, None), (2, "123 ... $$", None), (3, None, None), (4, texts["en"], None)], "doc_id long, text string, lang string")
    assert table.where("doc_id = 1").select(identify(F.col("text"), model)["score"]).first()[0] < 0.5
    for fitted in (model, fit_languages(table, F.lit(True))):
        assert {r.doc_id for r in keep_identified(table, fitted).collect()} == {1, 4}


def test_copies_are_learnt_once(spark):
    # Texts made up for this test.
    texts = [("xx", "aba abab"), ("xx", "baba"), ("yy", "cdc dcdc")]
    once, copied = (spark.createDataFrame(texts + texts[:1] * n, "lang string, text string") for n in (0, 2000))
    assert np.array_equal(fit_languages(once, F.lit(True)).weights, fit_languages(copied, F.lit(True)).weights)


def test_decoding_equals_the_best_of_all_paths():
    # Words made up for this test.
    model = LanguageModel.fit(["aba abab baba", "cdc dcdc cdcd", "efe fefe efef"], ["x", "y", "z"])
    for text in ("aba cdcdcdcdcd dcd aba", "efe aba", "cdc efefefefefefef efefef", "ab cd ef ab cd"):
        words = words_of([text])
        scores = np.add.reduceat(model.weights[words.features], words.feature_starts, axis=0)

        def value(path):
            return sum(scores[i, s] for i, s in enumerate(path)) - SWITCH_PENALTY * sum(a != b for a, b in zip(path, path[1:]))

        best = max(map(value, product(range(3), repeat=len(scores))))
        assert np.isclose(value(model.label_words(words).tolist()), best, atol=1e-3)


def test_more_languages_than_a_byte_counts():
    # Languages made up for this test, each of one word of its own.
    words = ["".join(chr(97 + n // 26**i % 26) * 2 for i in range(3)) for n in range(300)]
    model = LanguageModel.fit(words, [f"l{n:03}" for n in range(300)])
    assert model.identify(words)[0] == [f"l{n:03}" for n in range(300)]
