"""Runnable jobs over the corpus tables: each takes a Spark session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import (
    byte_bpe, exact_dedup, html_text, language, license_scan, near_dedup, packing, quality, stream_packing,
    url_templates,
)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
END_IN_STREAM = 2

#: Listed domains and paths; each also holds for subdomains, and the longest that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = table(spark, folder, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by the listed rules or else by its host's path templates."""
    return url_templates.judge(table(spark, folder, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the smallest id."""
    marked = exact_dedup.mark_copies(table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it again, and digest both."""
    found = byte_bpe.round_trip(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return table(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near-duplicates, named by the smallest id in it."""
    return near_dedup.near_groups(table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place and its similarity to the usual wording."""
    notices = F.inline(license_scan.licence_notices(F.col("text")))
    return table(spark, folder, "documents").select("doc_id", notices)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's tokens into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise ``docs`` and give every piece its place in a sequence of 4096 tokens."""
    tokens = packing.token_pieces(F.col("text"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    pieces = docs.select("doc_id", F.posexplode(tokens).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * SEQUENCE_TOKENS).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return packing.pack(pieces, SEQUENCE_TOKENS)


def packed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Join every document's tokens into one stream and cut it into sequences of 4096 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return stream_packing.pack_stream(docs, tokenizer_file("word_bpe_49k.json"), END_IN_STREAM, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs, held_out = table(spark, folder, "documents"), language.held_out(F.col("doc_id"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), language.fit_languages(docs, ~held_out)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of poor writing in every document, and whether it is kept."""
    judged = quality.judge(table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.lines.n_dup_lines", "m.repeats.n_repeat_words", "base_failed", "kept", "p_poor"
    )
