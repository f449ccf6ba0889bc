"""From raw documents to packed training sequences: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame; what it returns is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import exact_dedup, language, near_dedup, quality
from starwright.llm.queries import pack_documents, table
from starwright.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are written in some language, or in several."""
    return language.keep_identified(docs, language.fit_languages(docs, F.lit(True)))


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality rules together find sound."""
    return quality.keep_sound(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of equal documents."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
