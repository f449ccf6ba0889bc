"""Value domains harvested from source columns (regions, chains, specialties...)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import clean_text


def harvest_domain(sources: Sequence[tuple[DataFrame, str]], name: str = "Id") -> DataFrame:
    """Distinct trimmed, non-blank values of several (frame, column) pairs; exact comparison."""
    parts = [df.select(clean_text(col).alias(name)) for df, col in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(name).isNotNull()).distinct()


def fold_case_domain(df: DataFrame, col: str, attrs: Sequence[str] = ()) -> DataFrame:
    """Values grouped by their upper-cased trimmed form.

    Returns ``Id`` (the upper-cased form), ``Name`` (smallest trimmed spelling)
    and, for each attribute, the smallest trimmed non-blank value of the group,
    each chosen independently.
    """
    base = df.select(
        clean_text(col).alias("__v"), *[clean_text(a).alias(a) for a in attrs]
    ).where(F.col("__v").isNotNull())
    return base.groupBy(F.upper("__v").alias("Id")).agg(
        F.min("__v").alias("Name"), *[F.min(a).alias(a) for a in attrs]
    )
