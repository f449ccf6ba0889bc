"""Drill-across: align several facts on one grain without joining them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drill_across(frames: Sequence[tuple[DataFrame, Mapping[str, str]]], grain: Sequence[str]) -> DataFrame:
    """One row per grain key occurring in any frame, each measure summed, missing measures 0.

    ``frames`` pairs each input with ``{output measure: input column}``. Every
    input is first reduced to the grain (partial aggregation), then the reduced
    frames are stacked with ``unionByName`` and summed once more: a single
    shuffle on the grain, no join, and NULL keys match NULL keys because grouping
    treats them as equal.
    """
    measures: list[str] = []
    parts = []
    for df, cols in frames:
        measures.extend(m for m in cols if m not in measures)
        parts.append(df.groupBy(*grain).agg(*[F.sum(src).alias(out) for out, src in cols.items()]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy(*grain).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
