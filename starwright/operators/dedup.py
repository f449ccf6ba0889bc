"""Row selection per business key: latest version, first arrival, golden records.

A row is picked by its rank within its key, so the scan reads only the columns
that are used later. Spark limits the ranks within each task before the shuffle,
so a business key with a large share of all rows arrives as a row or two per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def pick_row(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    highest: bool,
) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is highest (or lowest).

    ``order`` must break every tie (end it with a unique column such as
    ``row_id``). Key columns must already hold the values to group by.
    """
    keys = _cols(key)
    by_order = [F.col(o) if isinstance(o, str) else o for o in order]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*[o.desc() if highest else o.asc() for o in by_order]))
    payload = [c for c in df.columns if c not in keys]
    return df.withColumn(_RANK, first).where(F.col(_RANK) == 1).select(*keys, *payload)


def latest_version(
    df: DataFrame, key: str | Sequence[str], updated: str = "updated_at", tie: str = "row_id"
) -> DataFrame:
    """Newest row per key by ``updated DESC, tie DESC``."""
    return pick_row(df, key, [updated, tie], highest=True)


def dedup_first(
    df: DataFrame, key: str | Sequence[str], order: str = "row_id", flag: str = "IsSrcDuplicate"
) -> DataFrame:
    """The row with the lowest ``order`` per key; ``flag`` tells whether the key had several rows.

    Two rows per key are enough to tell, so no more than two leave each task.
    """
    keys = _cols(key)
    by_order = Window.partitionBy(*keys).orderBy(order)
    two = df.withColumn(_RANK, F.row_number().over(by_order)).where(F.col(_RANK) <= 2)
    flagged = two.withColumn(flag, F.lead(_RANK).over(by_order).isNotNull()).where(F.col(_RANK) == 1)
    return flagged.select(*keys, *[c for c in df.columns if c not in keys], flag)


def flag_latest_version(
    df: DataFrame, key: str, version: str, tie: str = "row_id", flag: str = "IsLatestVersion"
) -> DataFrame:
    """One row per (key, version), the highest ``tie`` wins; ``flag`` marks the key's largest version.

    A NULL version forms its own pair and is never the latest.
    """
    one = pick_row(df.withColumn("__v", F.col(version)), [key, "__v"], [tie], highest=True).drop("__v")
    top = df.groupBy(key).agg(F.max(version).alias("__maxv"))
    return (
        one.join(top, key, "left")
        .withColumn(flag, F.coalesce(F.col(version) == F.col("__maxv"), F.lit(False)))
        .drop("__maxv")
    )


def golden_record(
    df: DataFrame,
    id_col: str,
    match_key: str | Column,
    golden_col: str = "GoldenId",
    count_col: str = "SrcDuplicateCnt",
    flag_col: str = "IsGoldenRecord",
) -> DataFrame:
    """Exact-match clustering: the smallest id of each match key is the cluster's golden id.

    Adds the golden id, the cluster size and whether the row is the golden one.
    Callers fall back to the row's own id for a blank match key, so blanks never
    form one giant cluster.
    """
    keyed = df.withColumn("__mk", match_key if isinstance(match_key, Column) else F.col(match_key))
    clusters = keyed.groupBy("__mk").agg(
        F.min(id_col).alias(golden_col), F.count(F.lit(1)).cast("int").alias(count_col)
    )
    return (
        keyed.join(clusters, "__mk", "inner")
        .withColumn(flag_col, F.col(id_col) == F.col(golden_col))
        .drop("__mk")
    )


def survivor(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Earliest row per key by ``order`` ascending."""
    return pick_row(df, key, order, highest=False)
