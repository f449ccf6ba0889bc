"""Data audits over arbitrary tables: referential integrity, duplicates, row counts, totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_integrity(
    tables: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Per foreign key (child, column, parent, parent column): rows, NULL keys, orphans and orphan %.

    Each table is read once. A row gives one entry for each key that it holds, as a child or as a parent, and
    both meet in one aggregation by parent and key. Entries are counted before the shuffle, so a hot key costs
    one row per task. Keys are compared as text.
    """
    parents = sorted({(parent, column) for _, _, parent, column in relationships})

    def entry(parent: tuple[str, str], column: str, relation: int) -> Column:
        return F.struct(F.lit(parents.index(parent)).alias("parent"), F.col(column).cast("string").alias("key"),
                        F.lit(relation).alias("relation"))

    stacked = []
    for name, df in tables.items():
        held = [entry((parent, pcol), col, i) for i, (child, col, parent, pcol) in enumerate(relationships) if child == name]
        held += [entry(p, p[1], -1) for p in parents if p[0] == name]
        if held:
            stacked.append(df.select(F.inline(F.array(*held))))
    each = range(len(relationships))
    keys = _union(stacked).groupBy("parent", "key").agg(
        *[F.count_if(F.col("relation") == i).alias(f"n{i}") for i in each], F.max(F.col("relation") == -1).alias("known"))
    no_key = F.col("key").isNull()

    def total(i: int, where: Column | None = None) -> Column:
        rows = F.col(f"n{i}") if where is None else F.when(where, F.col(f"n{i}"))
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    out = keys.agg(F.array(*[
        F.struct(F.lit(f"{child}.{col} -> {parent}").alias("Relationship"), total(i).alias("TotalRows"),
                 total(i, no_key).alias("NullKeys"), total(i, ~no_key & ~F.col("known")).alias("OrphanRows"))
        for i, (child, col, parent, _) in enumerate(relationships)
    ]).alias("found")).select(F.inline("found"))
    pct = F.when(F.col("TotalRows") > 0, F.round(F.col("OrphanRows").cast("decimal(20,0)") * 100
                                                 / F.col("TotalRows").cast("decimal(20,0)"), 2))
    return out.withColumn("OrphanPct", pct.cast("decimal(5,2)"))


def repeated_keys(df: DataFrame, key: Sequence[str | Column], distinct_of: str | None = None) -> DataFrame:
    """Keys with more than one row (or more than one distinct ``distinct_of`` value), with that count."""
    keys = [F.col(k) if isinstance(k, str) else k for k in key]
    cnt = F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))
    return df.groupBy(*keys).agg(cnt.alias("__cnt")).where(F.col("__cnt") > 1)


def duplicate_summary(name: str, repeated: DataFrame) -> DataFrame:
    """KeysAffected and RowsAffected (NULL when none) of one duplicate check."""
    return repeated.agg(
        F.count(F.lit(1)).cast("long").alias("KeysAffected"), F.sum("__cnt").cast("long").alias("RowsAffected")
    ).select(F.lit(name).alias("CheckName"), "KeysAffected", "RowsAffected")


def row_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, str], since_row_id: int | None = None) -> DataFrame:
    """Rows per table, rows past ``since_row_id`` and distinct business keys."""
    parts = []
    for name, df in tables.items():
        new = F.count_if(F.col("row_id") > F.lit(since_row_id)) if since_row_id is not None else F.lit(None)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("RowCnt"), new.cast("long").alias("NewRows"),
            F.count_distinct(keys[name]).alias("KeyCnt"),
        ).select(F.lit(name).alias("TableName"), "RowCnt", "NewRows", "KeyCnt"))
    return _union(parts)


def reconcile_totals(fact: DataFrame, aggregate: DataFrame, measures: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Per measure: fact total, aggregate total, their difference and whether it is zero.

    Both sides are single-row aggregates; the result is one row per measure.
    """
    money = "decimal(38,4)"
    f = fact.agg(*[e.cast(money).alias(f"f_{m}") for m, (e, _) in measures.items()]).withColumn("__one", F.lit(1))
    a = aggregate.agg(*[e.cast(money).alias(f"a_{m}") for m, (_, e) in measures.items()]).withColumn("__one", F.lit(1))
    j = f.join(a, "__one")
    rows = F.array(*[F.struct(F.lit(m).alias("Measure"), F.col(f"f_{m}").alias("FactTotal"),
                              F.col(f"a_{m}").alias("AggTotal")) for m in measures])
    out = j.select(F.explode(rows).alias("r")).select("r.*")
    diff = (F.col("AggTotal") - F.col("FactTotal")).cast(money)
    return out.withColumn("Difference", diff).withColumn(
        "IsBalanced", F.coalesce(F.col("Difference") == 0, F.col("FactTotal").isNull() & F.col("AggTotal").isNull()))
