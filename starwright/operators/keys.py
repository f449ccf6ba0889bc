"""Durable keys, row keys and key lookups.

Durable keys are dense integers handed out in ascending order of the natural
key. The ids are dealt into ordered ranges and stored, numbered within each
range and shifted by the sizes of the ranges before it, so no task sees them all
and a recomputed task finds the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import stored


def allocate_keys(ids: DataFrame, id_col: str, key_col: str, start: int = 0) -> DataFrame:
    """Number distinct ids ``start + 1 .. start + n`` in ascending binary order of ``id_col``.

    ``ids`` must hold each id once; its other columns are kept. ``start`` is usually the largest key
    issued so far (0 for an empty table).
    """
    ranges = stored(ids.select(id_col).repartitionByRange(id_col).withColumn("__range", F.spark_partition_id()), "ids")
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so neither the ordered window nor the broadcast grows with the ids.
    sizes = ranges.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    rank = F.row_number().over(Window.partitionBy("__range").orderBy(id_col))
    keys = ranges.withColumn("__rank", rank).join(F.broadcast(sizes), "__range").select(
        id_col, (F.lit(start) + F.col("__before") + F.col("__rank")).cast("long").alias(key_col)
    )
    return ids.join(keys, id_col).select(*ids.columns, key_col)


def row_key(*cols: str | Column) -> Column:
    """Deterministic 64-bit id of a row version, so retried writes produce the same ids."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def resolve_key(
    df: DataFrame,
    lookup: DataFrame,
    on: Column | str,
    lookup_id: str,
    lookup_key: str,
    out: str,
) -> DataFrame:
    """Attach ``lookup_key`` of the lookup row whose ``lookup_id`` equals ``on``; -1 when absent.

    A left join on a unique lookup id: never drops or multiplies rows. NULL or
    blank codes and orphans resolve to -1. The lookup must hold each id once
    (current rows of a dimension or map).
    """
    code = F.col(on) if isinstance(on, str) else on
    right = lookup.select(F.col(lookup_id).alias(f"__id_{out}"), F.col(lookup_key).alias(f"__k_{out}"))
    joined = df.join(right, code == right[f"__id_{out}"], "left")
    keep = [F.col(c) for c in df.columns if c != out]
    return joined.select(*keep, F.coalesce(F.col(f"__k_{out}"), F.lit(-1)).cast("long").alias(out))


def attach_source_system(df: DataFrame, source_systems: DataFrame, system_id: str = "1",
                         out: str = "SrcSystemKey") -> DataFrame:
    """Add the source-system key (-1 when the system row is missing) without emptying ``df``.

    The system table is a fixed dimension of a handful of rows, so the lookup is a
    left join to its broadcast one-row aggregate: a missing system row gives -1
    instead of an empty result.
    """
    one = (
        source_systems.where(F.col("Id") == F.lit(system_id))
        .agg(F.max("Key").alias("__ss"))
        .withColumn("__one", F.lit(1))
    )
    return (
        df.withColumn("__one", F.lit(1))
        .join(F.broadcast(one), "__one", "left")
        .withColumn(out, F.coalesce(F.col("__ss"), F.lit(-1)).cast("long"))
        .drop("__ss", "__one")
    )
