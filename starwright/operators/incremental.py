"""Picking the source rows that an incremental load has to look at."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import trimmed
from starwright.session import timestamp_literal
from starwright.store import START_WATERMARK


def watermark_slice(rows: DataFrame, watermark: _dt.datetime, col: str = "SrcModifiedAt",
                    look_back: _dt.timedelta = _dt.timedelta(0)) -> DataFrame:
    """Rows strictly after the watermark (minus an optional look-back)."""
    return rows.where(F.col(col) > timestamp_literal(watermark - look_back))


def changed_rows(rows: DataFrame, key: str, mark: _dt.datetime) -> DataFrame:
    """The rows updated after ``mark``, and the earlier rows of their business keys with just key, ``row_id`` and ``updated_at``.

    That is enough to tell which row of a key comes first and whether it has several; an earlier row that comes
    first is no change, and :func:`watermark_slice` drops it. Every keyed row where nothing was loaded yet.
    """
    if mark <= START_WATERMARK:
        return rows.where(trimmed(key).isNotNull())
    after = F.coalesce(F.col("updated_at") > timestamp_literal(mark), F.lit(False))
    changes = rows.where(after & trimmed(key).isNotNull())
    keys = changes.select(trimmed(key).alias("__key")).distinct()
    earlier = rows.where(~after).select("row_id", key, "updated_at").join(keys, trimmed(key) == F.col("__key"), "left_semi")
    return changes.unionByName(earlier, allowMissingColumns=True)


def rows_of_changed_keys(rows: DataFrame, key: str, mark: _dt.datetime) -> DataFrame:
    """All rows of the business keys that have a row updated after ``mark``; every keyed row where nothing was loaded yet."""
    if mark <= START_WATERMARK:
        return rows.where(trimmed(key).isNotNull())
    changed = rows.where(F.col("updated_at") > timestamp_literal(mark)).select(trimmed(key).alias("__key")).distinct()
    return rows.join(changed, trimmed(key) == F.col("__key"), "left_semi")
