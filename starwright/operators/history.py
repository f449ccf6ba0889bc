"""Historised tables: type 2 and type 1 merges of full snapshots, and history utilities.

A historised table has this layout::

    RowKey, <Key>, StartDate, EndDate, IsDeleted, CreatedBy, ModifiedBy,
    CreatedAt, ModifiedAt, Id, <attributes...>

``RowKey`` identifies a row version, ``<Key>`` is the durable key that all
versions of one natural key ``Id`` share, and current rows have a NULL
``EndDate``. Row -1 is the unknown member and is never touched by a merge.
Every merge is a pure function (old table, snapshot) -> new table with one
load time for the whole merge; feed it full snapshots only, never a slice,
or every member missing from the slice would be marked deleted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.session import timestamp_literal

from starwright.operators.keys import allocate_keys, row_key

SYSTEM_COLUMNS = ("StartDate", "EndDate", "IsDeleted", "CreatedBy", "ModifiedBy", "CreatedAt", "ModifiedAt")
UNKNOWN_START = _dt.datetime(2000, 1, 1)
UNKNOWN_ACTOR = "init_insert"


class SchemaMismatch(ValueError):
    """A snapshot's columns do not match its target table."""


def attribute_columns(snapshot: DataFrame, nk: str = "Id") -> list[str]:
    return [c for c in snapshot.columns if c != nk]


def tracked_columns(attrs: Sequence[str]) -> list[str]:
    """Attributes whose change opens a new version: every attribute, foreign keys included.

    The table's own keys, the natural key and the system columns are not
    attributes, so they are never compared.
    """
    return list(attrs)


def _unknown_value(field: T.StructField):
    t = field.dataType
    if isinstance(t, T.StringType):
        return "N/A"
    if isinstance(t, T.BooleanType):
        return False
    if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return -1 if field.name.endswith("Key") else 0
    return None


def unknown_member(
    snapshot: DataFrame, key_col: str, overrides: Mapping[str, object] | None = None, nk: str = "Id"
) -> DataFrame:
    """Row -1 of a table with the snapshot's columns: text 'N/A', flags false, keys -1, counts 0."""
    overrides = dict(overrides or {})
    cols = [
        F.lit(-1).cast("long").alias("RowKey"),
        F.lit(-1).cast("long").alias(key_col),
        timestamp_literal(UNKNOWN_START).alias("StartDate"),
        F.lit(None).cast("timestamp_ntz").alias("EndDate"),
        F.lit(False).alias("IsDeleted"),
        F.lit(UNKNOWN_ACTOR).alias("CreatedBy"),
        F.lit(None).cast("string").alias("ModifiedBy"),
        timestamp_literal(UNKNOWN_START).alias("CreatedAt"),
        F.lit(None).cast("timestamp_ntz").alias("ModifiedAt"),
    ]
    for f in snapshot.schema.fields:
        value = overrides.get(f.name, "N/A" if f.name == nk else _unknown_value(f))
        cols.append(F.lit(value).cast(f.dataType).alias(f.name))
    return snapshot.sparkSession.range(1).select(*cols)


def empty_target(snapshot: DataFrame, key_col: str, overrides: Mapping[str, object] | None = None) -> DataFrame:
    """First-load bootstrap: the table layout holding only the unknown member."""
    return unknown_member(snapshot, key_col, overrides)


def schema_check(target_columns: Sequence[str], snapshot_columns: Sequence[str],
                 exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Missing and extra column names, compared without case; system columns ignored.

    Returns (missing, extra), each sorted by lower-cased name.
    """
    skip = {c.lower() for c in (*exclude, *SYSTEM_COLUMNS, "RowKey")}
    want = {c.lower(): c for c in target_columns if c.lower() not in skip}
    have = {c.lower(): c for c in snapshot_columns if c.lower() not in skip}
    missing = sorted((want[k] for k in want.keys() - have.keys()), key=str.lower)
    extra = sorted((have[k] for k in have.keys() - want.keys()), key=str.lower)
    return missing, extra


def require_same_columns(target: DataFrame, snapshot: DataFrame, key_col: str, table: str = "") -> None:
    """Stop a merge whose snapshot does not fit its target, naming the columns."""
    missing, extra = schema_check(target.columns, snapshot.columns, exclude=(key_col,))
    if missing or extra:
        raise SchemaMismatch(
            f"snapshot of {table or 'table'} does not match: missing [{','.join(missing)}], extra [{','.join(extra)}]"
        )


def detect_changes(old: Sequence[Column], new: Sequence[Column], null_sentinels: bool = False,
                   types: Sequence[T.DataType] | None = None) -> Column:
    """True when any tracked pair differs; NULL-safe unless ``null_sentinels`` asks for sentinel compares."""
    if not old:
        return F.lit(False)
    diffs = []
    for i, (o, n) in enumerate(zip(old, new)):
        if null_sentinels and types is not None:
            s = _sentinel(types[i])
            diffs.append(F.coalesce(o, s) != F.coalesce(n, s))
        else:
            diffs.append(~o.eqNullSafe(n))
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def _sentinel(t: T.DataType) -> Column:
    if isinstance(t, T.StringType):
        return F.lit("N/A")
    if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(_dt.date(1900, 1, 1)).cast(t)
    return F.lit(-1).cast(t)


def _system(ts, actor: str, **overrides) -> dict[str, Column]:
    base = {
        "StartDate": timestamp_literal(ts),
        "EndDate": F.lit(None).cast("timestamp_ntz"),
        "IsDeleted": F.lit(False),
        "CreatedBy": F.lit(actor),
        "ModifiedBy": F.lit(None).cast("string"),
        "CreatedAt": timestamp_literal(ts),
        "ModifiedAt": F.lit(None).cast("timestamp_ntz"),
    }
    base.update(overrides)
    return base


def first_load(
    snapshot: DataFrame,
    key_col: str,
    ts: _dt.datetime,
    actor: str,
    table: str,
    unknown: Mapping[str, object] | None = None,
    nk: str = "Id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Load a snapshot into an empty table: keys 1..n by ascending Id, plus the unknown member.

    No join with an old table is needed, so none is planned. ``keys`` may carry
    keys planned beforehand by :func:`plan_keys`.
    """
    attrs = attribute_columns(snapshot, nk)
    if keys is None:
        keyed = allocate_keys(snapshot, nk, key_col, 0)
    else:
        keyed = snapshot.join(keys.select(nk, key_col), nk, "inner")
    sysc = _system(ts, actor)
    rows = keyed.select(
        row_key(F.lit(table), F.col(nk), timestamp_literal(ts)).alias("RowKey"),
        F.col(key_col),
        *[v.alias(k) for k, v in sysc.items()],
        F.col(nk),
        *[F.col(a) for a in attrs],
    )
    return unknown_member(snapshot, key_col, unknown, nk).unionByName(rows)


def last_issued_key(target: DataFrame, key_col: str) -> int:
    """The largest durable key of a table; 0 if it has none."""
    row = target.agg(F.max(F.when(F.col(key_col) > 0, F.col(key_col)))).first()
    return int(row[0] or 0)


def plan_keys(target: DataFrame | None, snapshot: DataFrame, key_col: str, nk: str = "Id",
              last_key: int | None = None) -> DataFrame:
    """Durable key of every Id: the old key if the Id was ever seen, else the next free one.

    New Ids are numbered after the largest key issued so far, in ascending Id order. Pass that key as
    ``last_key`` where ``target`` is only a part of its table.
    """
    ids = snapshot.select(nk)
    if target is None:
        return allocate_keys(ids, nk, key_col, 0)
    known = target.where(F.col(key_col) != -1).groupBy(nk).agg(F.max(key_col).alias(key_col))
    new_ids = ids.join(known.select(nk), nk, "left_anti")
    fresh = allocate_keys(new_ids, nk, key_col, last_issued_key(target, key_col) if last_key is None else last_key)
    return known.unionByName(fresh)


def scd2_merge(
    target: DataFrame | None,
    snapshot: DataFrame,
    key_col: str,
    ts: _dt.datetime,
    actor: str,
    table: str,
    tracked: Sequence[str] | None = None,
    unknown: Mapping[str, object] | None = None,
    null_sentinels: bool = False,
    nk: str = "Id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Type 2 merge of a full snapshot.

    new Id -> inserted with a new durable key; changed -> current row closed at
    ``ts`` and a new version with the same key opened; absent -> closed and marked
    deleted; deleted and back -> a new version under its old key; unchanged -> kept.
    """
    if target is None:
        return first_load(snapshot, key_col, ts, actor, table, unknown, nk, keys)
    require_same_columns(target, snapshot, key_col, table)
    attrs = attribute_columns(snapshot, nk)
    tracked = list(tracked if tracked is not None else tracked_columns(attrs))
    t_ts = timestamp_literal(ts)

    layout = target.columns
    unknown_rows = target.where(F.col(key_col) == -1)
    closed = target.where(F.col("EndDate").isNotNull() & (F.col(key_col) != -1))
    current = target.where(F.col("EndDate").isNull() & (F.col(key_col) != -1))
    cur = current.select(*[F.col(c).alias(f"t_{c}") for c in layout if c != nk], F.col(nk), F.lit(True).alias("__in_t"))
    snap = snapshot.select(F.col(nk), *[F.col(a).alias(f"s_{a}") for a in attrs], F.lit(True).alias("__in_s"))
    keys = (keys if keys is not None else plan_keys(target, snapshot, key_col, nk)).select(
        F.col(nk), F.col(key_col).alias("__key"))

    j = cur.join(snap, nk, "full_outer").join(keys, nk, "left")
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    types = [snapshot.schema[a].dataType for a in tracked]
    changed = in_t & in_s & detect_changes(
        [F.col(f"t_{a}") for a in tracked], [F.col(f"s_{a}") for a in tracked], null_sentinels, types
    )
    closing = changed | (in_t & ~in_s)
    old_row = F.struct(
        F.col("t_RowKey").alias("RowKey"),
        F.col(f"t_{key_col}").alias(key_col),
        F.col("t_StartDate").alias("StartDate"),
        F.when(closing, t_ts).otherwise(F.col("t_EndDate")).alias("EndDate"),
        F.when(in_t & ~in_s, F.lit(True)).otherwise(F.col("t_IsDeleted")).alias("IsDeleted"),
        F.col("t_CreatedBy").alias("CreatedBy"),
        F.when(closing, F.lit(actor)).otherwise(F.col("t_ModifiedBy")).alias("ModifiedBy"),
        F.col("t_CreatedAt").alias("CreatedAt"),
        F.when(closing, t_ts).otherwise(F.col("t_ModifiedAt")).alias("ModifiedAt"),
        F.col(nk),
        *[F.col(f"t_{a}").alias(a) for a in attrs],
    )
    sysc = _system(ts, actor)
    new_row = F.struct(
        row_key(F.lit(table), F.col(nk), t_ts).alias("RowKey"),
        F.col("__key").cast("long").alias(key_col),
        *[v.alias(k) for k, v in sysc.items()],
        F.col(nk),
        *[F.col(f"s_{a}").alias(a) for a in attrs],
    )
    rows = F.array_compact(F.array(F.when(in_t, old_row), F.when(in_s & (~in_t | changed), new_row)))
    merged = j.select(F.explode(rows).alias("r")).select("r.*")
    return unknown_rows.unionByName(closed.select(*merged.columns)).unionByName(merged).select(*layout)


def scd1_merge(
    target: DataFrame | None,
    snapshot: DataFrame,
    key_col: str,
    ts: _dt.datetime,
    actor: str,
    table: str,
    tracked: Sequence[str] | None = None,
    unknown: Mapping[str, object] | None = None,
    nk: str = "Id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Type 1 merge: overwrite in place, soft-delete once, restore on return; keys never change."""
    if target is None:
        return first_load(snapshot, key_col, ts, actor, table, unknown, nk, keys)
    require_same_columns(target, snapshot, key_col, table)
    attrs = attribute_columns(snapshot, nk)
    tracked = list(tracked if tracked is not None else tracked_columns(attrs))
    t_ts = timestamp_literal(ts)
    layout = target.columns
    unknown_rows = target.where(F.col(key_col) == -1)
    rows = target.where(F.col(key_col) != -1)
    cur = rows.select(*[F.col(c).alias(f"t_{c}") for c in layout if c != nk], F.col(nk), F.lit(True).alias("__in_t"))
    snap = snapshot.select(F.col(nk), *[F.col(a).alias(f"s_{a}") for a in attrs], F.lit(True).alias("__in_s"))
    keys = (keys if keys is not None else plan_keys(target, snapshot, key_col, nk)).select(
        F.col(nk), F.col(key_col).alias("__key"))
    j = cur.join(snap, nk, "full_outer").join(keys, nk, "left")
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    was_deleted = F.coalesce(F.col("t_IsDeleted"), F.lit(False))
    changed = detect_changes([F.col(f"t_{a}") for a in tracked], [F.col(f"s_{a}") for a in tracked])
    overwrite = in_t & in_s & (changed | was_deleted)
    delete = in_t & ~in_s & ~was_deleted
    touched = overwrite | delete
    out = j.select(
        F.when(in_t, F.col("t_RowKey")).otherwise(row_key(F.lit(table), F.col(nk), t_ts)).alias("RowKey"),
        F.when(in_t, F.col(f"t_{key_col}")).otherwise(F.col("__key")).cast("long").alias(key_col),
        F.when(in_t, F.col("t_StartDate")).otherwise(t_ts).alias("StartDate"),
        F.lit(None).cast("timestamp_ntz").alias("EndDate"),
        F.when(delete, F.lit(True)).when(overwrite, F.lit(False)).when(in_t, F.col("t_IsDeleted"))
        .otherwise(F.lit(False)).alias("IsDeleted"),
        F.when(in_t, F.col("t_CreatedBy")).otherwise(F.lit(actor)).alias("CreatedBy"),
        F.when(touched, F.lit(actor)).otherwise(F.col("t_ModifiedBy")).alias("ModifiedBy"),
        F.when(in_t, F.col("t_CreatedAt")).otherwise(t_ts).alias("CreatedAt"),
        F.when(touched, t_ts).otherwise(F.col("t_ModifiedAt")).alias("ModifiedAt"),
        F.col(nk),
        *[F.when(in_s & (overwrite | ~in_t), F.col(f"s_{a}")).otherwise(F.col(f"t_{a}")).alias(a) for a in attrs],
    )
    return unknown_rows.unionByName(out).select(*layout)


def current_rows(dim: DataFrame) -> DataFrame:
    """Rows valid now: NULL EndDate (keeps the unknown member and soft-deleted type 1 rows)."""
    return dim.where(F.col("EndDate").isNull())


def collapse_history(dim: DataFrame) -> DataFrame:
    """Type 2 -> type 1: drop every closed version."""
    return current_rows(dim)


def as_of_join(facts: DataFrame, versions: DataFrame, on: str | Sequence[str], at: str,
               start: str = "StartDate", end: str = "EndDate", how: str = "left") -> DataFrame:
    """Attach the version valid at ``at``: ``start <= at < end`` (open end = NULL).

    An equi-join on the key with a range residual; each fact meets only the
    versions of its own key, never all pairs of the table.
    """
    keys = [on] if isinstance(on, str) else list(on)
    cond = [facts[k] == versions[k] for k in keys]
    cond.append(versions[start] <= facts[at])
    cond.append(versions[end].isNull() | (facts[at] < versions[end]))
    joined = facts.join(versions, cond, how)
    for k in keys:
        joined = joined.drop(versions[k])
    return joined


def as_of_stream(facts: DataFrame, versions: DataFrame, on: str, at: str, start: str, values: Sequence[str]) -> DataFrame:
    """Attach to each fact the ``values`` of the last version that started at or before ``at``; null if none had.

    Facts and versions of a key and month pass by in order of time, so no fact meets more than one version,
    however many there are. A month starts with the version that the months before it ended with, and a key with
    many facts is split by month. A key's versions must start at different times; a null ``at`` finds none.
    """
    month, version = F.trunc("_time", "month").alias("_month"), F.struct(*values)
    starts = versions.select(on, F.col(start).cast("timestamp_ntz").alias("_time"), version.alias("_version")).select("*", month)
    rows = facts.select("*", F.col(at).cast("timestamp_ntz").alias("_time")).select("*", month)
    ends = starts.groupBy(on, "_month").agg(F.max_by("_version", "_time").alias("_version"))
    earlier = Window.partitionBy(on).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.select(on, "_month").distinct().join(ends, [on, "_month"], "full_outer")
    carried = months.select(on, "_month", F.last("_version", True).over(earlier).alias("_version")).where(F.col("_version").isNotNull())
    # At the same time what is carried over comes first, then the month's own version, then the facts.
    brought = carried.select(on, F.col("_month").cast("timestamp_ntz").alias("_time"), "_version", "_month", F.lit(0).alias("_order"))
    stream = rows.withColumn("_order", F.lit(2)).unionByName(starts.withColumn("_order", F.lit(1)).union(brought), allowMissingColumns=True)
    so_far = Window.partitionBy(on, "_month").orderBy("_time", "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = stream.withColumn("_found", F.last("_version", True).over(so_far)).where("_order = 2")
    return found.select(*facts.columns, *[F.when(F.col("_time").isNotNull(), F.col("_found")[v]).alias(v) for v in values])


def version_counts(dim: DataFrame, key_col: str, nk: str = "Id") -> DataFrame:
    """Versions per natural key, for keys with more than one (unknown member excluded)."""
    return (
        dim.where(F.col(key_col) != -1)
        .groupBy(nk)
        .agg(F.count(F.lit(1)).alias("VersionCnt"), F.count_if(F.col("EndDate").isNull()).alias("CurrentCnt"))
        .where(F.col("VersionCnt") > 1)
    )


def add_columns(table: DataFrame, fields: T.StructType | Sequence[T.StructField]) -> DataFrame:
    """Append nullable columns that a table lacks (idempotent); existing rows read NULL in them."""
    have = {c.lower() for c in table.columns}
    out = table
    for f in (fields.fields if isinstance(fields, T.StructType) else fields):
        if f.name.lower() not in have:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out
