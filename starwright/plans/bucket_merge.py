"""Merges into stored history tables that read and write only what a snapshot changes.

The table lies in buckets by a hash of its natural key. Content hashes tell which buckets hold a member that is
new, changed, gone or back; the rest are carried over by the commit as they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.history import (
    attribute_columns, last_issued_key, plan_keys, require_same_columns, scd1_merge, scd2_merge,
)
from starwright.plans.history_replay import CLINIC_REPLAY_TIMES, product_snapshot
from starwright.session import local_rows, scratch_path, stored
from starwright.sources.erp import SourceTables
from starwright.store import BUCKET, Load, WarehouseStore

#: Buckets of a history table. A stored table keeps the number that it was first written with.
BUCKETS = 64


def bucket(nk: str = "Id", buckets: int = BUCKETS) -> Column:
    """The bucket of a natural key."""
    return F.pmod(F.xxhash64(nk), F.lit(buckets)).cast("int")


def content_hash(columns: list[str]) -> Column:
    """A 64-bit hash of some columns that also tells which of them are null."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def changed_buckets(table: DataFrame, snapshot: DataFrame, key_col: str, nk: str = "Id", buckets: int = BUCKETS) -> set[int]:
    """Buckets whose present members differ from those of the snapshot; at most ``buckets`` numbers.

    Both sides shrink to one sum of hashes per bucket before they meet, so no row is shuffled.
    """
    content = content_hash([nk, *attribute_columns(snapshot, nk)]).cast("decimal(20,0)")
    present = table.where(F.col("EndDate").isNull() & ~F.col("IsDeleted") & (F.col(key_col) != -1))
    sums = [rows.groupBy(bucket(nk, buckets).alias(BUCKET)).agg(F.sum(content).alias("content")) for rows in (present, snapshot)]
    differing = sums[0].union(sums[1]).groupBy(BUCKET, "content").count().where("count = 1")
    return {r[BUCKET] for r in differing.collect()}


def merge_changed(load: Load, layer: str, name: str, snapshot: DataFrame, key_col: str, ts: _dt.datetime,
                  scd_type: int = 2, nk: str = "Id", buckets: int = BUCKETS) -> set[int]:
    """Merge a full snapshot into a stored history table; returns the buckets written.

    The table ends up as :func:`scd2_merge` (or :func:`scd1_merge`) over all of it would leave it. The snapshot
    holds each natural key once and is read twice, so pass a stored frame.
    """
    merge = scd2_merge if scd_type == 2 else scd1_merge
    in_bucket = bucket(nk, buckets)
    if (layer, name) not in load.tables:
        load.write_buckets(layer, name, merge(None, snapshot, key_col, ts, load.load_id, name, nk=nk).withColumn(BUCKET, in_bucket))
        return set(load.tables[layer, name].folders)
    table = load.read(layer, name)
    require_same_columns(table, snapshot, key_col, name)
    changed = changed_buckets(table, snapshot, key_col, nk, buckets)
    if changed:
        old, new = load.read(layer, name, changed), snapshot.where(in_bucket.isin(changed))
        keys = plan_keys(old, new, key_col, nk, last_issued_key(table, key_col))
        merged = merge(old, new, key_col, ts, load.load_id, name, nk=nk, keys=keys)
        load.write_buckets(layer, name, merged.withColumn(BUCKET, in_bucket), changed)
    return changed


def product_history_merges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep a product history up to date over half-yearly extracts, writing only the buckets that each one changes.

    Returns, for each extract, the buckets written and the versions that it opened and closed.
    """
    src, store = SourceTables(spark, source_dir), WarehouseStore(spark, scratch_path(spark, "product-history"))
    merges = []
    for at in CLINIC_REPLAY_TIMES:
        load = store.begin(f"products-{at:%Y%m%d}")
        written = merge_changed(load, "silver", "product_history", stored(product_snapshot(src, at), "products"), "ProductKey", at)
        load.commit()
        merges.append((at, len(written)))
    versions = store.read("silver", "product_history").where("ProductKey != -1")
    events = versions.select(F.posexplode(F.array("StartDate", "EndDate")).alias("end", "SnapshotAt")).groupBy("SnapshotAt").agg(
        F.count_if(F.col("end") == 0).alias("opened"), F.count_if(F.col("end") == 1).alias("closed"))
    return local_rows(spark, merges, "SnapshotAt timestamp_ntz, BucketsWritten int").join(events, "SnapshotAt", "left").select(
        "SnapshotAt", "BucketsWritten", F.coalesce("opened", F.lit(0)).alias("VersionsOpened"),
        F.coalesce("closed", F.lit(0)).alias("VersionsClosed"))
