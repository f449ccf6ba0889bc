"""Merges by bucket against merges of the whole table."""

from __future__ import annotations

import datetime as dt

import pytest

from starwright.plans.bucket_merge import bucket, merge_changed, product_history_merges
from starwright.plans.history_replay import CLINIC_REPLAY_TIMES, replay
from starwright.store import WarehouseStore

from compare import diff

FIRST = {f"p{i:02}": (f"name {i}", i if i % 3 else None) for i in range(60)}
# Each step changes a few members: a value, two swapped columns' nulls, one gone, one new, one back.
STEPS = [
    FIRST,
    FIRST,
    FIRST | {"p07": ("renamed", 7)},
    {k: v for k, v in FIRST.items() if k != "p11"} | {"a00": ("new", None), "p07": (None, 7)},
    FIRST | {"b00": (None, None)},
]


@pytest.mark.parametrize("scd_type", [1, 2])
def test_equals_a_full_merge(spark, tmp_path, scd_type):
    store, written, snapshots = WarehouseStore(spark, str(tmp_path)), [], []
    for at, members in zip(CLINIC_REPLAY_TIMES, STEPS):
        snapshot = spark.createDataFrame([(k, *v) for k, v in members.items()], "Id string, Name string, Size int")
        load = store.begin(f"load-{at:%Y%m}")
        written.append(merge_changed(load, "silver", "things", snapshot, "ThingKey", at, scd_type, buckets=16))
        load.commit()
        snapshots.append((at, snapshot))
    whole = replay(snapshots, "ThingKey", "things", scd_type)
    kept = [c for c in whole.columns if c not in ("CreatedBy", "ModifiedBy")]
    assert not diff(store.read("silver", "things").select(kept).collect(), whole.select(kept).collect())
    ids = spark.createDataFrame([(k,) for k in ("p07", "p11", "a00", "b00")], "Id string")
    at = {r.Id: r.at for r in ids.select("Id", bucket("Id", 16).alias("at")).collect()}
    assert written[1:] == [set(), {at["p07"]}, {at["p07"], at["p11"], at["a00"]}, set(at.values())]


def test_product_history(spark, sf0001):
    rows = {r.SnapshotAt: r for r in product_history_merges(spark, sf0001).collect()}
    assert sorted(rows) == list(CLINIC_REPLAY_TIMES)
    assert all((r.VersionsOpened + r.VersionsClosed > 0) == (r.BucketsWritten > 0) for at, r in rows.items() if at > dt.datetime(2023, 7, 1))
