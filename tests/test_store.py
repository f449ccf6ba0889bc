"""The versioned store: commits show a load whole or not at all, and write only what changed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.session import scratch_path
from starwright.store import MONTH, ConcurrentLoad, WarehouseStore, month_partition

FACT = ("silver", "fact")


def fact(spark, rows):
    df = spark.createDataFrame(rows, "Id string, Period date, Amount int")
    return df.withColumn(MONTH, month_partition("Period"))


@pytest.fixture
def store(spark):
    store = WarehouseStore(spark, scratch_path(spark, "store"))
    load = store.begin("first")
    load.write(*FACT, fact(spark, [("a", dt.date(2025, 1, 5), 1), ("b", dt.date(2025, 2, 5), 2), ("c", None, 3), ("d", dt.date(2025, 3, 1), 4)]), by_month=True)
    load.set_watermark(*FACT, dt.datetime(2025, 3, 1))
    assert store.tables() == {}
    load.commit()
    return store


def rows(df):
    return {(r.Id, r.Amount) for r in df.collect()}


def test_an_upsert_writes_the_old_and_the_new_month_only(spark, store):
    before = dict(store.tables()[FACT].folders)
    load = store.begin("second")
    changed = load.upsert(*FACT, fact(spark, [("b", dt.date(2025, 1, 9), 20), ("e", None, 5)]), "Id")
    assert changed == {202501, 202502, -1} == load.written[FACT]
    assert rows(store.read(*FACT)) == {("a", 1), ("b", 2), ("c", 3), ("d", 4)}
    load.commit()
    assert rows(store.read(*FACT)) == {("a", 1), ("b", 20), ("c", 3), ("d", 4), ("e", 5)}
    after = store.tables()[FACT]
    assert after.rows == 5 and 202502 not in after.folders and after.folders[202503] == before[202503]
    assert after.watermark == dt.datetime(2025, 3, 1)
    assert rows(store.read(*FACT, months=[202501, 190001])) == {("a", 1), ("b", 20)}


def test_an_upsert_does_not_shuffle_the_rows_it_keeps(spark, store, monkeypatch):
    from starwright import store as module

    written, write = [], module.write_observed

    def noted(df, path, partition_by=None, kept=None):
        written.append(kept._jdf.queryExecution().executedPlan().toString())
        return write(df, path, partition_by, kept)

    monkeypatch.setattr(module, "write_observed", noted)
    store.begin("second").upsert(*FACT, fact(spark, [("b", dt.date(2025, 1, 9), 20)]), "Id")
    assert len(written) == 1 and "hashpartitioning" not in written[0]


def test_months_new_to_a_table_take_over_the_folders_of_staged_changes(spark, store):
    load = store.begin("second")
    changes = load.stage(*FACT, fact(spark, [("b", dt.date(2025, 4, 9), 20), ("e", dt.date(2025, 1, 2), 5), ("f", dt.date(2025, 5, 1), 6)]))
    assert rows(load.read(*FACT)) == {("a", 1), ("b", 2), ("c", 3), ("d", 4)}
    assert load.upsert(*FACT, changes, "Id") == {202501, 202502, 202504, 202505} == load.written[FACT]
    load.commit()
    after = store.tables()[FACT]
    assert rows(store.read(*FACT)) == {("a", 1), ("b", 20), ("c", 3), ("d", 4), ("e", 5), ("f", 6)} and after.rows == 6
    assert {m for m, f in changes.folders.items() if after.folders[m] == f} == {202504, 202505} and 202502 not in after.folders


def test_a_stopped_load_or_commit_changes_nothing(spark, store):
    load = store.begin("stopped")
    load.upsert(*FACT, fact(spark, [("a", dt.date(2025, 1, 5), 100)]), "Id")
    # A commit that stopped before its file was in place leaves an empty folder.
    spark.createDataFrame([], "a int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{store.root}/_manifest/v2/_temporary")
    fresh = WarehouseStore(spark, store.root)
    assert fresh.version() == 1 and ("a", 1) in rows(fresh.read(*FACT))
    again = fresh.begin("again")
    again.upsert(*FACT, fact(spark, [("a", dt.date(2025, 1, 5), 7)]), "Id")
    again.commit()
    assert fresh.version() == 3 and ("a", 7) in rows(fresh.read(*FACT))
    with pytest.raises(ConcurrentLoad):
        load.commit()


def test_added_columns_write_no_files(spark, store):
    load = store.begin("wider")
    load.add_columns(*FACT, [T.StructField("Note", T.StringType()), T.StructField("amount", T.LongType())])
    assert load.tables[FACT].folders == store.tables()[FACT].folders
    load.commit()
    assert store.read(*FACT).columns == ["Id", "Period", "Amount", "Note"] and store.read(*FACT).where("Note is not null").count() == 0
    load = store.begin("next")
    load.upsert(*FACT, fact(spark, [("a", dt.date(2025, 1, 5), 9)]).withColumn("Note", F.lit("new")), "Id")
    load.commit()
    assert {r.Id: r.Note for r in store.read(*FACT).collect()} == {"a": "new", "b": None, "c": None, "d": None}


def test_a_table_without_rows_keeps_its_columns(spark):
    store = WarehouseStore(spark, scratch_path(spark, "empty"))
    load = store.begin("first")
    load.write(*FACT, fact(spark, []), by_month=True)
    load.commit()
    assert store.read(*FACT).columns == ["Id", "Period", "Amount"] and store.read(*FACT).count() == 0
