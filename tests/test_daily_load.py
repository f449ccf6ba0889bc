"""Daily loads end where a full load ends, whatever the source codes and the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.operators.lineage import downstream_closure
from starwright.plans.loads import batch_before, silver_load
from starwright.plans.silver import DEFAULT_LOAD_TS, Silver
from starwright.session import scratch_path
from starwright.sources.erp import ERP_TABLES, SourceTables
from starwright.store import WarehouseStore


def test_cases_keep_one_latest_version_and_forced_facts_equal_a_first_load(spark, sf001):
    src = SourceTables(spark, sf001)
    store = WarehouseStore(spark, scratch_path(spark, "daily"))
    silver_load(batch_before(src, dt.datetime(2025, 1, 1), ERP_TABLES), store, "first", dt.datetime(2025, 1, 1))
    silver_load(src, store, "daily", DEFAULT_LOAD_TS, incremental=True)
    cases = store.read("silver", "fct_adverse_event")
    latest = cases.groupBy("DocumentNumber").agg(F.count_if("IsLatestVersion").alias("n")).where("n > 1")
    assert latest.count() == 0 and cases.count() == Silver(src, DEFAULT_LOAD_TS).table("fct_adverse_event").count()


def test_forced_reload_leaves_no_avoidable_unknown_keys(spark, sf0001):
    rows = jobs.silver_forced_reload(spark, sf0001).collect()
    fresh = jobs.fct_sales(spark, sf0001)
    sales = {r.KeyColumn: r for r in rows if r.FactName == "FctSales"}
    assert all(r.UnknownAfter <= r.UnknownBefore for r in rows)
    for column, row in sales.items():
        assert (row.RowCnt, row.UnknownAfter) == (fresh.count(), fresh.where(F.col(column) == -1).count())


def test_source_codes_equal_to_the_unknown_id_multiply_nothing(spark, sf0001):
    src = SourceTables(spark, sf0001)
    events = src["adverse_events"].withColumn("region", F.lit("N/A"))
    made = Silver(src.replace(adverse_events=events), DEFAULT_LOAD_TS).table("fct_adverse_event")
    assert made.count() == Silver(src, DEFAULT_LOAD_TS).table("fct_adverse_event").count()
    assert made.count() == made.select("ItemId").distinct().count()


@pytest.mark.parametrize("zone", ["Europe/Kyiv", "America/New_York"])
def test_watermarks_do_not_shift_with_the_time_zone(spark, zone):
    before, at = spark.conf.get("spark.sql.session.timeZone"), dt.datetime(2025, 3, 30, 3, 30)
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        load = WarehouseStore(spark, scratch_path(spark, "marks")).begin("load")
        load.write("silver", "fct_sales", spark.range(1))
        load.set_watermark("silver", "fct_sales", at)
        load.commit()
        assert WarehouseStore(spark, load.store.root).begin("next").watermark("silver", "fct_sales") == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_chains_close_fully(spark):
    edges = spark.createDataFrame([(f"t{i}", f"t{i + 1}") for i in range(60)], "Source string, Target string")
    assert downstream_closure(edges).count() == 60 * 61 // 2
