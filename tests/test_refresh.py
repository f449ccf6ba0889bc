"""Refreshes after a later extract or batch end where a fresh build over the same tables ends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starwright import jobs, refresh
from starwright.operators.history import SchemaMismatch
from starwright.plans.loads import gold_rebuild, silver_load, stored_tables
from starwright.plans.silver import DEFAULT_LOAD_TS, Silver
from starwright.session import scratch_path, stored
from starwright.sources.erp import SourceTables
from starwright.store import WarehouseStore

from compare import diff


def test_daily_sales_by_changed_months_equal_a_full_aggregate(spark, sf0001):
    kept = stored(refresh.agg_sales_daily_incremental(spark, sf0001), "kept")
    full = jobs.agg_sales_daily(spark, sf0001)
    assert not diff(kept.drop("RefreshRun").collect(), full.collect())
    assert {r[0] for r in kept.select("RefreshRun").distinct().collect()} <= {1, 2, 3}


def test_merged_accounts_regroup_stored_sales(spark, sf0001):
    rows = refresh.customer_merge_regroup(spark, sf0001).collect()
    assert sum(r.LinesBefore for r in rows) == sum(r.LinesAfter for r in rows) == jobs.fct_sales(spark, sf0001).count()
    assert sum(r.NetBefore for r in rows) == sum(r.NetAfter for r in rows)
    assert any(r.LinesBefore != r.LinesAfter for r in rows)


def test_replayed_cities_keep_ids_and_take_the_next_keys(spark, sf0001):
    rows = refresh.dim_city_changes(spark, sf0001).collect()
    assert {(r.Id, r.Name) for r in rows} == {(r.Id, r.Name) for r in jobs.dim_city(spark, sf0001).collect()}
    members = sorted((r.FirstSnapshot, r.Id.encode(), r.CityKey) for r in rows if r.CityKey != -1)
    assert [key for _, _, key in members] == list(range(1, len(members) + 1))
    assert [(r.Id, r.FirstSnapshot) for r in rows if r.CityKey == -1] == [("N/A", 0)]


def test_a_changed_table_reloads_what_it_feeds(spark, sf0001):
    rows = {r.ObjectName: r for r in refresh.changed_table_reload(spark, sf0001).collect()}
    assert len(rows) == 16 and rows["DimCity"].LoadLevel == 2 and rows["FctSales"].LoadLevel == 7
    src = SourceTables(spark, sf0001)
    fresh = Silver(src.replace(customers=src["customers_next"]), DEFAULT_LOAD_TS)
    for shown, name in {"DimClientAccount": "dim_client_account", "RefClientAccount": "ref_client_account", "DimCity": "dim_city"}.items():
        assert rows[shown].CurrentRows == fresh.current(name).count()


def test_a_failed_gold_table_is_logged_and_stops_later_levels(spark, sf0001):
    src, store = SourceTables(spark, sf0001), WarehouseStore(spark, scratch_path(spark, "failing"))
    silver_load(src, store, "silver", DEFAULT_LOAD_TS)
    tables = stored_tables(store)
    assert sum(n.startswith("dim_") for n in tables) == 23
    with pytest.raises(Exception, match="SamplesQty"):
        gold_rebuild(Silver(src, built={**tables, "fct_visit": tables["fct_visit"].drop("SamplesQty")}), store, "gold", DEFAULT_LOAD_TS)
    log = store.flush_log().where("LoadId = 'gold'").collect()
    assert len(log) == 12 and [r.ObjectName for r in log if r.Status == "Failed"] == ["agg_visit_monthly"]
    assert store.current_paths("gold") == {}


def test_a_dropped_source_column_stops_the_load(spark, sf0001):
    folder = scratch_path(spark, "dropped")
    customers = spark.read.parquet(os.path.join(sf0001, "customers.parquet"))
    customers.drop("region").write.parquet(f"{folder}/customers.parquet")
    with pytest.raises(SchemaMismatch, match="region"):
        SourceTables(spark, folder)["customers"]
