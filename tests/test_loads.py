"""Loads: raw copy, incremental upserts, case-group reloads, the streaming upsert and lineage."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from starwright import jobs
from starwright.plans import lineage
from starwright.plans.silver import DEFAULT_LOAD_TS, Silver
from starwright.sources.bronze import LINEAGE_COLUMNS
from starwright.sources.erp import SourceTables

from compare import diff


def test_bronze_keeps_every_row_and_column(spark, sf0001):
    raw = jobs.bronze_ingest(spark, sf0001)
    assert raw.columns[:4] == list(LINEAGE_COLUMNS)
    src = spark.read.parquet(os.path.join(sf0001, "sales_orders.parquet"))
    assert raw.columns[4:] == src.columns
    assert not diff(raw.drop(*LINEAGE_COLUMNS).collect(), src.collect())
    stamp = raw.select(*LINEAGE_COLUMNS).distinct().collect()
    assert len(stamp) == 1
    # 06:00 UTC on 1 January is 08:00 in Kyiv (UTC+2 in winter).
    assert stamp[0].TechProcessingDateTime == dt.datetime(2026, 1, 1, 8, 0, 0)
    assert stamp[0].TechExecutorRunID == stamp[0].TechProcessorRunID == jobs.RUN_ID


def test_sales_batches_end_where_a_full_load_ends(spark, sf0001):
    upserted = jobs.sales_incremental_upsert(spark, sf0001)
    full = Silver(SourceTables(spark, sf0001), DEFAULT_LOAD_TS).table("fct_sales")
    cols = [c for c in full.columns if c != "IsSrcDuplicate"]
    assert upserted.count() == full.count()
    assert not diff(upserted.select(*cols).collect(), full.select(*cols).collect())


def test_case_group_reload_equals_full_load(spark, sf0001):
    reloaded = jobs.adverse_event_group_reload(spark, sf0001)
    full = Silver(SourceTables(spark, sf0001), DEFAULT_LOAD_TS).table("fct_adverse_event")
    assert not diff(reloaded.select(*full.columns).collect(), full.collect())
    latest = reloaded.where("IsLatestVersion").groupBy("DocumentNumber").count().where("count > 1")
    assert latest.count() == 0


def test_closure_sizes(spark):
    sizes = {r.Root: r.n for r in lineage.closure(spark).where("Root != Dependent")
             .join(lineage.table_registry(spark).where("Layer = 'silver'").selectExpr("Name AS Dependent"), "Dependent")
             .groupBy("Root").count().withColumnRenamed("count", "n").collect()}
    assert sizes["sales_orders"] == 1
    assert sizes["products"] == 8
    assert sizes["customers"] == 16
    assert sizes["adverse_events"] == 17


def test_impact_report_rejects_unknown_table(spark):
    import pytest

    with pytest.raises(ValueError):
        lineage.impact_report(spark, "no_such_table").collect()


def test_schema_check_is_valid_for_delivered_tables(spark, sf0001):
    rows = jobs.source_schema_check(spark, sf0001).collect()
    assert len(rows) == 10 and all(r.is_valid for r in rows)


def test_staged_ingest_and_csv_export(spark, sf0001):
    import csv
    import glob

    from starwright.sources.bronze import export_csv, staged_ingest

    src = SourceTables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="staged-")
    raw = staged_ingest(src["warehouses"], "ERP-Main", "erp", "warehouses", f"{root}/stage", f"{root}/raw",
                        "run-x", dt.datetime(2026, 7, 1, 12, 0, 0))
    assert os.path.isdir(f"{root}/raw/erp_main_erp/warehouses")
    # 12:00 UTC on 1 July is 15:00 in Kyiv (UTC+3 in summer).
    assert raw.select("TechProcessingDateTime").distinct().first()[0] == dt.datetime(2026, 7, 1, 15, 0, 0)
    assert raw.count() == src["warehouses"].count()
    export_csv(raw.drop(*LINEAGE_COLUMNS), f"{root}/csv")
    lines = []
    for f in glob.glob(f"{root}/csv/*.csv"):
        with open(f, encoding="utf-8") as fh:
            lines.extend(list(csv.reader(fh))[1:])
    assert len(lines) == src["warehouses"].count()


def test_add_columns_is_idempotent(spark):
    from pyspark.sql import types as T

    from starwright.operators.history import add_columns

    df = spark.createDataFrame([(1,)], "a int")
    wider = add_columns(df, [T.StructField("b", T.StringType()), T.StructField("A", T.IntegerType())])
    assert wider.columns == ["a", "b"] and wider.first().b is None
    assert add_columns(wider, [T.StructField("b", T.StringType())]).columns == ["a", "b"]


def test_subset_reload_touches_only_downstream_tables(spark, sf0001):
    log = jobs.silver_subset_reload(spark, sf0001).collect()
    assert {r.ObjectName for r in log} == {
        "dim_manufacturer", "dim_product", "ref_product", "fct_visit", "fct_prescription", "fct_adverse_event",
        "fct_sales", "fct_inventory_movement"}
    assert all(r.Status == "Success" for r in log)
    levels = [r.LoadLevel for r in sorted(log, key=lambda r: r.StartedAt)]
    assert levels == sorted(levels)


def test_changed_table_copy_then_reload(spark, sf0001):
    from starwright.plans.loads import ingest_and_reload, silver_load
    from starwright.sources.bronze import ingest_registered, raw_as_source
    from starwright.store import WarehouseStore

    root = tempfile.mkdtemp(prefix="copy-reload-")
    src = SourceTables(spark, sf0001)
    ingest_registered(src, f"{root}/raw", "run-1", dt.datetime(2026, 1, 1))
    store = WarehouseStore(spark, f"{root}/wh")
    silver_load(raw_as_source(spark, f"{root}/raw"), store, "load-1", DEFAULT_LOAD_TS)
    reloaded = ingest_and_reload(src, f"{root}/raw", store, "employees", "run-2", dt.datetime(2026, 1, 2),
                                 "load-2", DEFAULT_LOAD_TS + dt.timedelta(days=1))
    assert set(reloaded) == {"dim_territory", "dim_employee", "ref_employee", "fct_visit", "fct_prescription",
                             "fct_sales", "fct_inventory_movement"}
    current = store.current_paths("silver")
    assert all("/load-2/" in current[n][0] for n in ("dim_territory", "dim_employee", "ref_employee"))
    assert "/load-1/" in current["dim_product"][0]
