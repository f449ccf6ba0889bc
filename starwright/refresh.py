"""Runnable jobs that keep a stored warehouse current when its extracts change.

Each takes a Spark session and the folder of source extracts, loads the warehouse once, then refreshes
only what a later extract or batch touches.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import CALENDAR_END, CALENDAR_START, key_to_date
from starwright.operators.history import current_rows
from starwright.plans.gold import MONEY_SUM, Gold
from starwright.plans.lineage import dependency_level
from starwright.plans.loads import (
    display_name, ingest_and_reload, load_fact, load_report, refresh_warehouse, repair_unresolved, rows_to_load, silver_load,
    unstamp,
)
from starwright.plans.silver import DEFAULT_LOAD_TS, FACTS, Silver
from starwright.session import local_rows, scratch_path, stored, timestamp_literal
from starwright.sources.bronze import bronze_ingest, ingest_registered, raw_as_source
from starwright.sources.erp import SourceTables
from starwright.sources.staged import extract_changes, publish, stage
from starwright.store import MONTH, Load, WarehouseStore

NEXT_LOAD_TS = DEFAULT_LOAD_TS + _dt.timedelta(days=1)

#: What the client dimension and its key map are made of.
CLIENT_TABLES = ("dim_region", "dim_chain", "dim_legal_entity", "dim_city", "dim_client_account", "ref_client_account")


def stored_layers(store: WarehouseStore) -> DataFrame:
    """Every stored table of the three layers with its rows, as the last commit counted them."""
    shown = {"dim_source_system": "DimSrcSystem"}
    rows = [(layer, shown.get(name, name), table.rows) for (layer, name), table in store.tables().items() if layer in ("bronze", "silver", "gold")]
    tables = local_rows(store.spark, rows, "Layer string, ObjectName string, RowCnt long")
    as_named = (F.col("Layer") == "bronze") | F.col("ObjectName").isin(*shown.values())
    return tables.withColumn("ObjectName", F.when(as_named, F.col("ObjectName")).otherwise(display_name(F.col("ObjectName"))))


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse in one run: raw copies, silver and gold, all current at the same moment.

    Returns each stored table with its rows.
    """
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    refresh_warehouse(SourceTables(spark, source_dir), store, "full", DEFAULT_LOAD_TS)
    return stored_layers(store)


def late_customer_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines loaded before their customer get it once the next customer extract has it.

    Returns the repaired lines by month and customer code.
    """
    src, store = SourceTables(spark, source_dir), WarehouseStore(spark, scratch_path(spark, "warehouse"))
    silver_load(src, store, "first", DEFAULT_LOAD_TS, only=["dim_client_account", "ref_client_account", "fct_sales"])
    silver = silver_load(src.replace(customers=src["customers_next"]), store, "next", NEXT_LOAD_TS, only=CLIENT_TABLES)
    load = store.begin("repair")
    repaired = repair_unresolved(load, "fct_sales", silver, ["ClientMapKey"])
    load.commit()
    codes = silver.current("ref_client_account").select("MapKey", "ClientAccountKey")
    accounts = silver.current("dim_client_account").select("ClientAccountKey", F.col("Id").alias("AccountId"))
    month = F.trunc(key_to_date("OrderDateKey"), "month").alias("MonthStart")
    return repaired.join(codes, "MapKey").join(accounts, "ClientAccountKey").groupBy(month, F.col("Code").alias("CustomerId"), "AccountId").agg(
        F.count("*").alias("Lines"), F.coalesce(F.sum("NetAmount"), F.lit(0)).cast(MONEY_SUM).alias("NetAmount")
    )


#: What makes a customer differ from one extract to the next.
CUSTOMER_COLUMNS = ("edrpou", "tax_id", "name", "customer_type", "chain_name", "region", "city", "address", "is_active")


def staged_customer_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the next customer extract, compare it with the raw copy, and publish it; returns what changed."""
    src, store = SourceTables(spark, source_dir), WarehouseStore(spark, scratch_path(spark, "warehouse"))
    load = store.begin("run-1")
    old = load.write("bronze", "customers", bronze_ingest(src["customers"], "run-1", DEFAULT_LOAD_TS))
    load.commit()
    new = stage(store, "customers", src["customers_next"], "run-2", NEXT_LOAD_TS)
    changes = stored(extract_changes(old, new, "customer_id", CUSTOMER_COLUMNS), "customer-changes")
    publish(store, "customers")
    return changes.withColumnRenamed("Id", "CustomerId")


def changed_table_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the next customer extract over the raw customers, then reload the silver tables that it feeds.

    Returns each reloaded table with its current rows.
    """
    src, root = SourceTables(spark, source_dir), scratch_path(spark, "warehouse")
    store = WarehouseStore(spark, root)
    ingest_registered(src, f"{root}/raw", "run-1", DEFAULT_LOAD_TS)
    silver_load(raw_as_source(spark, f"{root}/raw"), store, "first", DEFAULT_LOAD_TS)
    changed = src.replace(customers=src["customers_next"])
    names = ingest_and_reload(changed, f"{root}/raw", store, "customers", "run-2", NEXT_LOAD_TS, "reload", NEXT_LOAD_TS)
    counts = []
    for name in names:
        rows = store.read("silver", name)
        if name not in FACTS:
            rows = current_rows(rows).where("not IsDeleted")
        level = F.lit(dependency_level(name)).alias("LoadLevel")
        counts.append(rows.agg(F.count("*").alias("CurrentRows")).select(F.lit(name).alias("ObjectName"), level, "CurrentRows"))
    log = load_report(store.flush_log(), "reload").select("ObjectName", "Status")
    shown = display_name(F.col("ObjectName"))
    return reduce(DataFrame.unionByName, counts).join(log, "ObjectName").select(
        "LoadLevel", shown.alias("ObjectName"), F.left(shown, F.lit(3)).alias("ObjectType"), "Status", "CurrentRows"
    )


def customer_merge_regroup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and net amount by client account, before and after the next customer extract.

    Accounts merged or split by that extract regroup through the key map; the stored sales stay as they are.
    """
    src, store = SourceTables(spark, source_dir), WarehouseStore(spark, scratch_path(spark, "warehouse"))

    def by_account(silver: Silver, when: str) -> DataFrame:
        sales = silver.table("fct_sales").groupBy("ClientMapKey").agg(F.count("*").alias("lines"), F.sum("NetAmount").alias("net"))
        codes = silver.current("ref_client_account").select(F.col("MapKey").alias("ClientMapKey"), "ClientAccountKey")
        accounts = silver.current("dim_client_account").select("ClientAccountKey", "Id")
        return (
            sales.join(codes, "ClientMapKey", "left").join(accounts, "ClientAccountKey", "left")
            .groupBy(F.coalesce("Id", F.lit("N/A")).alias("AccountId"))
            .agg(F.sum("lines").alias(f"Lines{when}"), F.sum("net").alias(f"Net{when}"))
        )

    first = silver_load(src, store, "first", DEFAULT_LOAD_TS, only=["dim_client_account", "fct_sales"])
    before = by_account(first, "Before")
    merged = silver_load(src.replace(customers=src["customers_next"]), store, "next", NEXT_LOAD_TS, only=CLIENT_TABLES)
    both = before.join(by_account(merged, "After"), "AccountId", "full_outer")
    return both.select(
        "AccountId",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("LinesBefore", "LinesAfter")],
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("NetBefore", "NetAfter")],
    )


#: The city dimension is replayed over what was known at these times, and at last over everything.
CITY_SNAPSHOTS = (_dt.datetime(2022, 7, 1), _dt.datetime(2022, 12, 1), _dt.datetime(2023, 7, 1), _dt.datetime(2024, 7, 1), None)


def dim_city_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city dimension after growing extracts: known pairs keep their key, new ones get the next."""
    src, previous = SourceTables(spark, source_dir), {}
    times = [cut or DEFAULT_LOAD_TS for cut in CITY_SNAPSHOTS]
    for cut, at in zip(CITY_SNAPSHOTS, times):
        known = src
        if cut is not None:
            tables = ("customers", "doctors", "warehouses", "adverse_events")
            known = src.replace(**{t: src[t].where(F.col("created_at") < timestamp_literal(cut)) for t in tables})
        silver = Silver(known, at, previous=previous)
        previous = {name: silver.table(name) for name in ("dim_region", "dim_city")}
    newest = F.max_by(F.struct("CityKey", "Name", "RegionKey"), "StartDate").alias("now")
    snapshot = F.array_position(F.array(*[timestamp_literal(t) for t in times]), F.col("first")).cast("int")
    cities = previous["dim_city"].groupBy("Id").agg(newest, F.min("StartDate").alias("first"))
    return cities.select("now.CityKey", "Id", "now.Name", "now.RegionKey", snapshot.alias("FirstSnapshot"))


#: Sales arrive in three batches, by when they were last updated.
SALES_BATCHES = (_dt.datetime(2025, 1, 1), _dt.datetime(2026, 1, 1), None)


def agg_sales_daily_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sales aggregate, of which each batch rebuilds only the months whose lines it changed.

    Fact, aggregate and watermark change with one commit, and the store remembers which run wrote each month, so
    the next session goes on from there.
    """
    src, store = SourceTables(spark, source_dir), WarehouseStore(spark, scratch_path(spark, "daily-sales"))
    silver = Silver(src)
    silver.prepare(["fct_sales"])
    for run, cut in enumerate(SALES_BATCHES, 1):
        load = store.begin(f"run-{run}")
        batch = src["sales_orders"] if cut is None else src["sales_orders"].where(F.col("updated_at") < timestamp_literal(cut))
        changed = rows_to_load("fct_sales", batch, load.watermark("silver", "fct_sales"))
        load_fact(load, "fct_sales", silver.sales_rows(silver.dedup_sales(changed)), DEFAULT_LOAD_TS)
        refresh_daily_sales(load, silver, run)
        load.commit()
    return store.read("gold", "agg_sales_daily")


def refresh_daily_sales(load: Load, silver: Silver, run: int) -> None:
    """Rebuild the daily sales of the months whose sales lines ``load`` wrote, marked with ``RefreshRun``.

    Lines dated outside the calendar share the unknown day, so a change to any of them reads them all.
    """
    fact, daily = ("silver", "fct_sales"), ("gold", "agg_sales_daily")
    changed, known = load.written.get(fact, set()), range(CALENDAR_START.year * 100, CALENDAR_END.year * 100 + 13)
    if not changed:
        return
    undated = {m for m in load.tables[fact].folders if m not in known} if any(m not in known for m in changed) else set()
    sales = unstamp(load.read(*fact, months=changed | undated))
    rows = Gold(Silver(silver.src, built={**silver.built(), "fct_sales": sales})).agg_sales_daily()
    rows = rows.select("*", F.lit(run).alias("RefreshRun"), F.floor(F.col("SKDateID") / 100).cast("int").alias(MONTH))
    if daily in load.tables:
        load.write_months(*daily, rows, {m if m in known else -1 for m in changed})
    else:
        load.write(*daily, rows, by_month=True)
