"""Runnable jobs: each takes a Spark session and the folder of source extracts.

Every job reads the source tables (``<source_dir>/<table>.parquet``), builds
what it needs through the warehouse model and returns a DataFrame; nothing is
collected. Jobs that load tables write them under a fresh folder inside the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import trimmed
from starwright.operators.audit import (
    duplicate_summary, referential_integrity as _ri, reconcile_totals as _reconcile, repeated_keys, row_counts,
)
from starwright.operators.history import schema_check
from starwright.plans import history_replay as H
from starwright.plans import measures as M
from starwright.plans import reach, stock
from starwright.plans import reports as R
from starwright.plans.gold import MONEY_SUM, Gold
from starwright.plans.lineage import closure, table_level, table_registry
from starwright.plans.loads import (
    FACT_SOURCES, batch_before, gold_rebuild, load_fact, load_report, rows_to_load, silver_load, subset_reload, unstamp,
)
from starwright.plans.reach import monthly_members
from starwright.plans.silver import DEFAULT_LOAD_TS, FACTS, Silver
from starwright.plans.static import DOMAINS, static_dimension
from starwright.session import local_rows, scratch_path, stored, timestamp_literal
from starwright.sources.bronze import ingest_registered, raw_as_source, read_raw
from starwright.sources.erp import ERP_TABLES, SOURCE_SCHEMAS, SourceTables, business_key
from starwright.store import MONTH, WarehouseStore, month_partition

RUN_ID = "run-0001"
PROCESSING_TS = _dt.datetime(2026, 1, 1, 6, 0, 0)
BATCH_CUTOFFS = (_dt.datetime(2024, 1, 1), _dt.datetime(2025, 1, 1), None)


class Warehouse:
    """Source tables plus the silver and gold models built from them (first load)."""

    def __init__(self, spark: SparkSession, source_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS):
        self.src = SourceTables(spark, source_dir)
        self.silver = Silver(self.src, load_ts)
        self.gold = Gold(self.silver)


# ------------------------------------------------------------------ raw and loads
def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the ten source tables into a raw folder with lineage columns; returns the raw sales rows."""
    src = SourceTables(spark, source_dir)
    raw_root = scratch_path(spark, "raw")
    ingest_registered(src, raw_root, RUN_ID, PROCESSING_TS)
    return read_raw(spark, raw_root, "sales_orders")


def silver_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw copy, then the whole silver layer level by level; returns the load log."""
    src = SourceTables(spark, source_dir)
    root = scratch_path(spark, "warehouse")
    raw_root = f"{root}/raw"
    ingest_registered(src, raw_root, RUN_ID, PROCESSING_TS)
    store = WarehouseStore(spark, root)
    silver_load(raw_as_source(spark, raw_root), store, "silver-full-1", DEFAULT_LOAD_TS)
    return load_report(store.flush_log(), "silver-full-1")


def silver_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first load of the rows known before 2025, then the daily run over everything; returns both logs."""
    src = SourceTables(spark, source_dir)
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    first = batch_before(src, _dt.datetime(2025, 1, 1), ERP_TABLES)
    silver_load(first, store, "silver-1", _dt.datetime(2025, 1, 1))
    silver_load(src, store, "silver-2", DEFAULT_LOAD_TS, incremental=True)
    return load_report(store.flush_log())


def silver_subset_reload(spark: SparkSession, source_dir: str, root_table: str = "products") -> DataFrame:
    """Full load, then a reload of only the tables downstream of one changed source table."""
    src = SourceTables(spark, source_dir)
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    silver_load(src, store, "silver-1", DEFAULT_LOAD_TS)
    subset_reload(src, store, root_table, "silver-2", DEFAULT_LOAD_TS + _dt.timedelta(days=1))
    return load_report(store.flush_log(), "silver-2")


def silver_forced_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """An old first load, a daily load, then all facts in full: unknown map keys before and after the last."""
    src = SourceTables(spark, source_dir)
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    silver_load(batch_before(src, _dt.datetime(2025, 1, 1), ERP_TABLES), store, "first", _dt.datetime(2025, 1, 1))
    silver_load(src, store, "daily", DEFAULT_LOAD_TS, incremental=True)

    def unknown_keys(count: str) -> DataFrame:
        parts = []
        for name in store.names("silver"):
            if name in FACTS:
                fact = store.read("silver", name)
                keys = [c for c in fact.columns if c.endswith("MapKey")]
                sums = fact.agg(F.count(F.lit(1)).alias("RowCnt"), *[F.count_if(F.col(c) == -1).alias(c) for c in keys])
                rows = F.inline(F.array(*[F.struct(F.lit(c).alias("KeyColumn"), F.col(c).alias(count)) for c in keys]))
                parts.append(sums.select(F.lit("".join(p.title() for p in name.split("_"))).alias("FactName"), "RowCnt", rows))
        return reduce(DataFrame.unionByName, parts)

    before = stored(unknown_keys("UnknownBefore").drop("RowCnt"), "unknown-before")
    silver_load(src, store, "forced", DEFAULT_LOAD_TS, incremental=True, full_facts=True, only=FACTS)
    store.flush_log()
    return unknown_keys("UnknownAfter").join(before, ["FactName", "KeyColumn"]).select(
        "FactName", "KeyColumn", "RowCnt", "UnknownBefore", "UnknownAfter"
    )


def gold_full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver load, then the gold star in three levels with CSV export; returns the gold load log."""
    src = SourceTables(spark, source_dir)
    root = scratch_path(spark, "warehouse")
    store = WarehouseStore(spark, root)
    silver = silver_load(src, store, "silver-1", DEFAULT_LOAD_TS)
    gold_rebuild(silver, store, "gold-1", DEFAULT_LOAD_TS, csv_root=f"{root}/export")
    return load_report(store.flush_log(), "gold-1")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """A silver and gold load, then the load log by table: one row per load and table."""
    src = SourceTables(spark, source_dir)
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    silver = silver_load(src, store, "silver-1", DEFAULT_LOAD_TS)
    gold_rebuild(silver, store, "gold-1", DEFAULT_LOAD_TS)
    return load_report(store.flush_log())


def _in_batches(spark: SparkSession, source_dir: str, fact: str, rows: Callable[[Silver, DataFrame], DataFrame]) -> DataFrame:
    """Load a fact in three batches, each past the watermark that the one before it left; returns the stored fact."""
    src, store = SourceTables(spark, source_dir), WarehouseStore(spark, scratch_path(spark, fact))
    silver, table = Silver(src, DEFAULT_LOAD_TS), FACT_SOURCES[fact]
    silver.prepare([fact])
    for number, cut in enumerate(BATCH_CUTOFFS, 1):
        started, load = time.time(), store.begin(f"batch-{number}")
        batch = src[table] if cut is None else src[table].where(F.col("updated_at") < timestamp_literal(cut))
        changed = rows_to_load(fact, batch, load.watermark("silver", fact))
        load_fact(load, fact, rows(silver, changed), DEFAULT_LOAD_TS)
        load.commit()
        store.record(load.load_id, fact, "silver", table_level(fact), started, load.tables["silver", fact].rows)
    store.flush_log()
    return unstamp(store.read("silver", fact))


def sales_incremental_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three sales batches loaded past a stored watermark; returns the sales fact after the third."""
    return _in_batches(spark, source_dir, "fct_sales", lambda silver, lines: silver.sales_rows(silver.dedup_sales(lines)))


def adverse_event_group_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three adverse-event batches; every version of a case with a new row is reloaded together."""
    return _in_batches(spark, source_dir, "fct_adverse_event", Silver.adverse_event_rows)


def sales_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines read as a stream and upserted into the silver sales fact; returns the final table."""
    from starwright.streaming.sales_stream import run_sales_stream

    root = scratch_path(spark, "sales-stream")
    silver = Silver(SourceTables(spark, source_dir), DEFAULT_LOAD_TS)
    # A glob over the extract folder: a file stream source watches folders, and an extract may keep
    # a table in one file. Several files arrive in two micro-batches, so the second meets stored lines.
    files = len(SourceTables(spark, source_dir)["sales_orders"].inputFiles())
    out = run_sales_stream(silver, f"{source_dir.rstrip('/')}/sales_orders*.parquet", f"{root}/warehouse", f"{root}/_checkpoint",
                           files_per_batch=max(1, (files + 1) // 2))
    return out.select(*silver.table("fct_sales").columns)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source table's columns against its documented list: missing, extra, valid."""
    rows = []
    for t in ERP_TABLES:
        actual = spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet").columns
        missing, extra = schema_check(SOURCE_SCHEMAS[t].fieldNames(), actual,
                                      exclude=("row_id", "created_at", "updated_at"))
        rows.append((t, ",".join(missing), ",".join(extra), not missing and not extra))
    return local_rows(spark, rows, "table_name string, missing_columns string, extra_columns string, "
                                       "is_valid boolean")


# -------------------------------------------------------------- static and silver
def static_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five fixed dimensions with the number of source rows each member receives."""
    w = Warehouse(spark, source_dir)
    s = w.silver
    counts = {
        "currency": s.table("fct_sales").groupBy(F.col("CurrencyKey").alias("key_id")).count(),
        "order_status": s.table("fct_sales").groupBy(F.col("OrderStatusKey").alias("key_id")).count(),
        "atc_class": s.current("dim_product").where(F.col("ProductKey") != -1)
        .groupBy(F.col("AtcClassKey").alias("key_id")).count(),
        "movement_type": s.table("fct_inventory_movement").join(
            s.current("ref_movement_type").select(F.col("MapKey").alias("MovementTypeMapKey"), "MovementTypeKey"),
            "MovementTypeMapKey", "left").groupBy(F.coalesce(F.col("MovementTypeKey"), F.lit(-1)).alias("key_id"))
        .count(),
    }
    parts = []
    for domain in DOMAINS:
        d = static_dimension(spark, domain).select(
            F.lit(domain).alias("domain"), F.col("Key").alias("key_id"), F.col("Id").alias("code"),
            F.col("Name").alias("name"), F.col("Sign").alias("sign"), F.col("IsSale").alias("is_sale"),
            F.col("IsReturn").alias("is_return"), F.col("IsCancelled").alias("is_cancelled"))
        if domain in counts:
            d = d.join(F.broadcast(counts[domain].withColumnRenamed("count", "__n")), "key_id", "left") \
                .withColumn("source_rows", F.coalesce(F.col("__n"), F.lit(0)).cast("long")).drop("__n")
        else:
            d = d.withColumn("source_rows", F.lit(None).cast("long"))
        parts.append(d.select("domain", "key_id", "code", "name", "sign", "is_sale", "is_return", "is_cancelled",
                              "source_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).gold.calendar_dimension()


def _published(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Warehouse(spark, source_dir).silver.published(name)

    job.__name__ = name
    job.__doc__ = f"Current rows of the silver table {name} after a first load."
    return job


dim_region = _published("dim_region")
dim_city = _published("dim_city")
dim_territory = _published("dim_territory")
dim_chain = _published("dim_chain")
dim_manufacturer = _published("dim_manufacturer")
dim_specialty = _published("dim_specialty")
dim_activity_type = _published("dim_activity_type")
dim_ae_seriousness = _published("dim_ae_seriousness")
dim_ae_outcome = _published("dim_ae_outcome")
dim_report_source = _published("dim_report_source")
dim_legal_entity = _published("dim_legal_entity")
dim_product = _published("dim_product")
dim_client_account = _published("dim_client_account")
dim_lpu = _published("dim_lpu")
dim_doctor = _published("dim_doctor")
dim_employee = _published("dim_employee")
dim_warehouse = _published("dim_warehouse")
ref_product = _published("ref_product")
ref_client_account = _published("ref_client_account")
ref_doctor = _published("ref_doctor")
ref_employee = _published("ref_employee")
ref_warehouse = _published("ref_warehouse")
ref_movement_type = _published("ref_movement_type")


def _fact(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Warehouse(spark, source_dir).silver.table(name)

    job.__name__ = name
    job.__doc__ = f"The silver fact {name}, fully loaded."
    return job


fct_sales = _fact("fct_sales")
fct_inventory_movement = _fact("fct_inventory_movement")
fct_visit = _fact("fct_visit")
fct_prescription = _fact("fct_prescription")
fct_adverse_event = _fact("fct_adverse_event")


# ------------------------------------------------------------------------ history
def scd2_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.scd2_history_replay(SourceTables(spark, source_dir))


def scd1_lpu_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.scd1_lpu_replay(SourceTables(spark, source_dir))


def collapse_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.collapsed_product_history(SourceTables(spark, source_dir))


def version_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.product_version_counts(SourceTables(spark, source_dir))


def sales_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.sales_price_as_of(SourceTables(spark, source_dir))


# --------------------------------------------------------------------------- gold
def _gold(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Warehouse(spark, source_dir).gold.table(name)

    job.__name__ = name
    job.__doc__ = f"The gold table {name}, rebuilt from a first silver load."
    return job


gold_dim_date = _gold("gold_dim_date")
gold_dim_product = _gold("gold_dim_product")
gold_dim_client_account = _gold("gold_dim_client_account")
gold_dim_doctor = _gold("gold_dim_doctor")
gold_dim_employee = _gold("gold_dim_employee")
gold_dim_warehouse = _gold("gold_dim_warehouse")
agg_sales_daily = _gold("agg_sales_daily")
agg_sales_monthly = _gold("agg_sales_monthly")
agg_visit_monthly = _gold("agg_visit_monthly")
agg_prescription_monthly = _gold("agg_prescription_monthly")
agg_inventory_monthly = _gold("agg_inventory_monthly")
agg_adverse_event_monthly = _gold("agg_adverse_event_monthly")
agg_promo_effect_monthly = _gold("agg_promo_effect_monthly")


def _on_gold(fn, **kwargs):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(Warehouse(spark, source_dir).gold, **kwargs)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def star_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales and packs per year, drug class and rep territory, for RX products (a sample slice)."""
    gold = Warehouse(spark, source_dir).gold
    return M.star_slice(
        gold, "agg_sales_monthly", ["date.YearNum", "product.AtcClass", "employee.Territory"],
        {"NetSales": F.sum("TotalNetAmount").cast(MONEY_SUM), "Packs": F.sum("TotalQty").cast("long")},
        where={"product.RxOtcType": "RX"},
    )


additive_measures = _on_gold(M.additive_measures)
buying_clients = _on_gold(M.buying_clients)
doctors_covered_month = _on_gold(M.doctors_covered_month)
doctors_prescribing_month = _on_gold(M.doctors_prescribing_month)
sales_per_visit = _on_gold(M.sales_per_visit)
return_rate = _on_gold(M.return_rate)
average_discount_pct = _on_gold(M.average_discount_pct)
prescriptions_per_patient = _on_gold(M.prescriptions_per_patient)
period_comparison = _on_gold(M.period_comparison)
top_products_by_sales = _on_gold(R.top_products_by_sales)
monthly_sales_trend = _on_gold(R.monthly_sales_trend)
top_returned_products = _on_gold(R.top_returned_products)
visits_by_rep = _on_gold(R.visits_by_rep)
writeoffs_by_warehouse = _on_gold(R.writeoffs_by_warehouse)
sales_and_visits_by_product = _on_gold(R.sales_and_visits_by_product)
rx_vs_otc_by_quarter = _on_gold(R.rx_vs_otc_by_quarter)
sales_by_region = _on_gold(R.sales_by_region)
samples_by_product = _on_gold(R.samples_by_product)
top_prescribing_specialties = _on_gold(R.top_prescribing_specialties)
adverse_event_summary = _on_gold(R.adverse_event_summary)
high_visit_low_sales = _on_gold(R.high_visit_low_sales)
trailing_12_months = _on_gold(R.trailing_12_months)
unknown_member_share = _on_gold(R.unknown_member_share)


def _on_source(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(SourceTables(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


product_region_month_360 = _on_source(R.product_region_month_360)
doctor_360 = _on_source(R.doctor_360)
sales_by_month_brand = _on_source(R.sales_by_month_brand)
plan_attainment = _on_source(R.plan_attainment)
call_plan_execution = _on_source(R.call_plan_execution)
latest_stock_position = _on_source(R.latest_stock_position)
visit_mix = _on_source(R.visit_mix)
territory_sales_restated = _on_source(R.territory_sales_restated)


def distinct_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clients and doctors per product and period, counted from stored monthly sets of members."""
    monthly = stored(monthly_members(Warehouse(spark, source_dir).gold), "monthly-members")
    return reach.distinct_reach(monthly)


def stock_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock of every warehouse and product at each month-end, stored by month."""
    store = WarehouseStore(spark, scratch_path(spark, "stock"))
    load, snapshot = store.begin("stock"), stock.stock_month_end(SourceTables(spark, source_dir))
    load.write("gold", "stock_month_end", snapshot.withColumn(MONTH, month_partition("SnapshotDate")), by_month=True)
    load.commit()
    return store.read("gold", "stock_month_end")


# -------------------------------------------------------------------------- audits
# Foreign keys of the source: (child table, column, parent table, parent column).
SOURCE_RELATIONSHIPS = (
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("sales_orders", "product_id", "products", "product_id"),
    ("sales_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("sales_orders", "employee_id", "employees", "employee_id"),
    ("inventory_movements", "warehouse_id", "warehouses", "warehouse_id"),
    ("inventory_movements", "product_id", "products", "product_id"),
    ("doctor_visits", "doctor_id", "doctors", "doctor_id"),
    ("doctor_visits", "employee_id", "employees", "employee_id"),
    ("prescriptions", "doctor_id", "doctors", "doctor_id"),
    ("adverse_events", "product_id", "products", "product_id"),
    ("adverse_events", "reporter_doctor_id", "doctors", "doctor_id"),
    ("warehouses", "owner_customer_id", "customers", "customer_id"),
    ("employees", "manager_id", "employees", "employee_id"),
)


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    tables = {t: src[t] for t in ERP_TABLES}
    return _ri(tables, SOURCE_RELATIONSHIPS)


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and rows affected by eight kinds of duplication in the source tables."""
    src = SourceTables(spark, source_dir)
    checks = [
        ("products versions", repeated_keys(src["products"], ["product_id"])),
        ("customers same edrpou", repeated_keys(src["customers"].where(F.col("edrpou").isNotNull()), ["edrpou"],
                                                distinct_of="customer_id")),
        ("doctors same person", repeated_keys(src["doctors"], ["last_name", "first_name", "middle_name", "city"],
                                              distinct_of="doctor_id")),
        ("sales duplicates", repeated_keys(src["sales_orders"], ["order_line_id"])),
        ("movement duplicates", repeated_keys(src["inventory_movements"], ["movement_id"])),
        ("visit duplicates", repeated_keys(src["doctor_visits"], ["visit_id"])),
        ("prescription duplicates", repeated_keys(src["prescriptions"], ["prescription_id"])),
        ("adverse event versions", repeated_keys(src["adverse_events"], ["ae_id"])),
    ]
    parts = [duplicate_summary(name, df) for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_report(spark: SparkSession, source_dir: str, since_row_id: int = 100000000000) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return row_counts({t: src[t] for t in ERP_TABLES}, {t: business_key(t) for t in ERP_TABLES}, since_row_id)


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sales aggregate's totals against the sales fact's."""
    w = Warehouse(spark, source_dir)
    fact, agg = w.silver.table("fct_sales"), w.gold.table("agg_sales_daily")
    return _reconcile(fact, agg, {
        "lines": (F.count(F.lit(1)), F.sum("OrderLineCnt")),
        "qty": (F.sum("Qty"), F.sum("TotalQty")),
        "gross": (F.sum("GrossAmount"), F.sum("TotalGrossAmount")),
        "discount": (F.sum("DiscountAmount"), F.sum("TotalDiscountAmount")),
        "net": (F.sum("NetAmount"), F.sum("TotalNetAmount")),
    })


def lineage_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table each source or silver table feeds, with the source rows behind each root."""
    src = SourceTables(spark, source_dir)
    counts = row_counts({t: src[t] for t in ERP_TABLES}, {t: business_key(t) for t in ERP_TABLES}).select(
        F.col("TableName").alias("Root"), F.col("RowCnt").alias("RootSourceRows"))
    reg = table_registry(spark).select(F.col("Name").alias("Dependent"), F.col("Layer").alias("DependentLayer"),
                                       F.col("Level").alias("DependentLevel"))
    return closure(spark).join(reg, "Dependent", "left").join(counts, "Root", "left").select(
        "Root", "Dependent", "DependentLayer", "DependentLevel", "RootSourceRows")


def impact_report(spark: SparkSession, source_dir: str, since: _dt.datetime = _dt.datetime(2025, 7, 1)) -> DataFrame:
    """Silver tables to reload for the source tables that changed after ``since``, with their level.

    A source counts as changed when any row was updated after ``since``; each
    table is probed with a filtered ``limit(1)``, and the probes and the closure
    are combined in one plan.
    """
    src = SourceTables(spark, source_dir)
    cut = timestamp_literal(since)
    probes = [src[t].where(F.col("updated_at") > cut).select(F.lit(t).alias("ChangedSource")).limit(1)
              for t in ERP_TABLES]
    changed = probes[0]
    for p in probes[1:]:
        changed = changed.unionByName(p)
    reach = closure(spark).where(F.col("Root") != F.col("Dependent"))
    silver = table_registry(spark).where((F.col("Layer") == "silver") & F.col("IsActive"))
    out = changed.join(reach, changed["ChangedSource"] == reach["Root"]).join(
        silver, reach["Dependent"] == silver["Name"])
    return out.select("ChangedSource", "Name", "Layer", "Level", "Kind").orderBy("ChangedSource", "Level", "Name")


def sales_quality_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, how many silver sales lines carry each quality flag, and the flagged share."""
    return R.sales_quality_flags(Warehouse(spark, source_dir).silver)
