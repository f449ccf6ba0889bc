"""Warehouse loads: raw copy, silver full / incremental / subset loads, gold rebuild, load log.

Each load writes its tables into new folders of a :class:`~starwright.store.WarehouseStore` and makes them
current with one commit, watermarks included. A load that stops halfway is invisible and is simply run again.
Facts are kept by month, and an incremental load writes only the months that it changes.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import trimmed
from starwright.operators.incremental import changed_rows, rows_of_changed_keys, watermark_slice
from starwright.operators.keys import row_key
from starwright.plans.gold import GOLD_LEVELS, Gold
from starwright.plans.lineage import affected_tables, table_level
from starwright.plans.silver import FACTS, LOAD_LEVELS, Silver
from starwright.plans.static import DOMAINS, calendar, static_dimension
from starwright.session import stored, timestamp_literal
from starwright.sources.bronze import LINEAGE_COLUMNS, bronze_ingest, export_csv
from starwright.sources.erp import ERP_TABLES, SourceTables, business_key
from starwright.store import MONTH, START_WATERMARK, Load, WarehouseStore, month_partition

#: The source table of each fact.
FACT_SOURCES = {"fct_sales": "sales_orders", "fct_inventory_movement": "inventory_movements", "fct_visit": "doctor_visits",
                "fct_prescription": "prescriptions", "fct_adverse_event": "adverse_events"}

#: Facts whose rows depend on one another: a change to one reloads all rows with its value here.
RELOADED_TOGETHER = {"fct_adverse_event": "DocumentNumber"}


def stamp_fact(name: str, df: DataFrame, load_id: str, ts: _dt.datetime) -> DataFrame:
    """Row key, load id and load time on every fact row, plus the month partition column."""
    return df.select(
        row_key(F.lit(name), F.col("ItemId")).alias("RowKey"),
        F.lit(load_id).alias("CreatedBy"), timestamp_literal(ts).alias("CreatedAt"),
        "*", month_partition("Period").alias(MONTH),
    )


def unstamp(df: DataFrame) -> DataFrame:
    """A stored fact's own columns."""
    return df.drop("RowKey", "CreatedBy", "CreatedAt", MONTH, "UnresolvedCodes")


def display_name(name: Column) -> Column:
    """A table's name as reports show it: ``DimCity`` for ``dim_city`` and ``DimDate`` for ``gold_dim_date``."""
    words = F.translate(F.regexp_replace(name, "^gold_", ""), "_", " ")
    return F.replace(F.initcap(words), F.lit(" "), F.lit(""))


def fixed_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The dimensions that no source table feeds: managed vocabularies and the day calendar."""
    return {f"dim_{domain}": static_dimension(spark, domain) for domain in DOMAINS} | {"dim_date": calendar(spark)}


def silver_load(
    src: SourceTables,
    store: WarehouseStore,
    load_id: str,
    ts: _dt.datetime,
    incremental: bool = False,
    only: Iterable[str] | None = None,
    full_facts: bool = False,
    load: Load | None = None,
) -> Silver:
    """Build silver tables level by level into ``store``.

    Dimensions and maps are merged from full snapshots into their previous
    versions (first load when there is none). Facts are replaced in full, or
    with ``incremental`` loaded past their watermark; ``full_facts`` ignores the
    watermarks, so that rows loaded before their customer or doctor find it. ``only`` limits the load
    to some tables (the others are read from their current versions). The tables become current at the end,
    or, if they are part of a larger ``load``, when its caller commits it.
    """
    spark, part = src.spark, load or store.begin(load_id)
    current = part.layer("silver")
    previous = {n: t for n, t in current.items() if n not in FACTS}
    chosen = set(only) if only is not None else None
    untouched = {} if chosen is None else {n: unstamp(t) if n in FACTS else t for n, t in current.items() if n not in chosen}
    facts_from, by_change = src, incremental and not full_facts
    if by_change:
        loaded = [n for n in FACT_SOURCES if n in current and n not in untouched]
        facts_from = src.replace(**{FACT_SOURCES[n]: rows_to_load(n, src[FACT_SOURCES[n]], part.watermark("silver", n)) for n in loaded})

    def keep(name: str, df: DataFrame) -> DataFrame:
        started = time.time()
        try:
            out = load_fact(part, name, df, ts, by_change) if name in FACTS else part.write("silver", name, df)
        except Exception as exc:
            store.record(load_id, name, "silver", table_level(name), started, None, str(exc) or repr(exc))
            raise
        store.record(load_id, name, "silver", table_level(name), started, part.tables["silver", name].rows)
        return out

    silver = Silver(src, ts, load_id, previous=previous, keep=keep, built=untouched, fact_src=facts_from, keep_codes=True)
    names = [n for level in sorted(LOAD_LEVELS) for n in LOAD_LEVELS[level] if chosen is None or n in chosen]
    try:
        if chosen is None:
            with ThreadPoolExecutor(max_workers=6) as pool:
                list(pool.map(lambda fixed: keep(*fixed), fixed_dimensions(spark).items()))
        silver.prepare(names, include_facts=True)
    except Exception:
        store.flush_log()
        raise
    if load is None:
        part.commit()
    return silver


def stored_tables(store: WarehouseStore) -> dict[str, DataFrame]:
    """The silver tables as last loaded, facts without their load columns."""
    return {n: unstamp(store.read("silver", n)) if n in FACTS else store.read("silver", n) for n in store.names("silver")}


def rows_to_load(name: str, rows: DataFrame, mark: _dt.datetime) -> DataFrame:
    """The source rows that a fact has to look at after its watermark."""
    pick = rows_of_changed_keys if name in RELOADED_TOGETHER else changed_rows
    return pick(rows, business_key(FACT_SOURCES[name]), mark)


def load_fact(load: Load, name: str, rows: DataFrame, ts: _dt.datetime, by_change: bool = True) -> DataFrame:
    """Write a fact's rows, by month, and move its watermark; returns the whole fact.

    With ``by_change`` a fact that exists takes in only rows changed after its watermark, by their key. Pass
    what :func:`rows_to_load` picks then.
    """
    mark, months = load.watermark("silver", name), None
    rows = stamp_fact(name, rows, load.load_id, ts)
    if by_change and ("silver", name) in load.tables:
        key = RELOADED_TOGETHER.get(name)
        changes = load.stage("silver", name, rows if key else watermark_slice(rows, mark))
        newest = load.store.open(changes).agg(F.max("SrcModifiedAt")).first()[0]
        months = load.upsert("silver", name, changes, key or "ItemId") if newest else set()
    else:
        newest = load.write("silver", name, rows, by_month=True).agg(F.max("SrcModifiedAt")).first()[0]
        mark = START_WATERMARK
    load.set_watermark("silver", name, max(mark, newest or mark))
    if "UnresolvedCodes" in rows.columns:
        index_unresolved(load, name, months)
    return unstamp(load.read("silver", name))


def index_unresolved(load: Load, name: str, months: set[int] | None = None) -> None:
    """Note which source codes a fact's months hold that no key map knew: all months, or the given ones."""
    if months is None or ("unresolved", name) in load.tables:
        fact = load.read("silver", name, months).select(month_partition("Period").alias("Month"), F.explode("UnresolvedCodes").alias("KeyColumn", "Code"))
        found = fact.groupBy("Month", "KeyColumn", "Code").agg(F.count(F.lit(1)).alias("Lines")).withColumn(MONTH, F.col("Month"))
        if months is None:
            load.write("unresolved", name, found, by_month=True)
        elif months:
            load.write_months("unresolved", name, found, months)


#: The map that each key column of a fact points to.
KEY_MAPS = {"ClientMapKey": "ref_client_account", "DoctorMapKey": "ref_doctor", "EmployeeMapKey": "ref_employee",
            "ProductMapKey": "ref_product", "WarehouseMapKey": "ref_warehouse"}


def _codes_but(column: str) -> Column:
    """The unresolved codes of a fact row's other key columns."""
    return F.map_filter("UnresolvedCodes", lambda key, _: key != column)


def repair_unresolved(load: Load, name: str, silver: Silver, columns: Iterable[str] = tuple(KEY_MAPS)) -> DataFrame:
    """Give stored fact rows the keys of members that became known after them.

    The index of unresolved codes tells which months hold such rows; only these are read and written, and the
    watermark stays. Returns the repaired rows as they were, with ``KeyColumn``, ``Code`` and the ``MapKey``
    that they now have, one for each repaired key.
    """
    known = reduce(DataFrame.union, [silver.lookup(KEY_MAPS[c]).select(F.lit(c).alias("KeyColumn"), F.col("Id").alias("Code"), "MapKey") for c in columns])
    late = stored(load.read("unresolved", name).join(known, ["KeyColumn", "Code"]), "late-members")
    held = late.select("Month", "KeyColumn").distinct().collect()  # at most one row for each month and key column
    months = {r["Month"] for r in held}
    before = load.read("silver", name, months)
    keys = late.select("KeyColumn", "Code", "MapKey").distinct()
    repaired = before.select("*", F.explode("UnresolvedCodes").alias("KeyColumn", "Code")).join(keys, ["KeyColumn", "Code"])
    after = before
    for column in sorted({r["KeyColumn"] for r in held}):
        found = keys.where(F.col("KeyColumn") == column).select(F.col("Code").alias("_code"), F.col("MapKey").alias("_key"))
        others = _codes_but(column)
        after = after.join(found, F.col("UnresolvedCodes")[column] == F.col("_code"), "left").withColumns({
            column: F.coalesce("_key", column),
            "UnresolvedCodes": F.when(F.col("_key").isNull(), F.col("UnresolvedCodes")).when(F.size(others) > 0, others),
        }).drop("_code", "_key")
    if months:
        load.write_months("silver", name, after.withColumn(MONTH, month_partition("Period")), months)
        index_unresolved(load, name, months)
    return repaired


def gold_rebuild(silver: Silver, store: WarehouseStore, load_id: str, ts: _dt.datetime,
                 csv_root: str | None = None, load: Load | None = None) -> Gold:
    """Rebuild every gold table in full, level by level, stamping load id and time; optional CSV export.

    A failed table is logged, its level is finished and its error raised; the tables built earlier stay current.
    As part of a larger ``load`` the tables become current when its caller commits it.
    """
    part = load or store.begin(load_id)

    def keep(name: str, df: DataFrame) -> DataFrame:
        started = time.time()
        stamped = df.select(F.lit(load_id).alias("CreatedBy"), timestamp_literal(ts).alias("CreatedAt"), "*")
        out = part.write("gold", name, stamped).drop("CreatedBy", "CreatedAt")
        store.record(load_id, name, "gold", level_of_gold(name), started, part.tables["gold", name].rows)
        if csv_root:
            export_csv(out, f"{csv_root.rstrip('/')}/{name}")
        return out

    gold = Gold(silver, keep)

    def build(name: str) -> Exception | None:
        started = time.time()
        try:
            gold.table(name)
        except Exception as exc:
            store.record(load_id, name, "gold", level_of_gold(name), started, None, str(exc) or repr(exc))
            return exc
        return None

    for level in sorted(GOLD_LEVELS):
        # Tables of one gold level read only lower levels, so their writes run concurrently.
        with ThreadPoolExecutor(max_workers=8) as pool:
            errors = [e for e in pool.map(build, GOLD_LEVELS[level]) if e is not None]
        if errors:
            store.flush_log()
            raise errors[0]
    if load is None:
        part.commit()
    return gold


def level_of_gold(name: str) -> int:
    for level, names in GOLD_LEVELS.items():
        if name in names:
            return level
    return 0


def copy_sources(src: SourceTables, load: Load, run_id: str, processing_ts: _dt.datetime) -> SourceTables:
    """Copy the ten source tables into the raw layer of a load; returns the copies as source tables."""

    def copy(table: str) -> tuple[str, DataFrame]:
        started = time.time()
        try:
            raw = load.write("bronze", table, bronze_ingest(src[table], run_id, processing_ts))
        except Exception as exc:
            load.store.record(load.load_id, table, "bronze", 0, started, None, str(exc) or repr(exc))
            raise
        load.store.record(load.load_id, table, "bronze", 0, started, load.tables["bronze", table].rows)
        return table, raw.drop(*LINEAGE_COLUMNS)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return SourceTables(src.spark, src.base_dir, dict(pool.map(copy, ERP_TABLES)))


def refresh_warehouse(src: SourceTables, store: WarehouseStore, load_id: str, ts: _dt.datetime) -> None:
    """Bring all three layers up to date with the sources, in one commit.

    The first run fills an empty store. Later ones replace the raw copies, merge dimensions and maps from full
    snapshots, load facts past their watermarks and rebuild gold. A run that stops, wherever it does, changes
    nothing that readers see but the load log, and is repeated as it was.
    """
    load = store.begin(load_id)
    try:
        raw = copy_sources(src, load, load_id, ts)
        silver = silver_load(raw, store, load_id, ts, incremental=True, load=load)
        gold_rebuild(silver, store, load_id, ts, load=load)
        load.commit()
    finally:
        if store.log:
            store.flush_log()


def subset_reload(src: SourceTables, store: WarehouseStore, root: str, load_id: str,
                  ts: _dt.datetime) -> list[str]:
    """Reload only the silver tables downstream of ``root``, in level order; returns them."""
    names = affected_tables(src.spark, root, layer="silver")
    silver_load(src, store, load_id, ts, incremental=True, only=names)
    return names


def ingest_and_reload(src: SourceTables, raw_root: str, store: WarehouseStore, table: str, run_id: str,
                      processing_ts: _dt.datetime, load_id: str, ts: _dt.datetime) -> list[str]:
    """Copy one changed source table into the raw layer, then reload the silver tables it feeds."""
    from starwright.sources.bronze import ingest_registered, raw_as_source

    ingest_registered(src, raw_root, run_id, processing_ts, source_table=table)
    return subset_reload(raw_as_source(src.spark, raw_root), store, table, load_id, ts)


def load_report(log: DataFrame, load_id: str | None = None, object_name: str | None = None) -> DataFrame:
    """The load log by load (in level order) or by table (newest first)."""
    out = log
    if load_id is not None:
        out = out.where(F.col("LoadId") == load_id)
    if object_name is not None:
        out = out.where(F.col("ObjectName") == object_name)
    return out.orderBy("LoadId", "LoadLevel", "ObjectName")


def batch_before(src: SourceTables, cutoff: _dt.datetime, tables: Iterable[str]) -> SourceTables:
    """The given tables as of a cut-off: rows with ``updated_at`` before it."""
    return src.replace(**{t: src[t].where(F.col("updated_at") < timestamp_literal(cutoff)) for t in tables})

