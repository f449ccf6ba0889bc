"""History jobs on product and clinic dimensions: replays, conversion, point-in-time lookups."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.text import trimmed
from starwright.operators.dedup import dedup_first, latest_version, pick_row
from starwright.operators.domain import fold_case_domain
from starwright.operators.history import (
    as_of_join, collapse_history, require_same_columns, scd1_merge, scd2_merge, version_counts,
)
from starwright.session import stored, timestamp_literal
from starwright.sources.erp import SourceTables

PRODUCT_REPLAY_TIMES = (_dt.datetime(2023, 7, 1), _dt.datetime(2024, 7, 1), _dt.datetime(2025, 7, 1),
                        _dt.datetime(2026, 7, 1))
CLINIC_REPLAY_TIMES = (_dt.datetime(2023, 7, 1), _dt.datetime(2024, 1, 1), _dt.datetime(2024, 7, 1),
                       _dt.datetime(2025, 1, 1), _dt.datetime(2025, 7, 1), _dt.datetime(2026, 7, 1))

PRODUCT_HISTORY_COLUMNS = ("ProductKey", "Id", "StartDate", "EndDate", "IsDeleted", "Name", "RxOtc", "Price",
                           "Manufacturer")


def product_snapshot(src: SourceTables, as_of: _dt.datetime) -> DataFrame:
    """Active products as known before ``as_of``: latest row per trimmed id, inactive ones left out."""
    rows = src["products"].where(F.col("updated_at") < timestamp_literal(as_of))
    latest = latest_version(rows.withColumn("product_id", trimmed("product_id")), "product_id")
    return latest.where(F.coalesce(F.col("is_active"), F.lit(True))).select(
        F.col("product_id").alias("Id"), F.col("brand_name").alias("Name"), F.col("rx_otc").alias("RxOtc"),
        F.col("base_price_uah").alias("Price"), F.col("manufacturer").alias("Manufacturer"))


def replay(snapshots: Sequence[tuple[_dt.datetime, DataFrame]], key_col: str, table: str, scd_type: int = 2,
           actor: str = "history_replay") -> DataFrame:
    """Merge successive full snapshots; the table is materialised after every merge."""
    target = None
    merge = scd2_merge if scd_type == 2 else scd1_merge
    for ts, snap in snapshots:
        if target is not None:
            require_same_columns(target, snap, key_col, table)
        target = stored(merge(target, snap, key_col, ts, actor, table), f"{table}-replay")
    return target


def scd2_history_replay(src: SourceTables, times: Sequence[_dt.datetime] = PRODUCT_REPLAY_TIMES) -> DataFrame:
    table = replay([(t, product_snapshot(src, t)) for t in times], "ProductKey", "product_history")
    return table.select(*PRODUCT_HISTORY_COLUMNS)


def scd1_lpu_replay(src: SourceTables, times: Sequence[_dt.datetime] = CLINIC_REPLAY_TIMES) -> DataFrame:
    def snap(t: _dt.datetime) -> DataFrame:
        rows = src["doctors"].where(F.col("created_at") < timestamp_literal(t))
        lpu = fold_case_domain(rows, "lpu_name", ["region", "city"])
        return lpu.select("Id", "Name", F.col("region").alias("Region"), F.col("city").alias("City"))

    table = replay([(t, snap(t)) for t in times], "LpuKey", "clinic_history", scd_type=1)
    return table.select("LpuKey", "Id", "Name", "Region", "City", "IsDeleted", "CreatedAt", "ModifiedAt")


def collapsed_product_history(src: SourceTables) -> DataFrame:
    return collapse_history(scd2_history_replay(src)).select(*PRODUCT_HISTORY_COLUMNS)


def product_version_counts(src: SourceTables) -> DataFrame:
    return version_counts(scd2_history_replay(src), "ProductKey")


def product_versions(src: SourceTables) -> DataFrame:
    """Product history from source rows: one version per (product, updated_at), valid until the next one."""
    p = src["products"].withColumn("product_id", trimmed("product_id"))
    one = pick_row(p, ["product_id", "updated_at"], ["row_id"], highest=True)
    w = Window.partitionBy("product_id").orderBy("updated_at")
    return one.select(
        "product_id", F.col("updated_at").alias("StartDate"), F.lead("updated_at").over(w).alias("EndDate"),
        "base_price_uah", "rx_otc")


def sales_price_as_of(src: SourceTables) -> DataFrame:
    """Each sales line with the product list price and RX/OTC status valid on its order date."""
    lines = dedup_first(src["sales_orders"].withColumn("ItemId", trimmed("order_line_id")), "ItemId")
    lines = lines.where(F.col("order_date").isNotNull()).select(
        "ItemId", trimmed("product_id").alias("product_id"), F.col("order_date").alias("OrderDate"),
        F.col("order_date").cast("timestamp_ntz").alias("__at"))
    versions = product_versions(src)
    j = as_of_join(lines, versions, "product_id", "__at")
    return j.select(
        "ItemId", F.col("product_id").alias("ProductId"), "OrderDate",
        F.col("base_price_uah").alias("ListPrice"), F.col("rx_otc").alias("RxOtc"),
        F.col("StartDate").alias("VersionStart"))
