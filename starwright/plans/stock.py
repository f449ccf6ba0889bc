"""The stock snapshot: what every warehouse held of every product at each month-end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import CALENDAR_END, CALENDAR_START
from starwright.functions.text import trimmed
from starwright.operators.dedup import dedup_first, latest_version
from starwright.plans.gold import MONEY_SUM
from starwright.plans.static import MOVEMENT_SYNONYMS
from starwright.sources.erp import SourceTables


def stock_month_end(src: SourceTables) -> DataFrame:
    """One row per warehouse, product and month-end, from the pair's first month to the last month of all.

    Movements are summed by month first. Balances then run over a pair's months, which are few, and each is
    carried over the months that follow without a movement. Stock below zero is kept as it is.
    """
    day = F.to_date("movement_date")
    moved = dedup_first(src["inventory_movements"].select("row_id", "movement_id", "movement_date", "warehouse_id", "product_id", "movement_type", "quantity"), "movement_id").where(
        F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull() & day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    )

    def quantity(*types: str) -> Column:
        named = trimmed("movement_type").isin(*[code for t in types for code in MOVEMENT_SYNONYMS[t]])
        return F.coalesce(F.sum(F.when(named, F.col("quantity").cast("long"))), F.lit(0))

    monthly = moved.groupBy("warehouse_id", "product_id", F.trunc(day, "month").alias("_month")).agg(
        quantity("IN").alias("QtyReceived"), quantity("OUT").alias("QtySold"), (quantity("IN") - quantity("OUT", "WRITEOFF")).alias("_net")
    )
    last = monthly.agg(F.max("_month")).scalar()
    pair = Window.partitionBy("warehouse_id", "product_id").orderBy("_month")
    balances = monthly.select("*", F.sum("_net").over(pair).alias("QtyOnHand"), F.lead("_month").over(pair).alias("_next"), last.alias("_last"))
    monthly_rows = balances.select("*", F.explode(F.expr("sequence(_month, coalesce(add_months(_next, -1), _last), interval 1 month)")).alias("_at"))
    price = latest_version(src["products"], "product_id").select("product_id", "base_price_uah")
    in_month = F.col("_at") == F.col("_month")
    return monthly_rows.join(price, "product_id", "left").select(
        F.last_day("_at").alias("SnapshotDate"), F.col("warehouse_id").alias("WarehouseId"), F.col("product_id").alias("ProductId"), "QtyOnHand",
        *[F.when(in_month, F.col(c)).otherwise(0).alias(c) for c in ("QtyReceived", "QtySold")],
        (F.col("QtyOnHand").cast("decimal(20,0)") * F.col("base_price_uah")).cast(MONEY_SUM).alias("StockValue"),
    )
