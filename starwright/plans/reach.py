"""Distinct clients and doctors over any period.

Distinct counts can't be added up, but sets can be merged. Each month's members are stored as exact bitmaps
over their durable keys, and every longer period is the union of its months, without reading the facts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import dates as D
from starwright.plans.gold import Gold

#: Counted members: fact, its date key, its map key, the map, and the member's key there.
MEASURES = {
    "BuyingClients": ("fct_sales", "OrderDateKey", "ClientMapKey", "ref_client_account", "ClientAccountKey"),
    "DoctorsCovered": ("fct_visit", "DateKey", "DoctorMapKey", "ref_doctor", "DoctorKey"),
    "DoctorsPrescribing": ("fct_prescription", "DateKey", "DoctorMapKey", "ref_doctor", "DoctorKey"),
}

#: Stands for all products together until the result shows null; product keys are -1 or positive.
ALL_PRODUCTS = -2


def monthly_members(gold: Gold) -> DataFrame:
    """Who was reached, by month, product and measure: a bitmap for each range of 32,768 keys.

    Members that no map resolves share the key -1, so they count as one.
    """

    def members(measure: str) -> DataFrame:
        fact, date, map_key, ref, member = MEASURES[measure]
        rows = gold.silver.table(fact).where(F.col(date) != -1)
        rows = gold.member_key(rows, "ref_product", "ProductMapKey", "ProductKey", "SKProductID")
        rows = gold.member_key(rows, ref, map_key, member, "_member")
        month = F.trunc(D.key_to_date(date), "month").alias("Month")
        return rows.select("SKProductID", month, F.lit(measure).alias("Measure"), "_member").distinct()

    every = reduce(DataFrame.unionByName, map(members, MEASURES))
    return every.groupBy("SKProductID", "Month", "Measure", F.bitmap_bucket_number("_member").alias("Bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_member")).alias("Members")
    )


def _periods(month: Column) -> Column:
    """The periods that a month counts for, as structs of ``Span`` and ``PeriodEnd``."""

    def period(span: str, end: Column) -> Column:
        return F.struct(F.lit(span).alias("Span"), F.last_day(end).alias("PeriodEnd"))

    fixed = F.array(
        period("month", month), period("quarter", F.add_months(F.trunc(month, "quarter"), 2)), period("year", F.add_months(F.trunc(month, "year"), 11))
    )
    return F.concat(fixed, F.transform(F.sequence(F.lit(0), F.lit(11)), lambda later: period("trailing12", F.add_months(month, later))))


def distinct_reach(monthly: DataFrame) -> DataFrame:
    """Counts by product and for all products, per month, quarter, year and the twelve months ending with a month.

    ``monthly`` is the stored result of :func:`monthly_members`. Twelve months are counted only up to months that
    have rows themselves.
    """
    together = monthly.groupBy("Month", "Measure", "Bucket").agg(F.bitmap_or_agg("Members").alias("Members"))
    every = monthly.unionByName(together.withColumn("SKProductID", F.lit(ALL_PRODUCTS).cast("long")))
    held = every.select("SKProductID", F.last_day("Month").alias("PeriodEnd")).distinct()
    spread = every.select("SKProductID", "Measure", "Bucket", "Members", F.inline(_periods(F.col("Month"))))
    merged = spread.groupBy("SKProductID", "Span", "PeriodEnd", "Measure", "Bucket").agg(F.bitmap_or_agg("Members").alias("Members"))
    counts = merged.groupBy("SKProductID", "Span", "PeriodEnd").agg(
        *[F.coalesce(F.sum(F.when(F.col("Measure") == m, F.bitmap_count("Members"))), F.lit(0)).alias(m) for m in MEASURES]
    )
    rolling = F.col("Span") == "trailing12"
    kept = counts.where(~rolling).unionByName(counts.where(rolling).join(held, ["SKProductID", "PeriodEnd"], "left_semi"))
    return kept.select(F.nullif("SKProductID", F.lit(ALL_PRODUCTS)).alias("SKProductID"), "Span", "PeriodEnd", *MEASURES)
