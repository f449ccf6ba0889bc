"""Business measures over the gold star.

Additive measures are plain sums. Distinct counts and ratios are not
additive: they are recomputed from the underlying rows or sums at every
level (month, year, overall) instead of adding or averaging lower levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import dates as D
from starwright.operators.drill import drill_across
from starwright.plans.gold import MONEY_SUM, Gold

# One-way relationships of the reporting model: aggregate -> (dimension, aggregate column, dimension column).
RELATIONSHIPS: dict[str, dict[str, tuple[str, str]]] = {
    "agg_sales_daily": {
        "date": ("SKDateID", "SKDateID"), "product": ("SKProductID", "SKProductID"),
        "employee": ("SKEmployeeID", "SKEmployeeID"), "warehouse": ("SKWarehouseID", "SKWarehouseID"),
        "client": ("SKClientAccountID", "SKClientAccountID"),
    },
    "agg_sales_monthly": {
        "date": ("MonthStartDate", "CalendarDate"), "product": ("SKProductID", "SKProductID"),
        "employee": ("SKEmployeeID", "SKEmployeeID"),
    },
    "agg_visit_monthly": {
        "date": ("MonthStartDate", "CalendarDate"), "product": ("SKProductID", "SKProductID"),
        "employee": ("SKEmployeeID", "SKEmployeeID"),
    },
    "agg_prescription_monthly": {"date": ("MonthStartDate", "CalendarDate"), "product": ("SKProductID", "SKProductID")},
    "agg_inventory_monthly": {
        "date": ("MonthStartDate", "CalendarDate"), "product": ("SKProductID", "SKProductID"),
        "warehouse": ("SKWarehouseID", "SKWarehouseID"),
    },
    "agg_adverse_event_monthly": {"date": ("MonthStartDate", "CalendarDate"),
                                  "product": ("SKProductID", "SKProductID")},
    "agg_promo_effect_monthly": {"date": ("MonthStartDate", "CalendarDate"),
                                 "product": ("SKProductID", "SKProductID")},
}

DIMENSION_TABLES = {
    "date": "gold_dim_date", "product": "gold_dim_product", "employee": "gold_dim_employee",
    "warehouse": "gold_dim_warehouse", "client": "gold_dim_client_account",
}

# Calendar attributes finer than a month; monthly aggregates sit on the 1st and cannot be sliced by them.
DAY_LEVEL = {"SKDateID", "CalendarDate", "DayOfMonth"}


def star_slice(
    gold: Gold,
    aggregate: str,
    group_by: Sequence[str],
    measures: Mapping[str, Column],
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Group and filter an aggregate by attributes of its related dimensions.

    ``group_by`` and ``where`` name aggregate columns or ``"<dimension>.<attribute>"``;
    only the dimensions named are joined, each along its one relationship.
    A ``where`` value that is a list or tuple means "any of". Output columns take
    the attribute's name (``<dimension>_<attribute>`` when two dimensions share it).
    """
    rel = RELATIONSHIPS[aggregate]
    where = dict(where or {})
    names = list(group_by) + list(where)
    df = gold.table(aggregate)
    used = sorted({n.split(".", 1)[0] for n in names if "." in n})
    for dim in used:
        if dim not in rel:
            raise ValueError(f"{aggregate} has no relationship to {dim}")
        attrs = [n.split(".", 1)[1] for n in names if n.startswith(dim + ".")]
        if dim == "date" and aggregate != "agg_sales_daily" and DAY_LEVEL.intersection(attrs):
            raise ValueError(f"{aggregate} is monthly; slice it by month or coarser, not {attrs}")
        fk, pk = rel[dim]
        table = gold.table(DIMENSION_TABLES[dim])
        right = table.select(F.col(pk).alias(f"__{dim}_pk"), *[F.col(a).alias(f"{dim}.{a}") for a in set(attrs)])
        df = df.join(right, df[fk] == right[f"__{dim}_pk"], "left").drop(f"__{dim}_pk")
    for name, value in where.items():
        c = F.col(f"`{name}`")
        df = df.where(c.isin(*value) if isinstance(value, (list, tuple, set)) else c == F.lit(value))
    attrs = [g.split(".", 1)[-1] for g in group_by]
    names = [a if attrs.count(a) == 1 else g.replace(".", "_") for g, a in zip(group_by, attrs)]
    return df.groupBy(*[F.col(f"`{g}`").alias(n) for g, n in zip(group_by, names)]).agg(
        *[expr.alias(out) for out, expr in measures.items()])


def additive_measures(gold: Gold) -> DataFrame:
    """The eight named additive measures per month; a measure without rows in the month is NULL."""
    daily = gold.table("agg_sales_daily").where(F.col("SKDateID") != -1).withColumn(
        "YearMonth", D.key_year_month("SKDateID"))
    parts = [
        gold.table("agg_sales_monthly").groupBy("YearMonth").agg(
            F.sum("TotalNetAmount").alias("SalesAmount"), F.sum("TotalQty").alias("Packs"),
            F.sum("ReturnNetAmount").alias("ReturnsAmount")),
        daily.groupBy("YearMonth").agg(F.sum("TotalNetAmount").alias("DailySalesAmount")),
        gold.table("agg_visit_monthly").groupBy("YearMonth").agg(F.sum("VisitCnt").alias("Visits")),
        gold.table("agg_prescription_monthly").groupBy("YearMonth").agg(
            F.sum("TotalPrescriptionsCnt").alias("Prescriptions")),
        gold.table("agg_inventory_monthly").groupBy("YearMonth").agg(F.sum("QtyWriteOff").alias("WrittenOff")),
        gold.table("agg_adverse_event_monthly").groupBy("YearMonth").agg(F.sum("CaseCnt").alias("AeCases")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy("YearMonth").agg(
        F.sum("SalesAmount").cast(MONEY_SUM).alias("SalesAmount"),
        F.sum("Packs").cast("long").alias("Packs"),
        F.sum("ReturnsAmount").cast(MONEY_SUM).alias("ReturnsAmount"),
        F.sum("DailySalesAmount").cast(MONEY_SUM).alias("DailySalesAmount"),
        F.sum("Visits").cast("long").alias("Visits"),
        F.sum("Prescriptions").cast("long").alias("Prescriptions"),
        F.sum("WrittenOff").cast("long").alias("WrittenOff"),
        F.sum("AeCases").cast("long").alias("AeCases"),
    )


def buying_clients(gold: Gold) -> DataFrame:
    """Distinct buying client accounts per month, per year and overall (rollup, never summed)."""
    daily = gold.table("agg_sales_daily").where(F.col("SKDateID") != -1)
    keyed = daily.select(
        (F.col("SKDateID") / 10000).cast("int").alias("__y"), D.key_year_month("SKDateID").alias("__ym"),
        "SKClientAccountID")
    out = keyed.rollup("__y", "__ym").agg(F.count_distinct("SKClientAccountID").alias("BuyingClients"))
    period = (F.when(F.col("__ym").isNotNull(), F.col("__ym"))
              .when(F.col("__y").isNotNull(), F.format_string("%04d", F.col("__y")))
              .otherwise(F.lit("ALL")))
    return out.select(period.alias("Period"), F.col("BuyingClients").cast("long"))


def single_month_sum(df: DataFrame, measure: str, out: str) -> DataFrame:
    """Per product, the measure's sum for each month and each year; a year is defined only if it spans one month."""
    monthly = df.groupBy("SKProductID", "YearNum", "YearMonth").agg(F.sum(measure).alias("__m"))
    months = monthly.select("SKProductID", F.col("YearMonth").alias("Period"), F.col("__m").cast("long").alias(out))
    years = monthly.groupBy("SKProductID", "YearNum").agg(
        F.when(F.count(F.lit(1)) == 1, F.sum("__m")).cast("long").alias(out)
    ).select("SKProductID", F.format_string("%04d", "YearNum").alias("Period"), out)
    return months.unionByName(years)


def doctors_covered_month(gold: Gold) -> DataFrame:
    return single_month_sum(gold.table("agg_visit_monthly"), "DoctorCnt", "DoctorsCovered")


def doctors_prescribing_month(gold: Gold) -> DataFrame:
    return single_month_sum(gold.table("agg_prescription_monthly"), "DoctorCnt", "DoctorsPrescribing")


def sales_per_visit(gold: Gold) -> DataFrame:
    """Net sales per visit per product at month and year level, each a ratio of sums."""
    aligned = drill_across([
        (gold.table("agg_sales_monthly"), {"NetAmount": "TotalNetAmount"}),
        (gold.table("agg_visit_monthly"), {"Visits": "VisitCnt"}),
    ], ["SKProductID", "YearNum", "YearMonth"])
    months = aligned.select("SKProductID", F.col("YearMonth").alias("Period"), "NetAmount", "Visits")
    years = aligned.groupBy("SKProductID", "YearNum").agg(
        F.sum("NetAmount").alias("NetAmount"), F.sum("Visits").alias("Visits")
    ).select("SKProductID", F.format_string("%04d", "YearNum").alias("Period"), "NetAmount", "Visits")
    both = months.unionByName(years)
    return both.select(
        "SKProductID", "Period", F.col("NetAmount").cast(MONEY_SUM).alias("NetAmount"),
        F.col("Visits").cast("long").alias("Visits"),
        ratio(F.col("NetAmount"), F.col("Visits")).alias("SalesPerVisit"),
    )


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    d = den.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        F.lit(scale) * num.cast("double") / d)


def return_rate(gold: Gold) -> DataFrame:
    s = gold.table("agg_sales_monthly").groupBy("SKProductID", "YearMonth").agg(
        F.sum("TotalNetAmount").cast(MONEY_SUM).alias("SalesAmount"),
        F.sum("ReturnNetAmount").cast(MONEY_SUM).alias("ReturnAmount"))
    return s.select("SKProductID", "YearMonth", "SalesAmount", "ReturnAmount",
                    ratio(F.col("ReturnAmount"), F.col("SalesAmount") + F.col("ReturnAmount")).alias("ReturnRate"))


def average_discount_pct(gold: Gold) -> DataFrame:
    d = gold.table("agg_sales_daily").where(F.col("SKDateID") != -1)
    s = d.groupBy(D.key_year_month("SKDateID").alias("YearMonth")).agg(
        F.sum("TotalGrossAmount").cast(MONEY_SUM).alias("Gross"),
        F.sum("TotalDiscountAmount").cast(MONEY_SUM).alias("Discount"))
    return s.select("YearMonth", "Gross", "Discount", ratio(F.col("Discount"), F.col("Gross"), 100.0)
                    .alias("AvgDiscountPct"))


def prescriptions_per_patient(gold: Gold) -> DataFrame:
    s = gold.table("agg_prescription_monthly").groupBy("SKProductID", "YearMonth").agg(
        F.sum("TotalPrescriptionsCnt").cast("long").alias("Prescriptions"),
        F.sum("TotalPatientsCnt").cast("long").alias("Patients"))
    return s.select("SKProductID", "YearMonth", "Prescriptions", "Patients",
                    ratio(F.col("Prescriptions"), F.col("Patients")).alias("PerPatient"))


def period_comparison(gold: Gold) -> DataFrame:
    """Quarterly net sales against the same quarter a year earlier, matched on the calendar."""
    q = gold.table("agg_sales_monthly").groupBy(
        "YearNum", ((F.col("MonthNum") - 1) / 3).cast("int").alias("__q")
    ).agg(F.sum("TotalNetAmount").cast(MONEY_SUM).alias("NetSales")).withColumn("QuarterNum", F.col("__q") + 1)
    prior = q.select((F.col("YearNum") + 1).alias("__py"), F.col("QuarterNum").alias("__pq"),
                     F.col("NetSales").alias("PriorNetSales"))
    j = q.join(prior, (q["YearNum"] == prior["__py"]) & (q["QuarterNum"] == prior["__pq"]), "left")
    return j.select(
        F.col("YearNum").cast("int"), F.col("QuarterNum").cast("int"), "NetSales", "PriorNetSales",
        ratio(F.col("NetSales") - F.col("PriorNetSales"), F.col("PriorNetSales")).alias("YoyChange"),
    )
