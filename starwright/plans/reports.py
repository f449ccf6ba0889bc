"""Analytical reports: questions answered from the gold star or the source tables.

Gold reports group one aggregate and name its keys through a gold dimension.
Source reports deduplicate the raw rows themselves and apply report-time
exclusions, so they do not agree with gold by design (gold keeps every row
and flags it).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions import dates as D
from starwright.functions import quality as Q
from starwright.functions.dates import date_key
from starwright.functions.text import NA, clean_text, rtrimmed, trimmed
from starwright.operators.dedup import dedup_first, latest_version, pick_row
from starwright.operators.drill import drill_across
from starwright.operators.history import as_of_stream
from starwright.plans.gold import MONEY_SUM, Gold
from starwright.plans.measures import ratio
from starwright.plans.static import MOVEMENT_SYNONYMS
from starwright.session import stored
from starwright.sources.erp import SourceTables

REPORT_YEAR = 2025


def _named(df: DataFrame, dim: DataFrame, key: str, dim_key: str, name: str, out: str) -> DataFrame:
    right = dim.select(F.col(dim_key).alias("__k"), F.col(name).alias("__n"))
    return (df.join(right, df[key] == right["__k"], "left")
            .withColumn(out, F.coalesce(F.col("__n"), F.lit(NA))).drop("__k", "__n"))


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (which must break ties); optional rank 1..n."""
    top = df.orderBy(*order).limit(n)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


# ------------------------------------------------------------------ gold reports
def top_products_by_sales(gold: Gold, year: int = REPORT_YEAR, n: int = 10) -> DataFrame:
    s = gold.table("agg_sales_monthly").where(F.col("YearNum") == year)
    s = _named(s, gold.table("gold_dim_product"), "SKProductID", "SKProductID", "ProductName", "ProductName")
    g = s.groupBy("ProductName").agg(F.sum("TotalNetAmount").cast(MONEY_SUM).alias("NetSales"),
                                     F.sum("TotalQty").cast("long").alias("Qty"))
    top = top_n(g, n, [F.col("NetSales").desc_nulls_last(), F.col("ProductName").asc()], "Rank")
    return top.select("Rank", "ProductName", "NetSales", "Qty")


def monthly_sales_trend(gold: Gold, year: int = REPORT_YEAR) -> DataFrame:
    s = gold.table("agg_sales_monthly").where(F.col("YearNum") == year)
    return s.groupBy("YearMonth").agg(
        F.sum("TotalNetAmount").cast(MONEY_SUM).alias("NetSales"),
        F.sum("ReturnNetAmount").cast(MONEY_SUM).alias("ReturnNetAmount"),
    ).orderBy("YearMonth")


def top_returned_products(gold: Gold, year: int = REPORT_YEAR, n: int = 10) -> DataFrame:
    s = gold.table("agg_sales_monthly").where(F.col("YearNum") == year)
    s = _named(s, gold.table("gold_dim_product"), "SKProductID", "SKProductID", "ProductName", "ProductName")
    g = s.groupBy("ProductName").agg(F.sum("ReturnNetAmount").cast(MONEY_SUM).alias("ReturnAmount"),
                                     F.sum("ReturnQty").cast("long").alias("ReturnQty"))
    g = g.where((F.col("ReturnQty") != 0) | (F.col("ReturnAmount") != 0))
    return top_n(g, n, [F.col("ReturnAmount").desc_nulls_last(), F.col("ProductName").asc()])


def visits_by_rep(gold: Gold, year: int = REPORT_YEAR, n: int | None = None) -> DataFrame:
    v = gold.table("agg_visit_monthly").where(F.col("YearNum") == year)
    g = v.groupBy("SKEmployeeID").agg(F.sum("VisitCnt").cast("long").alias("Visits"),
                                      F.sum("TotalSamplesQty").cast("long").alias("Samples"))
    g = _named(g, gold.table("gold_dim_employee"), "SKEmployeeID", "SKEmployeeID", "EmployeeName", "EmployeeName")
    g = g.select("SKEmployeeID", "EmployeeName", "Visits", "Samples")
    if n is not None:
        g = top_n(g, n, [F.col("Visits").desc(), F.col("SKEmployeeID").asc()])
    return g


def writeoffs_by_warehouse(gold: Gold, year: int = REPORT_YEAR) -> DataFrame:
    i = gold.table("agg_inventory_monthly").where(F.col("YearNum") == year)
    g = i.groupBy("SKWarehouseID").agg(F.sum("QtyWriteOff").cast("long").alias("WrittenOff"))
    g = _named(g, gold.table("gold_dim_warehouse"), "SKWarehouseID", "SKWarehouseID", "WarehouseName",
               "WarehouseName")
    return g.select("SKWarehouseID", "WarehouseName", "WrittenOff")


def sales_and_visits_by_product(gold: Gold, year: int = REPORT_YEAR) -> DataFrame:
    p = gold.table("agg_promo_effect_monthly").where(F.col("YearNum") == year)
    p = _named(p, gold.table("gold_dim_product"), "SKProductID", "SKProductID", "ProductName", "ProductName")
    g = p.groupBy("ProductName").agg(
        F.sum("VisitCnt").cast("long").alias("Visits"),
        F.sum("PrescriptionsCnt").cast("long").alias("Prescriptions"),
        F.sum("NetAmount").cast(MONEY_SUM).alias("NetSales"))
    return g.withColumn("SalesPerVisit", ratio(F.col("NetSales"), F.col("Visits")))


def rx_vs_otc_by_quarter(gold: Gold) -> DataFrame:
    s = gold.table("agg_sales_monthly")
    s = _named(s, gold.table("gold_dim_product"), "SKProductID", "SKProductID", "RxOtcType", "RxOtcType")
    return s.groupBy(
        F.col("YearNum").cast("int").alias("YearNum"),
        (((F.col("MonthNum") - 1) / 3).cast("int") + 1).alias("QuarterNum"), "RxOtcType",
    ).agg(F.sum("TotalNetAmount").cast(MONEY_SUM).alias("NetSales"), F.sum("TotalQty").cast("long").alias("Qty"))


def sales_by_region(gold: Gold, month: str = "2025-11") -> DataFrame:
    s = gold.table("agg_sales_monthly").where(F.col("YearMonth") == month)
    return s.groupBy("Region").agg(F.sum("TotalNetAmount").cast(MONEY_SUM).alias("NetSales"))


def samples_by_product(gold: Gold) -> DataFrame:
    v = gold.table("agg_visit_monthly").groupBy("SKProductID").agg(
        F.sum("TotalSamplesQty").cast("long").alias("Samples"))
    v = _named(v, gold.table("gold_dim_product"), "SKProductID", "SKProductID", "ProductName", "ProductName")
    return v.select("SKProductID", "ProductName", "Samples")


def top_prescribing_specialties(gold: Gold, n: int = 5) -> DataFrame:
    g = gold.table("agg_prescription_monthly").groupBy("Specialty").agg(
        F.sum("TotalPrescriptionsCnt").cast("long").alias("Prescriptions"))
    top = top_n(g, n, [F.col("Prescriptions").desc(), F.col("Specialty").asc()], "Rank")
    return top.select("Rank", "Specialty", "Prescriptions")


def adverse_event_summary(gold: Gold) -> DataFrame:
    a = gold.table("agg_adverse_event_monthly")
    serious = F.col("Seriousness").isin("Serious", "Critical")
    return a.groupBy(F.col("YearNum").cast("int").alias("YearNum")).agg(
        F.sum("CaseCnt").cast("long").alias("Cases"),
        F.coalesce(F.sum(F.when(serious, F.col("CaseCnt"))), F.lit(0)).cast("long").alias("SeriousCases"),
        F.sum("FatalCnt").cast("long").alias("FatalCases"),
        F.sum("LogicalErrorCnt").cast("long").alias("LogicalErrors"),
    )


def high_visit_low_sales(gold: Gold, year: int = REPORT_YEAR) -> DataFrame:
    """Products above the mean visits and below the mean net sales of the year.

    The means are one-row aggregates joined back on a constant key: a bounded
    broadcast, not a cross product.
    """
    p = gold.table("agg_promo_effect_monthly").where((F.col("YearNum") == year) & (F.col("SKProductID") != -1))
    per = p.groupBy("SKProductID").agg(F.sum("VisitCnt").cast("long").alias("Visits"),
                                       F.sum("NetAmount").cast(MONEY_SUM).alias("NetSales"))
    means = per.agg(F.avg(F.col("Visits").cast("double")).alias("__mv"),
                    F.avg(F.col("NetSales").cast("double")).alias("__ms")).withColumn("__one", F.lit(1))
    j = per.withColumn("__one", F.lit(1)).join(F.broadcast(means), "__one")
    out = j.where((F.col("Visits") > F.col("__mv")) & (F.col("NetSales").cast("double") < F.col("__ms")))
    out = _named(out, gold.table("gold_dim_product"), "SKProductID", "SKProductID", "ProductName", "ProductName")
    return out.select("SKProductID", "ProductName", "Visits", "NetSales")


def trailing_12_months(gold: Gold, as_of: _dt.date = _dt.date(2025, 12, 31)) -> DataFrame:
    last = as_of.replace(day=1)
    months = last.year * 12 + last.month - 1 - 11
    first = _dt.date(months // 12, months % 12 + 1, 1)
    s = gold.table("agg_sales_monthly").where(F.col("MonthStartDate").between(F.lit(first), F.lit(last)))
    return s.agg(
        F.sum("TotalNetAmount").cast(MONEY_SUM).alias("NetSales"),
        F.sum("TotalQty").cast("long").alias("Qty"),
        F.sum("OrderLineCnt").cast("long").alias("OrderLines"),
    ).select(F.lit(first.strftime("%Y-%m")).alias("FromMonth"), F.lit(last.strftime("%Y-%m")).alias("ToMonth"),
             "NetSales", "Qty", "OrderLines")


def unknown_member_share(gold: Gold) -> DataFrame:
    d = gold.table("agg_sales_daily")
    keys = {"date": "SKDateID", "product": "SKProductID", "client": "SKClientAccountID",
            "employee": "SKEmployeeID", "warehouse": "SKWarehouseID"}
    agg = d.agg(F.sum("TotalNetAmount").alias("__total"),
                *[F.sum(F.when(F.col(k) == -1, F.col("TotalNetAmount"))).alias(f"__u_{n}") for n, k in keys.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("Dimension"), F.col(f"__u_{n}").alias("u")) for n in keys])
    out = agg.select(F.col("__total"), F.explode(rows).alias("r"))
    unknown = F.coalesce(F.col("r.u"), F.lit(0)).cast(MONEY_SUM)
    total = F.coalesce(F.col("__total"), F.lit(0)).cast(MONEY_SUM)
    return out.select(F.col("r.Dimension").alias("Dimension"), unknown.alias("UnknownAmount"),
                      total.alias("TotalAmount"), ratio(unknown, total).alias("Share"))


# ---------------------------------------------------------------- source reports
REPORT_FROM = _dt.date(2023, 1, 1)
REPORT_TO = _dt.date(2025, 12, 31)


def product_region_month_360(src: SourceTables, date_from: _dt.date = REPORT_FROM,
                             date_to: _dt.date = REPORT_TO) -> DataFrame:
    """Sales, stock flow, promotion, prescriptions and cases per month x product x region.

    Each fact is deduplicated, filtered by the report rules, reduced to the
    grain on its own (so the hot customer or warehouse is combined map-side)
    and the five results are aligned with one union + aggregation.
    """
    def in_period(c: str) -> Column:
        d = F.to_date(F.col(c))
        return d.between(F.lit(date_from), F.lit(date_to))

    def month(c: str) -> Column:
        return F.trunc(F.to_date(F.col(c)), "month").alias("Month")

    cust = latest_version(src["customers"], "customer_id").select(
        F.col("customer_id").alias("__cid"), F.col("region").alias("__creg"))
    wh = latest_version(src["warehouses"], "warehouse_id").select(
        F.col("warehouse_id").alias("__wid"), F.col("region").alias("__wreg"))
    doc = latest_version(src["doctors"], "doctor_id").select(
        F.col("doctor_id").alias("__did"), F.col("region").alias("__dreg"))

    sales = dedup_first(src["sales_orders"], "order_line_id").where(Q.report_valid_sales(date_from, date_to))
    sales = sales.join(cust, sales["customer_id"] == cust["__cid"], "left")
    s = sales.groupBy(month("order_date"), F.col("__creg").alias("Region"), F.col("product_id").alias("ProductId")).agg(
        F.count(F.lit(1)).alias("OrderLines"), F.count_distinct("customer_id").alias("Customers"),
        F.sum("quantity").alias("Units"), F.sum("line_amount").alias("Revenue"))

    mv = dedup_first(src["inventory_movements"], "movement_id").where(Q.report_valid_movements(date_from, date_to))
    mv = mv.join(wh, mv["warehouse_id"] == wh["__wid"], "left")
    t = rtrimmed("movement_type")
    sign = (F.when(t.isin(*MOVEMENT_SYNONYMS["IN"]), 1)
            .when(t.isin(*MOVEMENT_SYNONYMS["OUT"], *MOVEMENT_SYNONYMS["WRITEOFF"]), -1).otherwise(0))
    m = mv.groupBy(month("movement_date"), F.col("__wreg").alias("Region"), F.col("product_id").alias("ProductId")).agg(
        F.sum(F.col("quantity") * sign).alias("NetQtyMoved"),
        F.sum(F.when(t.isin(*MOVEMENT_SYNONYMS["WRITEOFF"]), F.col("quantity")).otherwise(0)).alias("WriteoffQty"))

    vis = dedup_first(src["doctor_visits"], "visit_id").where(in_period("visit_date"))
    vis = vis.join(doc, vis["doctor_id"] == doc["__did"], "left")
    v = vis.groupBy(month("visit_date"), F.col("__dreg").alias("Region"), F.col("product_id").alias("ProductId")).agg(
        F.count(F.lit(1)).alias("Activities"), F.count_distinct("doctor_id").alias("DoctorsCovered"),
        F.sum("samples_qty").alias("Samples"))

    rx = dedup_first(src["prescriptions"], "prescription_id").where(in_period("prescription_date"))
    rx = rx.join(doc, rx["doctor_id"] == doc["__did"], "left")
    r = rx.groupBy(month("prescription_date"), F.col("__dreg").alias("Region"),
                   F.col("product_id").alias("ProductId")).agg(
        F.sum("prescriptions_count").alias("RxCount"), F.sum("patients_count").alias("Patients"))

    ae = pick_row(src["adverse_events"], "ae_id", [F.coalesce(F.col("case_version").cast("int"), F.lit(-1)), "row_id"],
                  highest=True).where(in_period("report_date"))
    a = ae.groupBy(month("report_date"), F.col("region").alias("Region"), F.col("product_id").alias("ProductId")).agg(
        F.count(F.lit(1)).alias("AeCases"),
        F.count_if(rtrimmed("seriousness").isin("Serious", "Critical")).alias("AeSerious"))

    grain = ["Month", "Region", "ProductId"]
    aligned = drill_across([
        (s, {c: c for c in ("OrderLines", "Customers", "Units", "Revenue")}),
        (m, {c: c for c in ("NetQtyMoved", "WriteoffQty")}),
        (v, {c: c for c in ("Activities", "DoctorsCovered", "Samples")}),
        (r, {c: c for c in ("RxCount", "Patients")}),
        (a, {c: c for c in ("AeCases", "AeSerious")}),
    ], grain)
    prod = latest_version(src["products"], "product_id").select(
        F.col("product_id").alias("__pid"), F.col("brand_name").alias("Brand"), F.col("inn").alias("Inn"),
        F.col("atc_code").alias("AtcCode"), F.col("rx_otc").alias("RxOtc"), F.col("manufacturer").alias("Manufacturer"))
    out = aligned.join(prod, aligned["ProductId"] == prod["__pid"], "left")
    revenue = F.round(F.col("Revenue"), 2).cast("decimal(18,2)")
    return out.select(
        "Month", "Region", "ProductId", "Brand", "Inn", "AtcCode", "RxOtc", "Manufacturer",
        *[F.col(c).cast("long").alias(c) for c in ("OrderLines", "Customers", "Units")],
        revenue.alias("Revenue"),
        *[F.col(c).cast("long").alias(c) for c in ("NetQtyMoved", "WriteoffQty", "Activities", "DoctorsCovered",
                                                   "Samples", "RxCount", "Patients", "AeCases", "AeSerious")],
        _ratio2(F.col("Revenue"), F.col("Activities")).alias("RevenuePerActivity"),
        _ratio2(F.col("RxCount"), F.col("DoctorsCovered")).alias("RxPerCoveredDoctor"),
    ).orderBy(F.col("Month"), F.col("Revenue").desc())


def _ratio2(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 2 decimals; NULL for a zero divisor."""
    # Operands of so many digits leave the quotient 17 decimals, so that it is rounded only once.
    q = F.try_divide(num.cast("decimal(22,4)"), F.nullif(den, F.lit(0)).cast("decimal(12,0)"))
    return F.round(q, 2).cast("decimal(18,2)")


def doctor_360(src: SourceTables, n: int = 50) -> DataFrame:
    """Top target doctor x visiting rep pairs by prescriptions per visit."""
    docs = latest_version(src["doctors"], "doctor_id").where(F.col("target_flag"))
    vis = dedup_first(src["doctor_visits"], "visit_id").where(Q.report_valid_duration())
    per_rep = vis.groupBy("doctor_id", "employee_id").agg(
        F.count(F.lit(1)).alias("Visits"), F.sum("duration_min").alias("Minutes"),
        F.sum("samples_qty").alias("Samples"), F.max("visit_date").alias("LastVisit"))
    rx = dedup_first(src["prescriptions"], "prescription_id").groupBy("doctor_id").agg(
        F.sum("prescriptions_count").alias("RxTotal"), F.count_distinct("product_id").alias("ProductsPrescribed"))
    ae = pick_row(src["adverse_events"], "ae_id", [F.coalesce(F.col("case_version").cast("int"), F.lit(-1)), "row_id"],
                  highest=True)
    ae = ae.groupBy(F.col("reporter_doctor_id").alias("doctor_id")).agg(
        F.count(F.lit(1)).alias("AeReported"),
        F.count_if(rtrimmed("seriousness").isin("Serious", "Critical")).alias("AeSerious"))
    emp = latest_version(src["employees"], "employee_id")
    rep = emp.select(F.col("employee_id").alias("__eid"), F.col("full_name").alias("RepName"),
                     F.col("territory").alias("Territory"), F.col("manager_id").alias("__mid"))
    mgr = emp.select(F.col("employee_id").alias("__mgr"), F.col("full_name").alias("ManagerName"))
    j = docs.join(per_rep, "doctor_id", "inner").join(rx, "doctor_id", "left").join(ae, "doctor_id", "left")
    j = j.join(rep, j["employee_id"] == rep["__eid"], "left").join(mgr, F.col("__mid") == mgr["__mgr"], "left")
    rx_total = F.coalesce(F.col("RxTotal"), F.lit(0)).cast("long")
    out = j.select(
        F.col("doctor_id").alias("DoctorId"),
        F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")).alias("DoctorName"),
        F.col("specialty").alias("Specialty"), F.col("segment").alias("Segment"),
        F.col("region").alias("Region"), F.col("city").alias("City"),
        F.col("employee_id").alias("RepId"), "RepName", "ManagerName", "Territory",
        F.col("Visits").cast("long"), F.col("Minutes").cast("long"), F.col("Samples").cast("long"),
        "LastVisit", rx_total.alias("RxTotal"),
        F.coalesce(F.col("ProductsPrescribed"), F.lit(0)).cast("long").alias("ProductsPrescribed"),
        F.coalesce(F.col("AeReported"), F.lit(0)).cast("long").alias("AeReported"),
        F.coalesce(F.col("AeSerious"), F.lit(0)).cast("long").alias("AeSerious"),
        F.round(F.try_divide(rx_total.cast("decimal(20,4)"), F.col("Visits").cast("decimal(20,0)")), 2)
        .cast("decimal(10,2)").alias("RxPerVisit"),
    )
    order = [F.col("RxPerVisit").desc_nulls_last(), F.col("Visits").desc(), F.col("DoctorId").asc(),
             F.col("RepId").asc_nulls_first()]
    return out.orderBy(*order).limit(n)


def sales_by_month_brand(src: SourceTables) -> DataFrame:
    """Units and net amount per month and current brand (inner joins to known product and date)."""
    s = dedup_first(src["sales_orders"], "order_line_id").where(F.col("order_date").isNotNull())
    p = latest_version(src["products"], "product_id").select(F.col("product_id").alias("__p"),
                                                             F.col("brand_name").alias("Brand"))
    j = s.join(p, s["product_id"] == p["__p"], "inner")
    return j.groupBy(
        (F.year("order_date") * 100 + F.month("order_date")).cast("int").alias("YearMonth"), "Brand"
    ).agg(F.sum("quantity").cast("long").alias("Units"), F.sum("line_amount").cast(MONEY_SUM).alias("NetAmount"))


def plan_attainment(src: SourceTables) -> DataFrame:
    """Actual net sales against the plan per rep and month, driven by the plan."""
    plans = latest_version(src["sales_plans"], ["plan_month", "employee_id", "product_id"])
    planned = plans.groupBy(F.date_format("plan_month", "yyyy-MM").alias("YearMonth"),
                            F.col("employee_id").alias("EmployeeId")).agg(
        F.sum("planned_amount").cast(MONEY_SUM).alias("PlannedAmount"))
    sales = dedup_first(src["sales_orders"], "order_line_id").where(F.col("order_date").isNotNull())
    actual = sales.groupBy(F.date_format("order_date", "yyyy-MM").alias("YearMonth"),
                           F.col("employee_id").alias("EmployeeId")).agg(
        F.sum("line_amount").cast(MONEY_SUM).alias("ActualAmount"), F.count(F.lit(1)).alias("__lines"))
    emp = latest_version(src["employees"], "employee_id").select(
        F.col("employee_id").alias("EmployeeId"), F.col("full_name").alias("EmployeeName"))
    j = planned.join(emp, "EmployeeId", "inner").join(actual, ["YearMonth", "EmployeeId"], "left")
    pct = F.when((F.col("PlannedAmount") > 0) & F.col("__lines").isNotNull(),
                 F.round(F.col("ActualAmount").cast("decimal(20,4)") * F.lit(100) / F.col("PlannedAmount").cast("decimal(18,4)"), 1))
    return j.select("YearMonth", "EmployeeId", "EmployeeName", "PlannedAmount", "ActualAmount",
                    pct.cast("decimal(10,1)").alias("AttainmentPct"))


def call_plan_execution(src: SourceTables) -> DataFrame:
    """Planned against completed doctor visits per rep and month, driven by the call plan."""
    t = latest_version(src["visit_targets"], ["target_month", "employee_id", "doctor_id"])
    planned = t.groupBy(F.date_format("target_month", "yyyy-MM").alias("YearMonth"),
                        F.col("employee_id").alias("EmployeeId")).agg(
        F.coalesce(F.sum("planned_visits"), F.lit(0)).cast("long").alias("PlannedVisits"))
    v = dedup_first(src["doctor_visits"], "visit_id").where(
        F.col("visit_date").isNotNull() & F.col("duration_min").isNotNull())
    done = v.groupBy(F.date_format("visit_date", "yyyy-MM").alias("YearMonth"),
                     F.col("employee_id").alias("EmployeeId")).agg(F.count(F.lit(1)).alias("CompletedVisits"))
    emp = latest_version(src["employees"], "employee_id").select(
        F.col("employee_id").alias("EmployeeId"), F.col("full_name").alias("EmployeeName"))
    j = planned.join(emp, "EmployeeId", "inner").join(done, ["YearMonth", "EmployeeId"], "left")
    completed = F.coalesce(F.col("CompletedVisits"), F.lit(0)).cast("long")
    pct = F.when(F.col("PlannedVisits") != 0,
                 F.round(completed.cast("decimal(20,0)") * F.lit(100) / F.col("PlannedVisits").cast("decimal(20,0)"), 1))
    return j.select("YearMonth", "EmployeeId", "EmployeeName", "PlannedVisits", completed.alias("CompletedVisits"),
                    pct.cast("decimal(10,1)").alias("ExecutionPct"))


def latest_stock_position(src: SourceTables) -> DataFrame:
    """Stock on hand and value per warehouse and product at the latest month-end.

    A balance at a month-end is the sum of every signed movement up to it; at
    the latest month-end that is simply the sum of all movements, so one
    aggregation per warehouse x product gives it, and the snapshot date is a
    one-row maximum.
    """
    m = dedup_first(src["inventory_movements"], "movement_id").where(
        F.col("movement_date").isNotNull() & F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull())
    t = trimmed("movement_type")
    sign = (F.when(t.isin(*MOVEMENT_SYNONYMS["IN"]), 1)
            .when(t.isin(*MOVEMENT_SYNONYMS["OUT"], *MOVEMENT_SYNONYMS["WRITEOFF"]), -1).otherwise(0))
    bal = m.groupBy(F.col("warehouse_id").alias("WarehouseId"), F.col("product_id").alias("ProductId")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0)) * sign).cast("long").alias("QtyOnHand"),
        F.max("movement_date").alias("__last"))
    snap = bal.agg(F.last_day(F.max("__last")).alias("SnapshotDate")).withColumn("__one", F.lit(1))
    price = latest_version(src["products"], "product_id").select(F.col("product_id").alias("__p"),
                                                                 F.col("base_price_uah").alias("__price"))
    j = bal.withColumn("__one", F.lit(1)).join(F.broadcast(snap), "__one").join(
        price, F.col("ProductId") == price["__p"], "left")
    return j.select(
        "SnapshotDate", "WarehouseId", "ProductId", "QtyOnHand",
        (F.col("QtyOnHand").cast("decimal(20,0)") * F.col("__price")).cast(MONEY_SUM).alias("StockValue"),
    ).orderBy(F.col("StockValue").desc_nulls_last())


def visit_mix(src: SourceTables) -> DataFrame:
    v = dedup_first(src["doctor_visits"], "visit_id")
    typ = F.coalesce(F.nullif(F.trim("activity_type"), F.lit("")), F.lit(NA))
    v = v.select(
        F.when(typ.isin("RoundTable", "Symposium"), "Group").otherwise("Individual").alias("Category"),
        F.when(typ == "EDetailing", "Remote").otherwise("Field").alias("Channel"),
        typ.alias("Type"), "duration_min")
    return v.groupBy("Category", "Channel", "Type").agg(
        F.count(F.lit(1)).alias("Visits"), F.count("duration_min").alias("Completed"),
        F.avg(F.col("duration_min").cast("double")).alias("AvgDurationMin"))



def sales_quality_flags(silver) -> DataFrame:
    """Quality flags of the sales fact per order month: how many lines carry each defect.

    Lines are flagged, never dropped, in silver; this report counts the flags
    per month ('N/A' for lines without a valid order date) and the share of
    lines with at least one of them.
    """
    f = silver.table("fct_sales")
    month = F.when(F.col("OrderDateKey") == -1, F.lit(NA)).otherwise(D.key_year_month("OrderDateKey"))
    checks = {
        "AmountInconsistent": ~F.col("IsAmountConsistent"),
        "PeriodOutOfRange": F.col("IsPeriodOutOfRange"),
        "SrcDuplicates": F.col("IsSrcDuplicate"),
        "ForeignCurrency": F.col("CurrencyKey") != 1,
        "UnknownStatus": F.col("OrderStatusKey") == -1,
        "UnknownClient": F.col("ClientMapKey") == -1,
        "UnknownProduct": F.col("ProductMapKey") == -1,
        "UnknownRep": F.col("EmployeeMapKey") == -1,
        "UnknownWarehouse": F.col("WarehouseMapKey") == -1,
    }
    any_flag = None
    for c in checks.values():
        any_flag = c if any_flag is None else any_flag | c
    out = f.groupBy(month.alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("Lines"),
        *[F.count_if(c).alias(n) for n, c in checks.items()],
        F.count_if(any_flag).alias("__flagged"),
    )
    return out.select("YearMonth", "Lines", *checks, ratio(F.col("__flagged"), F.col("Lines")).alias("FlaggedShare"))


def territory_sales_restated(src: SourceTables) -> DataFrame:
    """Net sales by month and territory: by the rep's territory on the order date, and by the present one.

    Lines are summed by rep and day before the rep's history is looked up.
    """
    lines = dedup_first(src["sales_orders"].withColumn("order_line_id", trimmed("order_line_id")), "order_line_id")
    returned = F.coalesce(rtrimmed("status") == "RETURN", F.lit(False))
    daily = lines.where((date_key("order_date") != -1) & ~returned).groupBy(trimmed("employee_id").alias("Rep"), "order_date").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("line_amount").alias("Net")
    )
    employees = src["employees"].select(trimmed("employee_id").alias("Rep"), "updated_at", "row_id", clean_text("territory", NA).alias("Then"))
    versions = latest_version(employees, ["Rep", "updated_at"])
    latest = versions.groupBy("Rep").agg(F.max_by("Then", "updated_at").alias("Now"))
    credited = as_of_stream(stored(daily, "sales-by-rep"), versions, "Rep", "order_date", "updated_at", ["Then"]).join(latest, "Rep", "left")
    blank = F.coalesce(F.col("Rep") == "", F.lit(True))
    both = F.array(*[F.struct(F.when(blank, NA).otherwise(F.coalesce(c, F.lit(NA))).alias("Territory"), F.lit(c).alias("_credit")) for c in ("Then", "Now")])
    rows = credited.select(F.date_format("order_date", "yyyy-MM").alias("YearMonth"), "Lines", "Net", F.inline(both))
    sums = [
        F.coalesce(F.sum(F.when(F.col("_credit") == when, F.col(of))), F.lit(0)).cast(kind).alias(f"{of}{when}")
        for when in ("Then", "Now") for of, kind in (("Lines", "long"), ("Net", MONEY_SUM))
    ]
    return rows.groupBy("YearMonth", "Territory").agg(*sums)
