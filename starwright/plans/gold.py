"""The gold layer: a current-state reporting star built from silver.

Gold dimensions take current silver rows (the unknown member included) and
replace foreign keys by names. Aggregates follow each fact's map key to the
golden member (two-hop key) and group. Monthly aggregates drop facts without
a valid date; the daily one keeps them. No aggregate filters on quality flags.
``SK<X>ID`` columns here carry the silver *durable* keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import dates as D
from starwright.functions.text import NA
from starwright.operators.drill import drill_across
from starwright.plans.silver import Silver
from starwright.plans.static import calendar

MONEY_SUM = "decimal(38,4)"

GOLD_DIMENSIONS = ("gold_dim_date", "gold_dim_product", "gold_dim_client_account", "gold_dim_doctor",
                   "gold_dim_employee", "gold_dim_warehouse")
GOLD_AGGREGATES = ("agg_sales_daily", "agg_sales_monthly", "agg_visit_monthly", "agg_prescription_monthly",
                   "agg_inventory_monthly", "agg_adverse_event_monthly")
GOLD_PROMO = ("agg_promo_effect_monthly",)
GOLD_LEVELS = {1: GOLD_DIMENSIONS, 2: GOLD_AGGREGATES, 3: GOLD_PROMO}


# Inputs read by each gold table's builder.
GOLD_DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "gold_dim_date": ("fct_sales", "fct_inventory_movement", "fct_visit", "fct_prescription", "fct_adverse_event"),
    "gold_dim_product": ("dim_product", "dim_manufacturer"),
    "gold_dim_client_account": ("dim_client_account", "dim_chain", "dim_legal_entity", "dim_region", "dim_city"),
    "gold_dim_doctor": ("dim_doctor", "dim_specialty", "dim_lpu", "dim_region", "dim_city"),
    "gold_dim_employee": ("dim_employee", "dim_territory"),
    "gold_dim_warehouse": ("dim_warehouse", "dim_client_account", "dim_region", "dim_city"),
    "agg_sales_daily": ("fct_sales", "ref_product", "ref_client_account", "ref_employee", "ref_warehouse"),
    "agg_sales_monthly": ("fct_sales", "ref_product", "ref_client_account", "ref_employee", "ref_warehouse",
                          "gold_dim_client_account"),
    "agg_visit_monthly": ("fct_visit", "ref_employee", "ref_product", "ref_doctor", "gold_dim_doctor",
                          "dim_activity_type"),
    "agg_prescription_monthly": ("fct_prescription", "ref_product", "ref_doctor", "gold_dim_doctor"),
    "agg_inventory_monthly": ("fct_inventory_movement", "ref_warehouse", "ref_product", "ref_movement_type"),
    "agg_adverse_event_monthly": ("fct_adverse_event", "ref_product", "dim_ae_seriousness", "dim_region",
                                  "dim_ae_outcome"),
    "agg_promo_effect_monthly": ("agg_visit_monthly", "agg_prescription_monthly", "agg_sales_monthly"),
}


def _lazy(name: str, df: DataFrame) -> DataFrame:
    """Gold tables of a query are plain plans over the stored silver tables."""
    return df


def _name_of(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, name_col: str, out: str) -> DataFrame:
    """Replace a key by the looked-up name; 'N/A' when the key is -1 or unmatched."""
    right = lookup.select(F.col(lookup_key).alias(f"__k_{out}"), F.col(name_col).alias(f"__n_{out}"))
    return (
        df.join(right, df[key] == right[f"__k_{out}"], "left")
        .withColumn(out, F.when(F.col(key) == -1, F.lit(NA)).otherwise(F.coalesce(F.col(f"__n_{out}"), F.lit(NA))))
        .drop(f"__k_{out}", f"__n_{out}")
    )


def _sum0(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0))


def _by_month(rows: DataFrame, date_key: str, by: Sequence[str | F.Column], *measures: F.Column) -> DataFrame:
    """Measures by month of a yyyymmdd key and by further columns.

    Rows are grouped by the month's number; its columns are made once for each group.
    """
    groups = rows.groupBy((F.col(date_key) / 100).cast("int").alias("__month"), *by).agg(*measures)
    return groups.select(*D.month_columns(D.key_to_date(F.col("__month") * 100 + 1)), *groups.columns[1:])


class Gold:
    """Builds gold tables from a :class:`Silver` model."""

    def __init__(self, silver: Silver, keep: Callable[[str, DataFrame], DataFrame] | None = None):
        self.silver = silver
        self.spark = silver.spark
        self.keep = keep or _lazy
        self._tables: dict[str, DataFrame] = {}

    def silver_inputs(self, name: str) -> set[str]:
        """Silver tables a gold table reads, directly or through other gold tables."""
        out: set[str] = set()
        stack = list(GOLD_DEPENDS_ON.get(name, ()))
        while stack:
            n = stack.pop()
            if n in GOLD_DEPENDS_ON:
                stack.extend(GOLD_DEPENDS_ON[n])
            else:
                out.add(n)
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            # Build every silver table this gold table needs up front, so independent ones run together.
            self.silver.prepare(sorted(self.silver_inputs(name)))
            self._tables[name] = self.keep(name, getattr(self, name)())
        return self._tables[name]

    # ---------------------------------------------------------------- helpers
    def member_key(self, df: DataFrame, ref: str, map_col: str, member: str, out: str) -> DataFrame:
        """Second hop: map key -> durable key of the golden member (-1 when unresolved)."""
        m = self.silver.current(ref).select(F.col("MapKey").alias(f"__m_{out}"), F.col(member).alias(f"__v_{out}"))
        return (
            df.join(m, df[map_col] == m[f"__m_{out}"], "left")
            .withColumn(out, F.coalesce(F.col(f"__v_{out}"), F.lit(-1)).cast("long"))
            .drop(f"__m_{out}", f"__v_{out}")
        )

    def calendar_dimension(self) -> DataFrame:
        """Day calendar with the number of fact rows dated each day."""
        s = self.silver
        keys = (s.table("fct_sales").select(F.col("OrderDateKey").alias("DateKey"))
                .unionByName(s.table("fct_inventory_movement").select("DateKey"))
                .unionByName(s.table("fct_visit").select("DateKey"))
                .unionByName(s.table("fct_prescription").select("DateKey"))
                .unionByName(s.table("fct_adverse_event").select(F.col("ReportDateKey").alias("DateKey"))))
        counts = keys.groupBy("DateKey").agg(F.count(F.lit(1)).alias("FactRows"))
        cal = calendar(self.spark)
        return (cal.join(counts, "DateKey", "left")
                .withColumn("FactRows", F.coalesce(F.col("FactRows"), F.lit(0)).cast("long")))

    # ------------------------------------------------------------- dimensions
    def gold_dim_date(self) -> DataFrame:
        c = self.calendar_dimension()
        return c.select(
            F.col("DateKey").alias("SKDateID"),
            F.col("DateValue").alias("CalendarDate"),
            "DayOfMonth", "MonthNum", "MonthName", "QuarterNum", "YearNum",
            F.when(F.col("DateKey") == -1, F.lit(NA)).otherwise(D.year_month("DateValue")).alias("YearMonth"),
            "FiscalYear", "FiscalQuarter", "FactRows",
        )

    def gold_dim_product(self) -> DataFrame:
        s = self.silver
        p = s.published("dim_product")
        p = _name_of(p, s.static("atc_class"), "AtcClassKey", "Key", "Name", "AtcClass")
        p = _name_of(p, s.current("dim_manufacturer"), "ManufacturerKey", "ManufacturerKey", "Name", "Manufacturer")
        return p.select(
            F.col("ProductKey").alias("SKProductID"), "Id", F.col("Name").alias("ProductName"), "SkuCode", "Inn",
            "AtcCode", "AtcClass", F.col("Form").alias("ReleaseForm"), "Dosage", "Manufacturer",
            F.col("RxOtc").alias("RxOtcType"), F.col("BasePriceUah").alias("BasePriceUAH"), "IsActive",
        )

    def gold_dim_client_account(self) -> DataFrame:
        s = self.silver
        c = s.published("dim_client_account")
        c = _name_of(c, s.current("dim_chain"), "ChainKey", "ChainKey", "Name", "Chain")
        le = s.current("dim_legal_entity")
        c = _name_of(c, le, "LegalEntityKey", "LegalEntityKey", "Name", "LegalEntityName")
        c = _name_of(c, le, "LegalEntityKey", "LegalEntityKey", "Id", "EDRPOU")
        c = _name_of(c, s.current("dim_region"), "RegionKey", "RegionKey", "Name", "Region")
        c = _name_of(c, s.current("dim_city"), "CityKey", "CityKey", "Name", "City")
        return c.select(
            F.col("ClientAccountKey").alias("SKClientAccountID"), "Id", F.col("Name").alias("AccountName"),
            F.col("CustomerType").alias("AccountType"), "Chain", "LegalEntityName", "EDRPOU", "Region", "City",
            "IsActive", "SrcDuplicateCnt",
        )

    def gold_dim_doctor(self) -> DataFrame:
        s = self.silver
        d = s.published("dim_doctor")
        d = _name_of(d, s.current("dim_specialty"), "SpecialtyKey", "SpecialtyKey", "Name", "Specialty")
        d = _name_of(d, s.current("dim_lpu"), "LpuKey", "LpuKey", "Name", "Lpu")
        d = _name_of(d, s.current("dim_region"), "RegionKey", "RegionKey", "Name", "Region")
        d = _name_of(d, s.current("dim_city"), "CityKey", "CityKey", "Name", "City")
        return d.select(
            F.col("DoctorKey").alias("SKDoctorID"), "Id", F.col("FullName").alias("DoctorName"), "Specialty", "Lpu",
            "Region", "City", "Segment", F.col("TargetFlag").alias("IsTarget"),
        )

    def gold_dim_employee(self) -> DataFrame:
        s = self.silver
        e = s.published("dim_employee")
        e = _name_of(e, s.current("dim_territory"), "TerritoryKey", "TerritoryKey", "Name", "Territory")
        managers = s.current("dim_employee").where(F.col("EmployeeKey") != -1)
        e = _name_of(e, managers, "ManagerKey", "EmployeeKey", "FullName", "ManagerName")
        return e.select(
            F.col("EmployeeKey").alias("SKEmployeeID"), "Id", F.col("FullName").alias("EmployeeName"),
            F.col("Role").alias("EmployeeRole"), "Territory", F.col("Line").alias("ProductLine"), "ManagerName",
            "HireDate", "IsActive",
        )

    def gold_dim_warehouse(self) -> DataFrame:
        s = self.silver
        w = s.published("dim_warehouse")
        w = _name_of(w, s.current("dim_client_account"), "OwnerClientAccountKey", "ClientAccountKey", "Name",
                     "OwnerAccountName")
        w = _name_of(w, s.current("dim_region"), "RegionKey", "RegionKey", "Name", "Region")
        w = _name_of(w, s.current("dim_city"), "CityKey", "CityKey", "Name", "City")
        return w.select(
            F.col("WarehouseKey").alias("SKWarehouseID"), "Id", F.col("Name").alias("WarehouseName"),
            F.col("Code").alias("WarehouseCode"), "WarehouseType", "OwnerAccountName", "Region", "City",
        )

    # ------------------------------------------------------------- aggregates
    def sales_with_members(self) -> DataFrame:
        """fct_sales with the four golden member keys resolved."""
        f = self.silver.table("fct_sales")
        f = self.member_key(f, "ref_product", "ProductMapKey", "ProductKey", "SKProductID")
        f = self.member_key(f, "ref_client_account", "ClientMapKey", "ClientAccountKey", "SKClientAccountID")
        f = self.member_key(f, "ref_employee", "EmployeeMapKey", "EmployeeKey", "SKEmployeeID")
        return self.member_key(f, "ref_warehouse", "WarehouseMapKey", "WarehouseKey", "SKWarehouseID")

    def agg_sales_daily(self) -> DataFrame:
        s = self.silver
        f = self.sales_with_members()
        f = _name_of(f, F.broadcast(s.static("order_status")), "OrderStatusKey", "Key", "Name", "OrderStatus")
        f = _name_of(f, F.broadcast(s.static("currency")), "CurrencyKey", "Key", "Name", "Currency")
        return f.groupBy(
            F.col("OrderDateKey").alias("SKDateID"), "SKProductID", "SKClientAccountID", "SKEmployeeID",
            "SKWarehouseID", "OrderStatus", "Currency",
        ).agg(
            F.count(F.lit(1)).alias("OrderLineCnt"),
            F.sum("Qty").cast("long").alias("TotalQty"),
            F.sum("GrossAmount").cast(MONEY_SUM).alias("TotalGrossAmount"),
            F.sum("DiscountAmount").cast(MONEY_SUM).alias("TotalDiscountAmount"),
            F.sum("NetAmount").cast(MONEY_SUM).alias("TotalNetAmount"),
        )

    def agg_sales_monthly(self) -> DataFrame:
        f = self.sales_with_members().where(F.col("OrderDateKey") != -1)
        clients = self.table("gold_dim_client_account").select(
            F.col("SKClientAccountID").alias("__c"), F.col("Region").alias("__reg"), F.col("AccountType").alias("__at"))
        f = f.join(clients, f["SKClientAccountID"] == clients["__c"], "left")
        ret = F.col("IsReturn")
        region, account_type = F.coalesce("__reg", F.lit(NA)).alias("Region"), F.coalesce("__at", F.lit(NA)).alias("AccountType")
        return _by_month(
            f, "OrderDateKey", ["SKProductID", "SKEmployeeID", region, account_type],
            F.count(F.lit(1)).alias("OrderLineCnt"),
            F.count_distinct("SKClientAccountID").alias("ClientAccountCnt"),
            _sum0(F.when(~ret, F.col("Qty"))).cast("long").alias("TotalQty"),
            _sum0(F.when(~ret, F.col("NetAmount"))).cast(MONEY_SUM).alias("TotalNetAmount"),
            _sum0(F.when(ret, F.col("Qty"))).cast("long").alias("ReturnQty"),
            _sum0(F.when(ret, F.col("NetAmount"))).cast(MONEY_SUM).alias("ReturnNetAmount"),
        )

    def _doctor_attrs(self, f: DataFrame, map_col: str) -> DataFrame:
        f = self.member_key(f, "ref_doctor", map_col, "DoctorKey", "__doc")
        docs = self.table("gold_dim_doctor").select(
            F.col("SKDoctorID").alias("__d"), F.col("Specialty").alias("__spec"), F.col("Region").alias("__dreg"))
        f = f.join(docs, f["__doc"] == docs["__d"], "left")
        return (f.withColumn("Specialty", F.coalesce(F.col("__spec"), F.lit(NA)))
                .withColumn("Region", F.coalesce(F.col("__dreg"), F.lit(NA))))

    def agg_visit_monthly(self) -> DataFrame:
        s = self.silver
        f = s.table("fct_visit").where(F.col("DateKey") != -1)
        f = self.member_key(f, "ref_employee", "EmployeeMapKey", "EmployeeKey", "SKEmployeeID")
        f = self.member_key(f, "ref_product", "ProductMapKey", "ProductKey", "SKProductID")
        f = self._doctor_attrs(f, "DoctorMapKey")
        f = _name_of(f, s.current("dim_activity_type"), "ActivityTypeKey", "ActivityTypeKey", "Name", "ActivityType")
        return _by_month(
            f, "DateKey", ["SKEmployeeID", "SKProductID", "Specialty", "ActivityType", "Region"],
            _sum0("VisitCnt").cast("long").alias("VisitCnt"),
            F.count_distinct("__doc").alias("DoctorCnt"),
            _sum0("DurationMin").cast("long").alias("TotalDurationMin"),
            _sum0("SamplesQty").cast("long").alias("TotalSamplesQty"),
        )

    def agg_prescription_monthly(self) -> DataFrame:
        f = self.silver.table("fct_prescription").where(F.col("DateKey") != -1)
        f = self.member_key(f, "ref_product", "ProductMapKey", "ProductKey", "SKProductID")
        f = self._doctor_attrs(f, "DoctorMapKey")
        return _by_month(
            f, "DateKey", ["SKProductID", "Specialty", "Region"],
            F.count_distinct("__doc").alias("DoctorCnt"),
            _sum0("PatientsCnt").cast("long").alias("TotalPatientsCnt"),
            _sum0("PrescriptionsCnt").cast("long").alias("TotalPrescriptionsCnt"),
        )

    def agg_inventory_monthly(self) -> DataFrame:
        s = self.silver
        f = s.table("fct_inventory_movement").where(F.col("DateKey") != -1)
        f = self.member_key(f, "ref_warehouse", "WarehouseMapKey", "WarehouseKey", "SKWarehouseID")
        f = self.member_key(f, "ref_product", "ProductMapKey", "ProductKey", "SKProductID")
        types = s.current("ref_movement_type").select(F.col("MapKey").alias("__mt"), "MovementTypeKey")
        codes = F.broadcast(s.static("movement_type").select(F.col("Key").alias("MovementTypeKey"),
                                                              F.col("Id").alias("__code")))
        types = types.join(codes, "MovementTypeKey", "left").drop("MovementTypeKey")
        f = f.join(types, f["MovementTypeMapKey"] == types["__mt"], "left")
        qty = F.coalesce(F.col("Qty"), F.lit(0))

        def flow(code: str) -> F.Column:
            return _sum0(F.when(F.col("__code") == code, qty)).cast("long")

        return _by_month(
            f, "DateKey", ["SKWarehouseID", "SKProductID"],
            F.count(F.lit(1)).alias("MovementCnt"),
            flow("IN").alias("QtyIn"),
            flow("OUT").alias("QtyOut"),
            flow("WRITEOFF").alias("QtyWriteOff"),
            _sum0("QtySigned").cast("long").alias("QtyNet"),
        )

    def agg_adverse_event_monthly(self) -> DataFrame:
        s = self.silver
        f = s.table("fct_adverse_event").where(F.col("ReportDateKey") != -1)
        f = self.member_key(f, "ref_product", "ProductMapKey", "ProductKey", "SKProductID")
        f = _name_of(f, s.current("dim_ae_seriousness"), "SeriousnessKey", "SeriousnessKey", "Name", "Seriousness")
        f = _name_of(f, s.current("dim_region"), "RegionKey", "RegionKey", "Name", "Region")
        fatal = s.current("dim_ae_outcome").select(F.col("OutcomeKey").alias("__o"), F.col("IsFatal").alias("__fatal"))
        f = f.join(fatal, f["OutcomeKey"] == fatal["__o"], "left")
        latest = F.col("IsLatestVersion")
        return _by_month(
            f, "ReportDateKey", ["SKProductID", "Seriousness", "Region"],
            F.count_if(latest).alias("CaseCnt"),
            F.count_if(latest & F.coalesce(F.col("__fatal"), F.lit(False))).alias("FatalCnt"),
            F.count_if(F.col("IsLogicalError")).alias("LogicalErrorCnt"),
        )

    def agg_promo_effect_monthly(self) -> DataFrame:
        grain = ["YearMonth", "SKProductID", "Region"]
        aligned = drill_across([
            (self.table("agg_visit_monthly"), {"VisitCnt": "VisitCnt", "SamplesQty": "TotalSamplesQty"}),
            (self.table("agg_prescription_monthly"), {"PrescriptionsCnt": "TotalPrescriptionsCnt"}),
            (self.table("agg_sales_monthly"), {"SalesQty": "TotalQty", "NetAmount": "TotalNetAmount"}),
        ], grain)
        return aligned.select(
            *D.month_columns_from_label("YearMonth"), "SKProductID", "Region",
            F.col("VisitCnt").cast("long").alias("VisitCnt"),
            F.col("SamplesQty").cast("long").alias("SamplesQty"),
            F.col("PrescriptionsCnt").cast("long").alias("PrescriptionsCnt"),
            F.col("SalesQty").cast("long").alias("SalesQty"),
            F.col("NetAmount").cast(MONEY_SUM).alias("NetAmount"),
            F.try_divide(F.col("NetAmount").cast("double"),
                         F.nullif(F.col("VisitCnt"), F.lit(0)).cast("double")).alias("NetAmountPerVisit"),
        )

