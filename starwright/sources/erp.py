"""Source tables of the ERP/CRM extract: declared schemas and readers.

Every source table starts with ``row_id`` (unique), ends with ``created_at`` and
``updated_at`` and carries a repeating business key in its second column.
Tables are read with their declared schema so that a drifted file fails loudly
instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.operators.history import SchemaMismatch

_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    cols = [("row_id", T.LongType())] + list(fields) + [("created_at", _TS), ("updated_at", _TS)]
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared column lists and types of the ten ERP tables plus the two planning tables.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", _S), ("sku_code", _S), ("barcode", _S), ("registration_number", _S),
        ("inn", _S), ("brand_name", _S), ("atc_code", _S), ("form", _S), ("dosage", _S),
        ("manufacturer", _S), ("rx_otc", _S), ("base_price_uah", _MONEY), ("is_active", T.BooleanType()),
    ),
    "customers": _schema(
        ("customer_id", _S), ("edrpou", _S), ("tax_id", _S), ("name", _S), ("customer_type", _S),
        ("chain_name", _S), ("region", _S), ("city", _S), ("address", _S), ("is_active", T.BooleanType()),
    ),
    "doctors": _schema(
        ("doctor_id", _S), ("last_name", _S), ("first_name", _S), ("middle_name", _S), ("specialty", _S),
        ("lpu_name", _S), ("region", _S), ("city", _S), ("segment", _S), ("target_flag", T.BooleanType()),
    ),
    "employees": _schema(
        ("employee_id", _S), ("full_name", _S), ("role", _S), ("territory", _S), ("line", _S),
        ("manager_id", _S), ("hire_date", T.DateType()), ("is_active", T.BooleanType()),
    ),
    "warehouses": _schema(
        ("warehouse_id", _S), ("warehouse_code", _S), ("name", _S), ("warehouse_type", _S),
        ("owner_customer_id", _S), ("region", _S), ("city", _S),
    ),
    "sales_orders": _schema(
        ("order_line_id", _S), ("order_number", _S), ("order_date", T.DateType()),
        ("delivery_date", T.DateType()), ("customer_id", _S), ("warehouse_id", _S), ("product_id", _S),
        ("employee_id", _S), ("quantity", T.IntegerType()), ("unit_price", _MONEY),
        ("discount_pct", T.DecimalType(5, 2)), ("line_amount", _MONEY), ("currency", _S), ("status", _S),
    ),
    "inventory_movements": _schema(
        ("movement_id", _S), ("movement_date", _TS), ("warehouse_id", _S), ("product_id", _S),
        ("movement_type", _S), ("quantity", T.IntegerType()), ("reference_document", _S), ("employee_id", _S),
    ),
    "doctor_visits": _schema(
        ("visit_id", _S), ("visit_date", _TS), ("doctor_id", _S), ("employee_id", _S), ("product_id", _S),
        ("activity_type", _S), ("duration_min", T.IntegerType()), ("samples_qty", T.IntegerType()), ("notes", _S),
    ),
    "prescriptions": _schema(
        ("prescription_id", _S), ("prescription_date", T.DateType()), ("doctor_id", _S), ("product_id", _S),
        ("patients_count", T.IntegerType()), ("prescriptions_count", T.IntegerType()),
        ("entered_by_employee_id", _S),
    ),
    "adverse_events": _schema(
        ("ae_id", _S), ("report_date", T.DateType()), ("product_id", _S), ("reporter_doctor_id", _S),
        ("seriousness", _S), ("outcome", _S), ("region", _S), ("report_source", _S),
        ("case_version", T.ShortType()),
    ),
    "sales_plans": _schema(
        ("plan_month", T.DateType()), ("employee_id", _S), ("product_id", _S),
        ("planned_units", T.IntegerType()), ("planned_amount", _MONEY),
    ),
    "visit_targets": _schema(
        ("target_month", T.DateType()), ("employee_id", _S), ("doctor_id", _S), ("planned_visits", T.IntegerType()),
    ),
}
# The customer table's next full extract.
SOURCE_SCHEMAS["customers_next"] = SOURCE_SCHEMAS["customers"]

# The ten tables copied into the raw layer and loaded into silver.
ERP_TABLES: tuple[str, ...] = (
    "products", "customers", "doctors", "employees", "warehouses",
    "sales_orders", "inventory_movements", "doctor_visits", "prescriptions", "adverse_events",
)


def business_key(table: str) -> str:
    """The business key of a source table: its second column."""
    return SOURCE_SCHEMAS[table].fieldNames()[1]


def read_source(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one source table (``<base_dir>/<table>.parquet``) with its declared schema.

    Columns that the files lack would read as NULL and pass for changed values, so they are an error.
    """
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    found = spark.read.parquet(path)
    have = {c.lower() for c in found.columns}
    missing = [c for c in SOURCE_SCHEMAS[table].fieldNames() if c not in have]
    if missing:
        raise SchemaMismatch(f"source table {table} lacks the columns {', '.join(missing)}")
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[table]])


class SourceTables:
    """Lazy, memoised access to the source tables of one extract folder."""

    def __init__(self, spark: SparkSession, base_dir: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_source(self.spark, self.base_dir, table)
        return self._frames[table]

    def replace(self, **frames: DataFrame) -> "SourceTables":
        """A copy in which some tables are swapped for other frames (e.g. a batch cut-off)."""
        merged = dict(self._frames)
        merged.update(frames)
        return SourceTables(self.spark, self.base_dir, merged)
