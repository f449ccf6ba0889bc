"""The raw (bronze) layer: full snapshots of the source tables with run lineage columns.

Nothing is trimmed, cast, filtered or deduplicated on the way in. Each copy
replaces the previous one (data and schema); Spark's commit protocol writes
to a temporary folder first, so a stopped copy leaves no partial table and a
restart simply writes it again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.erp import ERP_TABLES, SourceTables
from starwright.session import local_rows, timestamp_literal

LINEAGE_COLUMNS = ("TechExecutorRunID", "TechProcessorRunID", "TechProcessingDateTime", "TechBusinessDateTime")
LOCAL_ZONE = "Europe/Kyiv"


def kyiv_wall_time(instant_utc: _dt.datetime) -> F.Column:
    """A UTC instant as Kyiv wall-clock time, truncated to whole seconds."""
    utc = timestamp_literal(instant_utc)
    return F.date_trunc("second", F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), utc)).cast("timestamp_ntz")


def bronze_ingest(
    df: DataFrame,
    run_id: str,
    processing_ts: _dt.datetime,
    executor_run_id: str | None = None,
    business_ts: _dt.datetime | F.Column | None = None,
) -> DataFrame:
    """Prepend the four lineage columns to a source snapshot; every source column is kept as it is."""
    processed = kyiv_wall_time(processing_ts)
    if business_ts is None:
        business = processed
    elif isinstance(business_ts, F.Column):
        business = business_ts
    else:
        business = timestamp_literal(business_ts)
    return df.select(
        F.lit(executor_run_id if executor_run_id is not None else run_id).alias("TechExecutorRunID"),
        F.lit(run_id).alias("TechProcessorRunID"),
        processed.alias("TechProcessingDateTime"),
        business.cast("timestamp_ntz").alias("TechBusinessDateTime"),
        *[F.col(c) for c in df.columns],
    )


def registry(spark: SparkSession, tables: Iterable[str] = ERP_TABLES, inactive: Iterable[str] = ()) -> DataFrame:
    """Registered source tables: (SourceSystem, SourceSchema, SourceTable, IsActive)."""
    off = set(inactive)
    rows = [("erp", "erp", t, t not in off) for t in tables]
    return local_rows(spark, rows, "SourceSystem string, SourceSchema string, SourceTable string, IsActive boolean")


def raw_namespace(system: str, schema: str) -> str:
    """Folder name of a system's raw tables: lower-cased system with '-' as '_', then '_<schema>'."""
    return f"{system.lower().replace('-', '_')}_{schema}"


def ingest_registered(
    src: SourceTables,
    raw_root: str,
    run_id: str,
    processing_ts: _dt.datetime,
    source_table: str = "",
    executor_run_id: str | None = None,
    business_ts: _dt.datetime | None = None,
    registered: DataFrame | None = None,
    parallel_copies: int = 4,
) -> list[str]:
    """Copy every active registered table (or only ``source_table``) into ``raw_root``; returns the tables copied.

    Up to ``parallel_copies`` tables are copied at once (each copy is its own Spark job).
    """
    reg = registered if registered is not None else registry(src.spark)
    rows = reg.where(F.col("IsActive")).collect()
    chosen = [r for r in rows if not source_table or r["SourceTable"] == source_table]

    def copy(r) -> str:
        out = bronze_ingest(src[r["SourceTable"]], run_id, processing_ts, executor_run_id, business_ts)
        path = f"{raw_root.rstrip('/')}/{raw_namespace(r['SourceSystem'], r['SourceSchema'])}/{r['SourceTable']}"
        out.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return r["SourceTable"]

    with ThreadPoolExecutor(max_workers=max(1, parallel_copies)) as pool:
        return list(pool.map(copy, chosen))


def raw_path(raw_root: str, table: str, system: str = "erp", schema: str = "erp") -> str:
    return f"{raw_root.rstrip('/')}/{raw_namespace(system, schema)}/{table}"


def read_raw(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    return spark.read.parquet(raw_path(raw_root, table))


def raw_as_source(spark: SparkSession, raw_root: str, tables: Iterable[str] = ERP_TABLES) -> SourceTables:
    """Raw tables with their lineage columns dropped, as input for silver."""
    frames = {t: read_raw(spark, raw_root, t).drop(*LINEAGE_COLUMNS) for t in tables}
    return SourceTables(spark, raw_root, frames)


def jdbc_scan(spark: SparkSession, url: str, table: str, split_col: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 4,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Full read of a relational source table, split into ranges of ``split_col`` when given."""
    props = dict(properties or {})
    if split_col is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header row; NULL written as an empty field."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option("nullValue", "") \
        .csv(path)


def staged_ingest(df: DataFrame, system: str, schema: str, table: str, staging_root: str, raw_root: str,
                  run_id: str, processing_ts: _dt.datetime) -> DataFrame:
    """Copy a table into a staging area first, then from the staged files into the raw layer.

    The source is read once; the raw copy is made from the staged files, so a
    failure after staging is retried without touching the source again.
    """
    namespace = raw_namespace(system, schema)
    staged_path = f"{staging_root.rstrip('/')}/{namespace}/{table}"
    bronze_ingest(df, run_id, processing_ts).write.mode("overwrite").parquet(staged_path)
    raw = f"{raw_root.rstrip('/')}/{namespace}/{table}"
    df.sparkSession.read.parquet(staged_path).write.mode("overwrite").parquet(raw)
    return df.sparkSession.read.parquet(raw)
