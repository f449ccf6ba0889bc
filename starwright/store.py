"""A warehouse folder whose tables change only by commits.

A load writes all it makes into new folders. One commit then names the folders, the columns, the row count
and the watermark of every table, in a single small file. Readers take the newest commit, so they see a load
as a whole or not at all, and a load that stopped anywhere is simply run again. Tables kept by month have a
folder for each month, of which a load writes only those it changes.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import json
import threading
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.session import local_rows, stored

#: The column that tables kept by month are dealt by: yyyymm, or -1 for rows without a date.
MONTH = "PeriodMonth"

#: The column that history tables are dealt by: a hash of the natural key.
BUCKET = "Bucket"

#: Every row was updated after this time.
START_WATERMARK = _dt.datetime(1900, 1, 1)

MANIFEST_SCHEMA = ("LoadId string, Layer string, Name string, Folders map<int,string>, Columns string, RowCnt long, "
                   "Watermark timestamp_ntz")
LOG_SCHEMA = ("LoadId string, ObjectName string, ObjectType string, LoadLevel int, StartedAt timestamp_ntz, "
              "FinishedAt timestamp_ntz, Seconds double, TableRows long, Status string, ErrorMessage string")


class ConcurrentLoad(RuntimeError):
    """Another load was committed after this one began."""


def month_partition(period: str | Column) -> Column:
    """yyyymm of a date or timestamp; -1 when NULL."""
    p = F.col(period) if isinstance(period, str) else period
    return F.coalesce((F.year(p) * 100 + F.month(p)).cast("int"), F.lit(-1))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what ``path`` holds on its file system (local disk, HDFS or an object store), if it exists."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def write_observed(df: DataFrame, path: str, partition_by: str | None = None, kept: DataFrame | None = None) -> Observation:
    """Write ``df`` to a new folder; the result counts its ``rows`` during the write, without a second scan.

    ``kept`` are further rows, read from folders of one part each: they are written as they come, unshuffled.
    """
    observation = Observation()
    if partition_by:
        # Few files for each month, and several tasks for a month with many rows.
        df = df.hint("rebalance", partition_by)
    if kept is not None:
        df = df.unionByName(kept, allowMissingColumns=True)
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return observation


@dataclass(frozen=True)
class StoredTable:
    """What a commit says about one table; ``folders`` are below the root, by month or bucket (0 if kept by neither)."""

    load_id: str
    folders: dict[int, str]
    columns: str
    rows: int
    watermark: _dt.datetime | None = None

    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.columns))


Tables = dict[tuple[str, str], StoredTable]


def _utc(seconds: float) -> _dt.datetime:
    return _dt.datetime.fromtimestamp(seconds, _dt.UTC).replace(tzinfo=None)


class WarehouseStore:
    """The committed tables below one root folder, and the log of its loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log: list[tuple] = []
        self._log_lock = threading.Lock()
        self._known: tuple[int, Tables] = (0, {})

    # ------------------------------------------------------------------ tables
    def versions(self) -> list[int]:
        """Numbers of all commits begun, in order; the last may have stopped."""
        return sorted(int(n.removeprefix("v")) for n in folder_names(self.spark, f"{self.root}/_manifest"))

    def version(self) -> int:
        """The newest complete commit; 0 if there is none."""
        for number in reversed(self.versions()):
            if any(n.startswith("part-") for n in folder_names(self.spark, f"{self.root}/_manifest/v{number}")):
                return number
        return 0

    def tables(self) -> Tables:
        """The current tables, by layer and name."""
        number = self.version()
        if number != self._known[0]:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest/v{number}").collect()
            self._known = number, {
                (r.Layer, r.Name): StoredTable(r.LoadId, dict(r.Folders), r.Columns, r.RowCnt, r.Watermark) for r in rows
            }
        return dict(self._known[1])

    def names(self, layer: str) -> list[str]:
        return [name for at, name in self.tables() if at == layer]

    def current_paths(self, layer: str) -> dict[str, list[str]]:
        """The folders of each table of a layer."""
        return {name: [f"{self.root}/{f}" for f in t.folders.values()] for (at, name), t in self.tables().items() if at == layer}

    def read(self, layer: str, name: str, months: Iterable[int] | None = None) -> DataFrame:
        """A table as last committed, or only some of its months."""
        return self.open(self.tables()[layer, name], months)

    def open(self, table: StoredTable, months: Iterable[int] | None = None) -> DataFrame:
        """Read a table's folders under its present columns: older files read null in those added later."""
        chosen = table.folders if months is None else table.folders.keys() & set(months)
        paths = [f"{self.root}/{table.folders[m]}" for m in sorted(chosen)]
        if not paths:
            return self.spark.createDataFrame([], table.schema())
        return self.spark.read.schema(table.schema()).parquet(*paths)

    def begin(self, load_id: str) -> Load:
        """Start a load on top of the current tables."""
        return Load(self, load_id)

    # ------------------------------------------------------------------ load log
    def record(self, load_id: str, name: str, kind: str, level: int, started: float, rows: int | None,
               error: str | None = None) -> None:
        finished = time.time()
        row = (load_id, name, kind, level, _utc(started), _utc(finished), round(finished - started, 3), rows,
               "Failed" if error else "Success", error or None)
        with self._log_lock:
            self.log.append(row)

    def flush_log(self) -> DataFrame:
        """Append the collected log rows to the load log table and return them."""
        with self._log_lock:
            rows, self.log = self.log, []
        df = local_rows(self.spark, rows, LOG_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/_control/load_log")
        return self.spark.read.parquet(f"{self.root}/_control/load_log")


class Load:
    """Tables written by one run, which nobody sees before :meth:`commit`.

    ``tables`` shows the warehouse as it will be after the commit.
    """

    def __init__(self, store: WarehouseStore, load_id: str):
        self.store, self.load_id = store, load_id
        self.began_at = store.version()
        self.tables = store.tables()
        self.written: dict[tuple[str, str], set[int]] = {}  # months, by table
        self._attempt, self._number = uuid.uuid4().hex[:8], itertools.count(1)

    def read(self, layer: str, name: str, months: Iterable[int] | None = None) -> DataFrame:
        """A table with this load's changes."""
        return self.store.open(self.tables[layer, name], months)

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """All tables of a layer with this load's changes."""
        return {name: self.read(at, name) for at, name in self.tables if at == layer}

    def _write(self, layer: str, name: str, rows: DataFrame, parts_by: str | None, kept: DataFrame | None = None) -> StoredTable:
        folder = f"{layer}/{self.load_id}/{self._attempt}-{next(self._number)}/{name}"
        written = write_observed(rows, f"{self.store.root}/{folder}", parts_by, kept)
        folders = {0: folder}
        if parts_by:
            parts = [n for n in folder_names(self.store.spark, f"{self.store.root}/{folder}") if n.startswith(f"{parts_by}=")]
            folders = {int(n.removeprefix(f"{parts_by}=")): f"{folder}/{n}" for n in parts}
        columns = T.StructType([f for f in rows.schema.fields if f.name != parts_by])
        return StoredTable(self.load_id, folders, columns.json(), int(written.get["rows"]) if folders else 0)

    def write(self, layer: str, name: str, rows: DataFrame, by_month: bool = False) -> DataFrame:
        """Replace a whole table; with ``by_month`` it is kept by the column ``PeriodMonth``."""
        old = self.tables.get((layer, name))
        self.tables[layer, name] = new = self._write(layer, name, rows, MONTH if by_month else None)
        self.written[layer, name] = set(new.folders) | set(old.folders if old else ())
        return self.read(layer, name)

    def write_buckets(self, layer: str, name: str, rows: DataFrame, buckets: Iterable[int] | None = None) -> None:
        """Write a table kept by the column ``Bucket``: all of it, or only some buckets of a stored one."""
        if buckets is not None:
            return self.write_months(layer, name, rows, buckets, BUCKET)
        self.tables[layer, name] = new = self._write(layer, name, rows, BUCKET)
        self.written[layer, name] = set(new.folders)

    def write_months(self, layer: str, name: str, rows: DataFrame, months: Iterable[int], parts_by: str = MONTH,
                     kept: DataFrame | None = None) -> None:
        """Replace some months of a table by ``rows``, which may leave a month empty, and the ``kept`` ones of its stored rows."""
        old, months = self.tables[layer, name], set(months)
        self.written[layer, name] = self.written.get((layer, name), set()) | months
        new = self._write(layer, name, rows, parts_by, kept)
        have = {f.name for f in new.schema()}
        columns = T.StructType([*new.schema(), *(f for f in old.schema() if f.name not in have)])
        folders = {m: f for m, f in old.folders.items() if m not in months} | new.folders
        table = replace(new, folders=folders, columns=columns.json(), watermark=old.watermark)
        self.tables[layer, name] = replace(table, rows=self.store.open(table).count())  # from the files' footers

    def stage(self, layer: str, name: str, rows: DataFrame) -> StoredTable:
        """Write changes to a table by month, for :meth:`upsert`; they are no part of the table yet."""
        return self._write(layer, name, rows, MONTH)

    def upsert(self, layer: str, name: str, rows: DataFrame | StoredTable, key: str, period: str = "Period") -> set[int]:
        """Replace all rows whose ``key`` occurs in ``rows`` by ``rows``; returns the months written.

        ``rows`` has the column ``PeriodMonth`` and is read several times, so pass a stored frame, or what
        :meth:`stage` wrote: months that are new to the table then take over its folders. A replaced row
        may lie in another month than the new one. The months are few, so their list is collected.
        """
        table, new = self.tables[layer, name], {}
        staged = rows if isinstance(rows, StoredTable) else None
        if staged:
            rows = self.store.open(staged).withColumn(MONTH, month_partition(period))
        old = self.read(layer, name).withColumn(MONTH, month_partition(period))
        # Most changes are new rows. The few that replace a stored one are noted, which is all that the stored rows are
        # compared with when they are written again.
        hit = stored(old.select(key, MONTH).join(rows.select(key), key, "left_semi").distinct(), "replaced")
        months = {r[0] for r in hit.select(MONTH).union(rows.select(MONTH)).distinct().collect()}
        kept = self.read(layer, name, months).join(hit.select(key), key, "left_anti").withColumn(MONTH, month_partition(period))
        if staged:
            new = {m: f for m, f in staged.folders.items() if m not in table.folders}
            rows = self.store.open(staged, months - new.keys()).withColumn(MONTH, month_partition(period))
            self.tables[layer, name] = replace(table, folders=table.folders | new)
            self.written[layer, name] = self.written.get((layer, name), set()) | new.keys()
        self.write_months(layer, name, rows, months - new.keys(), kept=kept)
        return months

    def add_columns(self, layer: str, name: str, fields: Iterable[T.StructField]) -> None:
        """Add nullable columns to a table without writing any rows; columns that it has stay as they are."""
        table = self.tables[layer, name]
        have = {f.name.lower() for f in table.schema()}
        added = [f for f in fields if f.name.lower() not in have]
        self.tables[layer, name] = replace(table, columns=T.StructType([*table.schema(), *added]).json())

    def watermark(self, layer: str, name: str) -> _dt.datetime:
        """The latest change that a table has taken in."""
        table = self.tables.get((layer, name))
        return table.watermark if table and table.watermark else START_WATERMARK

    def set_watermark(self, layer: str, name: str, at: _dt.datetime) -> None:
        self.tables[layer, name] = replace(self.tables[layer, name], watermark=at)

    def commit(self) -> None:
        """Make all of the load's tables and watermarks current at once."""
        if self.store.version() != self.began_at:
            raise ConcurrentLoad(f"another load was committed while {self.load_id} ran; run it again")
        rows = [(t.load_id, layer, name, list(t.folders.items()), t.columns, t.rows, t.watermark) for (layer, name), t in self.tables.items()]
        number = max(self.store.versions(), default=0) + 1
        local_rows(self.store.spark, rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{self.store.root}/_manifest/v{number}")
        self.began_at = number
