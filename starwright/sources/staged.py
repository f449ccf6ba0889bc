"""Replacing a raw table by way of a staging area, so that the new extract can be compared with it first."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import trimmed
from starwright.operators.dedup import latest_version
from starwright.sources.bronze import bronze_ingest
from starwright.store import WarehouseStore


def stage(store: WarehouseStore, table: str, extract: DataFrame, run_id: str, processing_ts: _dt.datetime) -> DataFrame:
    """Copy a whole extract into the staging area; the raw table stays as it is.

    A run that already staged it, and stopped before publishing, finds its copy and does not read the source again.
    """
    staged = store.tables().get(("staging", table))
    if staged is None or staged.load_id != run_id:
        load = store.begin(run_id)
        load.write("staging", table, bronze_ingest(extract, run_id, processing_ts))
        load.commit()
    return store.read("staging", table)


def publish(store: WarehouseStore, table: str) -> None:
    """Make the staged copy the raw table, data and columns. Its files stay where they are; nothing is copied."""
    staged = store.tables().get(("staging", table))
    if staged is not None:
        load = store.begin(staged.load_id)
        load.tables["bronze", table] = load.tables.pop(("staging", table))
        load.commit()


def extract_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Which keys are new, gone or changed between two extracts: ``Id``, ``ChangeType`` and ``ChangedColumns``.

    Each trimmed key is judged by its latest row. Null equals null only.
    """

    def latest(extract: DataFrame, side: str) -> DataFrame:
        rows = latest_version(extract.select(trimmed(key).alias("Id"), "updated_at", "row_id", *columns), "Id")
        return rows.select("Id", F.struct(*columns).alias(side))

    both = latest(old, "old").join(latest(new, "new"), "Id", "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    kind = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(F.size(differing) > 0, "changed")
    return both.select("Id", kind.alias("ChangeType"), F.when(kind == "changed", F.array_join(differing, ",")).alias("ChangedColumns")).where(
        F.col("ChangeType").isNotNull()
    )
