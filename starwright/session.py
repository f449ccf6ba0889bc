"""Session helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is unset on a local-mode session (tests, a laptop) a fresh
    folder is made for this session; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwright-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame reading it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def timestamp_literal(value: _dt.datetime | None) -> Column:
    """A naive date and time as ``timestamp_ntz``, the same in every session and Python time zone."""
    return F.lit(value.isoformat(" ") if value is not None else None).cast("timestamp_ntz")


def local_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A small local relation, handed over as one Arrow table.

    For fixed vocabularies and control rows only.
    """
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    table = pa.Table.from_pylist([dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder of the checkpoint folder and read it back.

    Like :func:`cut_lineage`, this ends the lineage; in addition the stored files
    give the optimizer real sizes, so a small table read back is broadcast in
    joins instead of shuffling the large side.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
