"""The warehouse's own table dependency graph and the tables a change affects.

Edges are declared next to the builders they describe: ``DEPENDS_ON`` lists
the inputs each silver and gold table reads. The closure and impact lists are
Spark jobs over that edge table (see :mod:`starwright.operators.lineage`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.lineage import downstream_closure, impact
from starwright.plans.gold import GOLD_DEPENDS_ON, GOLD_LEVELS
from starwright.plans.silver import FACTS, LOAD_LEVELS, SILVER_DEPENDS_ON
from starwright.session import local_rows
from starwright.sources.erp import ERP_TABLES

DEPENDS_ON: dict[str, tuple[str, ...]] = {**SILVER_DEPENDS_ON, **GOLD_DEPENDS_ON}


def table_level(name: str) -> int:
    for level, names in LOAD_LEVELS.items():
        if name in names:
            return level
    for level, names in GOLD_LEVELS.items():
        if name in names:
            return level
    return 0


def dependency_level(name: str) -> int:
    """How many silver tables in a row lead to this one, itself included."""
    return 1 + max((dependency_level(n) for n in SILVER_DEPENDS_ON[name] if n in SILVER_DEPENDS_ON), default=0)


def edges(spark: SparkSession) -> DataFrame:
    rows = [(src, dst) for dst, srcs in DEPENDS_ON.items() for src in srcs]
    return local_rows(spark, rows, "Source string, Target string")


def table_registry(spark: SparkSession) -> DataFrame:
    """Every warehouse table with its layer, load level, kind and whether it is loaded."""
    rows = [(t, "bronze", 0, "source", True) for t in ERP_TABLES]
    for level, names in LOAD_LEVELS.items():
        for n in names:
            kind = "fact" if n in FACTS else ("map" if n.startswith("ref_") else "dimension")
            rows.append((n, "silver", level, kind, True))
    for level, names in GOLD_LEVELS.items():
        for n in names:
            rows.append((n, "gold", level, "dimension" if n.startswith("gold_dim") else "aggregate", True))
    return local_rows(spark, rows, "Name string, Layer string, Level int, Kind string, IsActive boolean")


def closure(spark: SparkSession) -> DataFrame:
    reg = table_registry(spark)
    return downstream_closure(edges(spark), reg.where(F.col("IsActive")).select("Name"))


def affected_tables(spark: SparkSession, root: str, layer: str = "silver") -> list[str]:
    """Names of the active ``layer`` tables downstream of ``root`` (itself included), in load order."""
    reg = table_registry(spark).where(F.col("Layer") == layer)
    return [r["Name"] for r in impact(closure(spark), reg, root).collect()]


def impact_report(spark: SparkSession, root: str, layer: str = "silver") -> DataFrame:
    return impact(closure(spark), table_registry(spark).where(F.col("Layer") == layer), root)
