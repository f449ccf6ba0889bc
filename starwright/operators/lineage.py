"""Dependency graph of warehouse tables: transitive closure and impact lists.

The closure is computed as a fixpoint of frontier joins: each round joins the
newest pairs to the edge list and keeps only pairs not seen before, so the
work per round is bounded by the new pairs, and the loop stops when a round
adds nothing. Intermediate results are
checkpointed so a long chain does not grow one lineage per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import cut_lineage


def downstream_closure(edges: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Every (Root, Dependent) pair with Dependent reachable from Root, plus (x, x) for active tables.

    ``edges`` holds (Source, Target) meaning Target reads Source; ``active`` a
    ``Name`` column of active tables.
    """
    e = edges.select(F.col("Source").alias("__s"), F.col("Target").alias("__t")).distinct()
    closure = e.select(F.col("__s").alias("Root"), F.col("__t").alias("Dependent"))
    frontier = closure
    while True:
        step = frontier.join(e, frontier["Dependent"] == e["__s"]).select("Root", F.col("__t").alias("Dependent"))
        new = step.distinct().join(closure, ["Root", "Dependent"], "left_anti")
        new = cut_lineage(new)
        if new.isEmpty():
            break
        closure = cut_lineage(closure.unionByName(new))
        frontier = new
    if active is not None:
        selfs = active.select(F.col("Name").alias("Root"), F.col("Name").alias("Dependent"))
        closure = closure.unionByName(selfs).distinct()
    return closure


def impact(closure: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Active registered tables a change to ``root`` affects, with their level, in load order."""
    known = closure.where((F.col("Root") == root) | (F.col("Dependent") == root)).limit(1).count()
    if known == 0:
        raise ValueError(f"unknown table {root!r}")
    hit = closure.where(F.col("Root") == root).select(F.col("Dependent").alias("Name"))
    return (registry.where(F.col("IsActive")).join(hit, "Name", "inner")
            .select("Name", "Layer", "Level", "Kind").orderBy("Level", "Name"))
