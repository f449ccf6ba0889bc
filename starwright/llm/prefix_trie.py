"""The trie of conversation prefixes: which conversations share their first turns, and what that saves.

A node is a distinct sequence of first turns. Sums over a node's subtree are made by centroid
decomposition: each component of the forest is split at its centroid, the total below the centroid is
added to every node from there to the component's top, and the parts go on in the same way. The number of
rounds depends on the logarithm of a component's size, not on the length of its conversations.

The forest is dealt into shares that a task can hold. A conversation's whole path goes to one share (a very
long one in segments), and a node's own value lies on the path of its smallest member only. So what each
share finds for a node can be added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import stored

#: Rows of a share, about.
SHARE_ROWS = 40_000

#: Turns of one conversation that stay together.
SEGMENT_TURNS = 4_096

#: A node with more than this part of all nodes as its children is looked up by broadcast.
POPULAR = 1 / 1_000


def number_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1: ``conv_id``, ``position``, ``role``, ``text``.

    Order is that of ``turn``, nulls first, then of ``role`` and ``text``, whose nulls become empty. Turns are
    dealt into ordered ranges and numbered within them, so a long conversation is not one task's work.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ranges = stored(
        filled.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(50))).withColumn("_range", F.spark_partition_id()), "turn-ranges"
    )
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("conv_id", "_range").count().select("conv_id", "_range", F.sum("count").over(earlier).alias("_before"))
    # A range starts inside one conversation at most, so there are no more of these rows than ranges.
    carried = sizes.where(F.col("_before").isNotNull())
    in_range = F.row_number().over(Window.partitionBy("_range", "conv_id").orderBy("turn", "role", "text"))
    return ranges.withColumn("_at", in_range).join(F.broadcast(carried), ["conv_id", "_range"], "left").select(
        "conv_id", (F.col("_at") + F.coalesce("_before", F.lit(0))).alias("position"), "role", "text"
    )


def _paths(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from 0: the node's key ``a``, ``b`` and its parent's.

    The key combines a hash of every turn so far with its position; the root's is 0.
    """
    tag = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(c) for seed, c in ((1, "ha"), (2, "hb"))]
    hashed = turns.where(F.col("position") > 0).select(
        "conv_id", F.col("position").alias("depth"), *tag, F.octet_length("text").cast("long").alias("bytes"),
        F.floor((F.col("position") - 1) / SEGMENT_TURNS).alias("_segment"),
    )
    so_far = Window.partitionBy("conv_id", "_segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = hashed.groupBy("conv_id", "_segment").agg(F.bit_xor("ha").alias("ha"), F.bit_xor("hb").alias("hb")).select(
        "conv_id", "_segment", F.bit_xor("ha").over(earlier).alias("_a"), F.bit_xor("hb").over(earlier).alias("_b")
    )
    carried = stored(segments.where(F.col("_a").isNotNull()), "long-conversations")  # a row for thousands of turns
    run = hashed.select("*", F.bit_xor("ha").over(so_far).alias("ra"), F.bit_xor("hb").over(so_far).alias("rb")).join(
        carried, ["conv_id", "_segment"], "left"
    )
    a, b = (F.col(r).bitwiseXOR(F.coalesce(c, F.lit(0))) for r, c in (("ra", "_a"), ("rb", "_b")))
    nodes = run.select("conv_id", "depth", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("ha")).alias("pa"), b.bitwiseXOR(F.col("hb")).alias("pb"), "bytes")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = turns.select("conv_id").distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("pa"), none.alias("pb"), zero.alias("bytes")
    )
    return roots.union(nodes)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``n_children``.

    Nodes with very many children are few by their definition, so these are broadcast; the others' children
    are dealt by parent.
    """
    below = nodes.where(F.col("depth") > 0)
    children = stored(below.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children")), "children")
    counted = nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    counted = stored(counted, "counted-nodes")
    parents = counted.where(F.col("n_children") > 0).select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    most = counted.count() * POPULAR
    popular, others = parents.where(F.col("n_children") > most).drop("n_children"), parents.where(F.col("n_children") <= most).drop("n_children")
    rest = counted.join(F.broadcast(popular), ["pa", "pb"], "left")
    found = rest.where(F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0))
    searched = rest.where(F.col("parent_conv_id").isNull() & (F.col("depth") > 0)).drop("parent_conv_id").join(others, ["pa", "pb"])
    return found.unionByName(searched)


def centroid_totals(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row for each node) over every node's subtree.

    ``parents`` holds each node's parent, which comes before it, or -1.
    """
    n = len(parents)
    depth = np.zeros(n, np.int64)
    for v, p in enumerate(parents.tolist()):
        if p >= 0:
            depth[v] = depth[p] + 1
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    size = np.ones(n, np.int64)
    for level in reversed(levels[1:]):
        np.add.at(size, parents[level], size[level])
    first = np.zeros(n, np.int64)  # place in an order that lists a node's subtree right behind it
    for level in levels:
        level = level[np.argsort(parents[level], kind="stable")]
        above, before = parents[level], np.cumsum(size[level]) - size[level]
        group = np.concatenate(([0], np.flatnonzero(np.diff(above)) + 1))
        before -= np.repeat(before[group], np.diff([*group, len(level)]))
        first[level] = before + np.where(above >= 0, first[above] + 1, 0)
    last = first + size

    totals = np.zeros_like(values)
    top = by_depth.copy()
    top[by_depth] = np.where(parents[by_depth] < 0, by_depth, -1)
    for level in levels[1:]:
        top[level] = top[parents[level]]
    centroid, alive = np.full(n, -1), by_depth
    while len(alive):
        component = top[alive]
        heavy = alive[2 * size[alive] >= size[component]]
        centroid[top[heavy]] = heavy  # they form a path, and the deepest comes last
        of = centroid[component]
        below = (first[alive] >= first[of]) & (first[alive] < last[of])
        chosen = np.unique(of)
        total = np.zeros_like(values)
        np.add.at(total, of[below], values[alive[below]])
        at, source = chosen, chosen
        while len(at):  # from every centroid to its component's top, step by step
            totals[at] += total[source]
            size[at] -= np.where(at == source, 0, size[source])
            at = parents[at]
            inside = (at >= 0) & (top[at] >= 0)
            at, source = at[inside], source[inside]
        top[chosen] = -1
        parts = alive[below & (top[alive] >= 0)]
        owner = top[parts]
        new = parts[np.isin(parents[parts], chosen)]
        place = np.argsort(top[new] * n + first[new])
        new = new[place]
        found = np.searchsorted(top[new] * n + first[new], owner * n + first[parts], side="right") - 1
        top[parts] = new[found]
        alive = alive[top[alive] >= 0]
    return totals


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` by node key; ``nodes`` has each node's own values."""
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    segment = F.floor(F.col("depth") / SEGMENT_TURNS)
    later = Window.partitionBy("conv_id").orderBy(F.col("_segment").desc())
    # What lies deeper than a segment counts for all of it, so it is added to the segment's last node.
    beyond = own.where(segment > 0).groupBy("conv_id", segment.alias("_segment")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    last_segment = nodes.where(segment > 0).groupBy("conv_id").agg(F.max(segment).alias("_last"))
    steps = last_segment.select("conv_id", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("_segment"))
    beyond = steps.join(beyond, ["conv_id", "_segment"], "left").select(
        "conv_id", (F.col("_segment") * SEGMENT_TURNS - 1).alias("depth"),
        *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("leaves", "saved")],
    )
    values = own.union(beyond).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    owners = nodes.select("conv_id").distinct()
    rows = paths.join(owners, "conv_id", "left_semi").join(values, ["conv_id", "depth"], "left")
    shares = paths.count() // SHARE_ROWS + 1
    inside = F.col("depth") % SEGMENT_TURNS > 0  # a segment's first node is not tied to the segment before
    dealt = rows.select(
        F.pmod(F.xxhash64("conv_id", segment), F.lit(shares)).alias("_share"), "depth", "a", "b",
        F.when(inside, F.col("pa")).alias("pa"), F.when(inside, F.col("pb")).alias("pb"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaves", "saved")],
    )

    def roll_up(share: pa.Table) -> pa.Table:
        share = share.sort_by("depth")
        index: dict[tuple, int] = {}
        at = [index.setdefault(key, len(index)) for key in zip(share["a"].to_pylist(), share["b"].to_pylist())]
        parents = np.full(len(index), -1)
        parents[at] = [index.get(key, -1) for key in zip(share["pa"].to_pylist(), share["pb"].to_pylist())]
        values = np.zeros((len(index), 2), np.int64)
        np.add.at(values, at, np.column_stack([share["leaves"].to_numpy(), share["saved"].to_numpy()]))
        totals = centroid_totals(parents, values)
        a, b = zip(*index)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]})

    found = dealt.groupBy("_share").applyInArrow(roll_up, "a long, b long, n_leaves long, saved_tokens long")
    return found.groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in blocks first; the blocks of a node then pass through its digest one by one.
    """
    lengths = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    blocks = (
        paths.join(lengths, ["conv_id", "depth"]).groupBy("a", "b", F.shiftright("conv_id", 12).alias("_block"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, node, running = pa.schema({"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}), None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    running.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, running.hexdigest())))], schema)

    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "_block").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All prefixes that conversations begin with, one row for each.

    ``turns`` has ``conv_id``, ``position`` (1, 2, 3 and so on in each conversation), ``role`` and ``text``,
    neither null; see :func:`number_turns`. A conversation without turns has one row with position 0. Returns
    ``conv_id`` (the smallest conversation that begins with the prefix), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (sums over the subtree: prefixes
    that no other continues, and bytes of text that repeat an earlier conversation's) and ``ends_sha256``
    (see :func:`_ends`). No conversations give no rows.
    """
    paths = stored(_paths(turns), "conversation-paths")
    nodes = paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", "pa", "pb", "bytes")]
    )
    nodes = stored(_with_parents(nodes), "trie-nodes")
    return nodes.join(_subtree_sums(paths, nodes), ["a", "b"]).join(_ends(paths), ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
