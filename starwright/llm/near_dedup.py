"""Near-duplicate groups by min-max hashing.

Every document becomes its set of five-word shingles. Equal sets are one node from then on, so exact
copies cost nothing further. A set is signed with the smallest *and* the largest value that each of a
few hash functions takes on it: both agree between two sets with the probability of their Jaccard
similarity, so one evaluation gives two signature values. Nodes that share a band of the signature
become neighbours in a bucket, and neighbours are confirmed on their full sets.

Only connectivity is wanted, so a bucket never has all its pairs compared. First its best connected
node is compared with the others. Then nodes that still lie outside the component of the bucket's
best connected node are compared with the rest, in growing numbers, until each bucket holds one
component or every node outside has been compared. No bucket is too large and no neighbour is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.text import free_name, text_slices
from starwright.session import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

#: Two sets with a similarity of 0.75 share one of the bands with a probability of 0.9999.
ROWS_PER_BAND = 5
BANDS = 34
#: A set's profile has a bit for each remainder of its hashes, in so many 64-bit words.
PROFILE_WORDS = 16
HASH_FUNCTIONS = BANDS * ROWS_PER_BAND // 2

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Base of the polynomial that hashes a word's bytes.
BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of 0, 1, ... and of 0, -1, ..., modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, text by text and in order, and where each text's start.

    One more start marks the end. Words are runs of anything but ASCII white space, A to Z count as
    lower case, and a shingle is five words, or all of them where a text has fewer.
    """
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b" ".join(data) + b" ", dtype=np.uint8)
    text_ends = np.cumsum([len(d) + 1 for d in data])
    blank = _BLANK[raw]
    edges = np.flatnonzero(np.diff(blank, prepend=True))  # starts and ends of words in turn
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    up, down = _powers(1 << max(19, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw] + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    first = np.searchsorted(starts, np.concatenate(([0], text_ends)))  # each text's first word
    counts = np.diff(first)
    width = np.minimum(counts, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1)))
    at = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(texts)))[owner] + first[:-1][owner]
    hashes = width[owner].astype(np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = i < width[owner]
        hashes = np.where(inside, mixed(hashes + words[np.minimum(at + i, len(words) - 1)]), hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The band keys of non-empty sets, one row for each: equal keys mean an equal band of the signature."""
    draw = np.random.default_rng(20)
    values = np.empty((2 * HASH_FUNCTIONS, len(starts) - 1), dtype=np.uint64)
    for i in range(HASH_FUNCTIONS):
        factor, shift = draw.integers(0, 2**64, 2, dtype=np.uint64)
        permuted = hashes * (factor | np.uint64(1)) + shift
        values[2 * i] = np.minimum.reduceat(permuted, starts[:-1])
        values[2 * i + 1] = np.maximum.reduceat(permuted, starts[:-1])
    keys = np.arange(BANDS, dtype=np.uint64)[:, None]
    for row in range(ROWS_PER_BAND):
        keys = mixed(keys + values[row::ROWS_PER_BAND][:BANDS])
    return keys.T


def _set_ids(hashes: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """128 bits that identify each non-empty set."""
    sums = [np.add.reduceat(h, starts[:-1]) for h in (mixed(hashes), mixed(hashes + np.uint64(1)))]
    joined = np.stack(sums, axis=1).tobytes()
    return [joined[i : i + 16] for i in range(0, len(joined), 16)]


SIGNED = "struct<node: binary, n_shingles: long, bands: array<long>>"
HASHED = "struct<node: binary, shingles: array<long>, profile: array<long>>"


def _per_text(text: Column, returns: str, rows_of) -> Column:
    """A column from ``rows_of(hashes, starts)`` of the non-empty sets; other texts give null."""

    @F.arrow_udf(returns)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for texts in text_slices(column):
                hashes, starts = shingles(texts)
                full = np.diff(starts) > 0
                rows = rows_of(hashes, np.unique(starts)) if full.any() else None
                index = pa.array(np.where(full, np.cumsum(full) - 1, -1), mask=~full)
                parts.append(rows.take(index) if rows is not None else index)
            kind = next((p.type for p in parts if pa.types.is_struct(p.type)), None)
            yield pa.concat_arrays([p if p.type == kind else pa.nulls(len(p), kind) for p in parts]) if kind else pa.nulls(len(column), _arrow(returns))

    return of(text)


def _arrow(returns: str) -> pa.DataType:
    last = pa.list_(pa.int64())
    fields = {SIGNED: [("node", pa.binary()), ("n_shingles", pa.int64()), ("bands", last)], HASHED: [("node", pa.binary()), ("shingles", last), ("profile", last)]}
    return pa.struct(fields[returns])


def _signed(hashes: np.ndarray, starts: np.ndarray) -> pa.StructArray:
    keys = signatures(hashes, starts)
    bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(_set_ids(hashes, starts)), pa.array(np.diff(starts)), bands], names=["node", "n_shingles", "bands"])


def _hashed(hashes: np.ndarray, starts: np.ndarray) -> pa.StructArray:
    sets = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(hashes.view(np.int64)))
    bits = np.zeros((len(sets), 64 * PROFILE_WORDS), dtype=bool)
    bits[np.repeat(np.arange(len(sets)), np.diff(starts)), hashes % np.uint64(64 * PROFILE_WORDS)] = True
    words = pa.array(np.packbits(bits).view(np.int64))
    profiles = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * PROFILE_WORDS, pa.int32()), words)
    return pa.StructArray.from_arrays([pa.array(_set_ids(hashes, starts)), sets, profiles], names=["node", "shingles", "profile"])


def merged_labels(edges: DataFrame) -> DataFrame:
    """``label``, ``merged``: the smallest label that each label in ``edges`` (``a``, ``b``) is connected to.

    Each round points every label at its smallest neighbour and contracts the graph by that.
    """
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        nearest = stored(nearest, "nearest")
        if labels is None:
            labels = nearest.select(F.col("a").alias("label"), F.col("to").alias("merged"))
        else:
            step = nearest.select(F.col("a").alias("merged"), "to")
            labels = stored(labels.join(step, "merged", "left").select("label", F.coalesce("to", "merged").alias("merged")), "labels")
        edges = (
            edges.join(nearest.select("a", F.col("to").alias("new_a")), "a")
            .join(nearest.select(F.col("a").alias("b"), F.col("to").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
        edges = stored(edges, "edges")
        if edges.isEmpty():
            return labels


def several_labels(members: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one label, with their bucket's best connected node and size."""
    best = F.max(F.struct("weight", "node", "label")).alias("best")
    buckets = members.drop("best", "rows").groupBy("band").agg(
        best, F.count("*").alias("rows"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    return members.drop("best", "rows").join(buckets.where("low <> high").drop("low", "high"), "band")


def may_link(size: str, profile: str, other_size: str, other_profile: str) -> Column:
    """Whether two sets can still be similar enough, judged by their sizes and profiles.

    Each bit that only the first profile has stands for at least one shingle that only this set has.
    The others are at most what the two share, and sets link when they share s of a + b shingles with
    100 * s >= percent * (a + b - s).
    """
    alone = reduce(add, (
        F.bit_count(F.col(f"{profile}.w{i}").bitwiseAND(F.bitwise_not(f"{other_profile}.w{i}"))) for i in range(PROFILE_WORDS)
    ))
    needed = SIMILARITY_PERCENT * (F.col(size) + F.col(other_size))
    return (100 + SIMILARITY_PERCENT) * (F.col(size) - alone) >= needed


def _words(profile) -> Column:
    return F.struct(*(profile(i).alias(f"w{i}") for i in range(PROFILE_WORDS))).alias("profile")


def connected(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``node``, ``label``: nodes with the same label are connected by links between similar sets.

    ``members`` has the buckets' rows (``band``, ``node``, ``n_shingles``), ``sets`` the nodes' ``shingles``.
    """
    weight = members.groupBy("node").agg(F.count("*").alias("weight"))
    members = stored(members.join(weight, "node").withColumns({"label": F.col("node"), "profile": _words(lambda i: F.lit(0).cast("long"))}), "members")
    labels = stored(members.select("node", "label").distinct(), "labels")
    compared, leaders = None, 0
    while True:
        rows = stored(several_labels(members), "rows")
        if rows.isEmpty():
            return labels
        if leaders:
            chance = F.pmod(F.xxhash64("band", "node"), F.lit(2**20)) / 2**20
            leads = (F.col("label") != F.col("best.label")) & (chance * F.col("rows") < leaders)
        else:
            leads = F.col("node") == F.col("best.node")
        rows = rows.withColumn("leads", leads)
        leading = rows.where("leads").select("band", F.col("node").alias("leader"), F.col("label").alias("leader_label"), F.col("n_shingles").alias("leader_size"), F.col("profile").alias("leader_profile"))
        likely = may_link("n_shingles", "profile", "leader_size", "leader_profile") & may_link(
            "leader_size", "leader_profile", "n_shingles", "profile"
        )
        pairs = (
            rows.join(leading, "band").where((F.col("label") != F.col("leader_label")) & likely)
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        )
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        compared = pairs if compared is None else compared.union(pairs)
        links = stored(
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
            .where(100 * F.col("shared") >= SIMILARITY_PERCENT * (F.size("set_a") + F.size("set_b") - F.col("shared")))
            .select("a", "b"),
            "links",
        )
        members = rows.where(~F.col("leads")).select("band", "node", "n_shingles", "profile", "weight", "label")
        if not links.isEmpty():
            of = {side: labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}")) for side in "ab"}
            merged = merged_labels(links.join(of["a"], "a").join(of["b"], "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
            new_label = F.coalesce("merged", "label").alias("label")
            labels = stored(labels.join(merged, "label", "left").select("node", new_label), "labels")
            members = members.join(merged, "label", "left").select("band", "node", "n_shingles", "profile", "weight", new_label)
        if not leaders:
            members = several_labels(members)
            members = members.drop("profile").join(sets.select("node", _words(F.col("profile").getItem)), "node")
        leaders = 16 * leaders or 16


def near_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the group of near-duplicates that it belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
    (whether it is the row's own). A text without words has no shingles and is a group of its own, as
    is a row whose whole group has no id. Rows that repeat an id and text are in one group.
    """
    signed = stored(docs.select("doc_id", _per_text(F.col("text"), SIGNED, _signed).alias("s")).select("doc_id", "s.*"), "signed")
    bands = signed.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("band")
    members = stored(bands.join(shared, "band").distinct(), "buckets")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    wanted = stored(nodes.join(members, "node", "left_semi"), "wanted")
    sets = (
        docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi")
        .select(_per_text(F.col("text"), HASHED, _hashed).alias("s")).select("s.*")
    )
    # Null-safe, so that no filter on the computed node goes below the join that picks the documents.
    sets = sets.join(wanted.select(F.col("node").alias("wanted")), F.col("node").eqNullSafe(F.col("wanted"))).dropDuplicates(["node"])
    labels = connected(members, stored(sets, "sets"))
    groups = nodes.join(labels, "node", "left").select("node", "first_id", F.coalesce("label", "node").alias("label"))
    first = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = groups.join(first, "label").select("node", "component_id")
    own = F.coalesce("component_id", "doc_id")
    return signed.join(component, "node", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; all columns stay as they are.

    Rows that repeat the id of a kept document stay with it, and so do rows without an id where one
    of their groups has none.
    """
    own_id = free_name(docs, "_kept_id")
    kept = near_groups(docs).where("kept").select(F.col("doc_id").alias(own_id))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(own_id)), "left_semi")
