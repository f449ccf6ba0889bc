"""Exact deduplication with a cuckoo-filter index of text digests.

The index is a table of shards. A shard holds a cuckoo filter over its digests and the digests
themselves with what is known of each: the smallest document id and the number of copies. A digest
that the filter does not know is new; one that it seems to know is verified against the stored
digests. Digests can be deleted again, and a filter that overflows is rebuilt twice as large from
the stored digests.

Copies are combined within each input partition before any shuffle, so a text with a huge number of
copies reaches its shard as one row for each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.text import free_name
from starwright.session import stored

SLOTS = 4
DIGEST = np.dtype([("head", "<u8"), ("rest", "V24")])


class FilterFull(Exception):
    """The cuckoo filter has no room for another fingerprint."""


class CuckooFilter:
    """Approximate set of 64-bit hashes with insertion and deletion, on whole arrays at a time.

    Each hash leaves a 16-bit fingerprint in one of two buckets of four slots. The second bucket is
    found from the first one and the fingerprint alone, so fingerprints can move between the two.
    """

    def __init__(self, capacity: int) -> None:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / SLOTS / 0.8))))
        self.table = np.zeros((buckets, SLOTS), dtype=np.uint16)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        marks = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = hashes & mask
        return marks, first.astype(np.int64), self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        jump = marks.astype(np.uint64) * np.uint64(0x5BD1E995)
        return ((bucket.astype(np.uint64) ^ jump) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash was certainly not inserted."""
        marks, first, second = self._places(hashes)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Add the hashes; raises :class:`FilterFull`, and is then to be rebuilt."""
        marks, *places = self._places(hashes)
        waiting = np.arange(len(marks))
        for turn in range(2 * SLOTS):
            bucket = places[turn % 2][waiting]
            _, once = np.unique(bucket, return_index=True)  # one newcomer for each bucket and turn
            free = self.table[bucket[once]] == 0
            room = free.any(axis=1)
            once = once[room]
            self.table[bucket[once], free[room].argmax(axis=1)] = marks[waiting[once]]
            waiting = np.delete(waiting, once)
        for i in waiting.tolist():
            self._push(marks[i], places[0][i])

    def _push(self, mark: np.uint16, bucket: np.int64) -> None:
        for turn in range(500):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
            slot = (turn * 7 + int(mark)) % SLOTS
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket = int(self._other(np.array([bucket]), np.array([mark]))[0])
        raise FilterFull

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint for each hash; all of them must have been inserted."""
        for mark, *buckets in zip(*self._places(hashes)):
            for bucket in buckets:
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break


class DigestShard:
    """The live digests of one shard, with the smallest id and the number of copies of each."""

    def __init__(self) -> None:
        self.filter = CuckooFilter(1024)
        self.rows: dict[bytes, list] = {}

    def add(self, digests: list[bytes], ids: list[int | None], copies: list[int]) -> None:
        """Count copies of digests, each named once in a call; some may be known already."""
        new = []
        for digest, doc_id, n, maybe in zip(digests, ids, copies, self.filter.contains(_hashes(digests)).tolist()):
            row = self.rows.get(digest) if maybe else None  # a hit is verified against the stored digests
            if row is None:
                self.rows[digest] = [doc_id, n]
                new.append(digest)
            else:
                row[0] = min((x for x in (row[0], doc_id) if x is not None), default=None)
                row[1] += n
        try:
            self.filter.insert(_hashes(new))
        except FilterFull:
            self._resize()

    def remove(self, digests: list[bytes]) -> None:
        """Forget digests with all their copies; unknown ones are ignored."""
        maybe = self.filter.contains(_hashes(digests)).tolist()
        gone = [d for d, m in zip(digests, maybe) if m and self.rows.pop(d, None)]
        self.filter.delete(_hashes(gone))

    def _resize(self) -> None:
        capacity = 2 * max(len(self.rows), self.filter.table.size)
        while True:
            self.filter = CuckooFilter(capacity)
            try:
                return self.filter.insert(_hashes(list(self.rows)))
            except FilterFull:
                capacity *= 2


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=DIGEST)["head"].copy()


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null counts as empty."""
    # A single space is left alone, so it needs no match.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text; texts count as equal when these 32 bytes are."""
    return F.unhex(F.sha2(normalised(text), 256))


STORED, DELETED, ADDED = 0, 1, 2
INDEX_SCHEMA = "digest binary, keep_id long, group_size long"


def update_index(index: DataFrame | None, added: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """The index after forgetting ``deleted`` digests and then counting ``added`` documents.

    ``index`` and the result have ``digest``, ``keep_id`` (smallest document id; null if none has an
    id) and ``group_size``; no index is an empty one. ``added`` has ``doc_id`` and ``digest``,
    ``deleted`` has ``digest``. Deleting a digest forgets all its copies.
    """
    changes = added.select(F.lit(ADDED).alias("kind"), "digest", "doc_id", F.lit(1).cast("long").alias("copies"))
    changes = changes.mapInArrow(_combined, changes.schema)
    if index is not None:
        kept = index.select(F.lit(STORED).alias("kind"), "digest", F.col("keep_id").alias("doc_id"), F.col("group_size").alias("copies"))
        changes = changes.unionByName(kept)
    if deleted is not None:
        nothing = F.lit(None).cast("long")
        changes = changes.unionByName(deleted.select(F.lit(DELETED).alias("kind"), "digest", nothing.alias("doc_id"), nothing.alias("copies")))
    return changes.repartition("digest").sortWithinPartitions("kind").mapInArrow(_shard, INDEX_SCHEMA)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each kind of change and digest of a batch."""
    for batch in batches:
        table = pa.table(batch).group_by(["kind", "digest"]).aggregate([("doc_id", "min"), ("copies", "sum")])
        yield from table.select(["kind", "digest", "doc_id_min", "copies_sum"]).rename_columns(batch.schema.names).to_batches()


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply one partition's changes, in their order, and return the digests that live then."""
    shard = DigestShard()
    for batch in _combined(batches):
        kinds = batch.column("kind").to_numpy()
        for kind in np.unique(kinds):
            part = batch.filter(pa.array(kinds == kind))
            digests, ids, copies = (part.column(name).to_pylist() for name in ("digest", "doc_id", "copies"))
            if kind == DELETED:
                shard.remove(digests)
            else:
                shard.add(digests, ids, copies)
    rows = iter(shard.rows.items())
    while part := list(islice(rows, 50_000)):
        columns = zip(*((digest, keep_id, size) for digest, (keep_id, size) in part))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], names=["digest", "keep_id", "group_size"])


def mark_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), which document of its group of equal texts stays.

    Returns ``doc_id``, ``digest``, ``keep_id`` (the group's smallest ``doc_id``), ``group_size`` (rows)
    and ``kept``. Null and blank texts are texts like any other. A null ``doc_id`` stays only where no
    copy has an id. Rows that repeat a ``doc_id`` and text are one document: all of them stay or none.
    """
    keyed = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    return keyed.join(update_index(None, keyed), "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`mark_copies` does not keep; all columns stay as they are."""
    own_id, own_digest = free_name(docs, "_kept_id"), free_name(docs, "_kept_digest")
    kept = mark_copies(docs).where("kept").select(F.col("doc_id").alias(own_id), F.col("digest").alias(own_digest))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (text_digest(F.col("text")) == F.col(own_digest))
    return docs.join(kept, same, "left_semi")
