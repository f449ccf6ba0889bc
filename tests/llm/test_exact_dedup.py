"""Exact deduplication against a plain grouping, and the cuckoo filter under insertion and deletion."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from starwright.llm.exact_dedup import CuckooFilter, DigestShard, drop_copies, mark_copies, text_digest, update_index

# Documents made up for this test: copies up to white space, nulls, blanks, repeated rows and ids.
ROWS = [
    (5, "a  b\n"), (3, "a b "), (9, "a\tb\x0b"), (4, "A b "), (1, None), (2, ""), (8, " "), (6, "\n\n"), (6, "\n\n"),
    (7, "é x"), (10, "é x"), (None, "only without id"), (None, "a b "), (11, "z" * 200_000), (12, "z" * 200_000),
] + [(100 + i, "hot text") for i in range(500)]


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_groups_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, digest string").repartition(4)
    out = mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")))
    assert sorted(map(tuple, out.collect()), key=str) == grouped(ROWS)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted((r[0] for r in grouped(ROWS) if r[3]), key=str)
    assert mark_copies(docs.limit(0)).count() == 0


def test_index_keeps_up_with_changes(spark):
    def keyed(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", text_digest(F.col("text")).alias("digest"))

    index = update_index(None, keyed([(1, "a"), (2, "b"), (3, "a"), (4, "c")]))
    index = update_index(index, keyed([(9, "b"), (0, "d"), (7, "a")]), keyed([(0, "a"), (0, "unknown")]).select("digest"))
    found = {(bytes(r.digest)[:4], r.keep_id, r.group_size) for r in index.collect()}
    expected = [("a", 7, 1), ("b", 2, 2), ("c", 4, 1), ("d", 0, 1)]
    assert found == {(hashlib.sha256(t.encode()).digest()[:4], k, n) for t, k, n in expected}


def test_filter_never_forgets_what_it_holds():
    draw = np.random.default_rng(3)
    hashes = draw.integers(0, 2**64, 20_000, dtype=np.uint64)
    held = CuckooFilter(20_000)
    held.insert(hashes)
    assert held.contains(hashes).all()
    assert held.contains(draw.integers(0, 2**64, 20_000, dtype=np.uint64)).mean() < 0.01
    held.delete(hashes[:15_000])
    assert held.contains(hashes[15_000:]).all() and held.contains(hashes[:15_000]).mean() < 0.01


def test_overflowing_shard_grows():
    shard, digests = DigestShard(), [hashlib.sha256(str(i).encode()).digest() for i in range(30_000)]
    size = shard.filter.table.size
    for i in range(0, 30_000, 1000):
        shard.add(digests[i : i + 1000], [1] * 1000, [1] * 1000)
    assert shard.filter.table.size > size and len(shard.rows) == 30_000
    shard.remove(digests[:10_000])
    shard.add(digests, [0] * 30_000, [1] * 30_000)
    assert [shard.rows[d][1] for d in digests] == [1] * 10_000 + [2] * 20_000
