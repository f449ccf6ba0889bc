"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

from starwright.llm.near_dedup import near_groups


def expected(rows):
    sets = []
    for _, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root(j) == root(i) and rows[j][0] is not None]
        first = min(ids, default=None)
        out.append((doc_id, len(sets[i]), first, doc_id == first))
    return sorted(out, key=str)


def test_groups_equal_all_pairs(spark):
    # Made-up documents: chains and stars of edited copies, odd white space and letter case, nulls, repeats.
    draw = random.Random(5)
    rows = []
    for group in range(40):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 5, 30, 80, 200]))]
        for _ in range(draw.choice([1, 2, 3, 25])):
            copy = list(words)
            for _ in range(draw.randrange(0, 1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            if draw.random() < 0.3:
                words = copy
            rows.append((len(rows) * 7 % 1009, draw.choice([" ", "\n", "\x0b "]).join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n "), (None, "no id here at all"), (2003, "ONE two"), (2004, "one\tTWO "), (2004, "one\tTWO "), (2005, "É"), (2006, "é")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(5)
    assert sorted(map(tuple, near_groups(docs).collect()), key=str) == expected(rows)
    assert near_groups(docs.limit(0)).count() == 0
