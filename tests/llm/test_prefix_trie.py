"""The prefix trie against a plain dictionary of prefixes, and centroid sums against a plain recursion."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starwright.llm import prefix_trie as trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    rows = set()
    for prefix, found in members.items():
        below = [q for q in members if q[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(c for c in found if len(conversations[c]) == len(prefix)))
        rows.add((
            min(found), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(found), len(children[prefix]),
            sum(not children[q] for q in below), sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("segment", [3, 4096])
def test_trie_equals_dictionary(spark, monkeypatch, segment):
    monkeypatch.setattr(trie, "SEGMENT_TURNS", segment)
    monkeypatch.setattr(trie, "SHARE_ROWS", 40)
    draw = random.Random(segment)
    # Made-up chats: few different turns, so that many begin alike, with copies and one without turns.
    chats = {i: [(draw.choice(["user", ""]), draw.choice(["hi", "é", ""])) for _ in range(draw.randint(0, 5))] for i in range(-3, 60)}
    chats |= {100 + i: [("user", "hi")] * 12 for i in range(5)} | {200: [], 5000: [("user", "hi")] * 12, 90_000: [("user", "hi")]}
    rows = [(c, i + 1, *t) for c, turns in chats.items() for i, t in enumerate(turns)] + [(c, 0, "", "") for c, turns in chats.items() if not turns]
    found = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, position long, role string, text string").repartition(3)).collect()
    assert {tuple(r) for r in found} == expected(chats) and len(found) == len(expected(chats))


def test_centroid_sums():
    draw = random.Random(2)
    for n in (1, 2, 9, 300):
        for back in (1, 3, n):
            parents = np.array([-1 if v == 0 or draw.random() < 0.02 else draw.randrange(max(0, v - back), v) for v in range(n)])
            values = np.array([[draw.randrange(9), 1] for _ in range(n)])
            sums = values.copy()
            for v in range(n - 1, 0, -1):
                if parents[v] >= 0:
                    sums[parents[v]] += sums[v]
            assert (trie.centroid_totals(parents, values) == sums).all()


def test_turns_are_numbered_in_order(spark):
    # Made-up turns: nulls, a tie, a repeated row and a conversation that spans several ranges.
    rows = [(1, None, "b", "x"), (1, 3, None, None), (1, 2, "a", "z"), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, None, None, None)]
    rows += [(3, i, "user", str(i)) for i in range(2000)]
    found = trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)).collect()
    by_conversation = {c: [(r.role, r.text) for r in sorted(found, key=lambda r: r.position) if r.conv_id == c] for c in (1, 2, 3)}
    assert by_conversation[1] == [("b", "x"), ("a", "y"), ("a", "y"), ("a", "z"), ("", "")] and by_conversation[2] == [("", "")]
    assert [int(t) for _, t in by_conversation[3]] == list(range(2000))
    assert sorted(r.position for r in found if r.conv_id == 3) == list(range(1, 2001))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(trie.number_turns(none)).count() == 0
