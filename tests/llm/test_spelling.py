"""Spelling variants against a comparison of every word with every other one."""

from __future__ import annotations

import random
from collections import Counter

from starwright.llm.spelling import count_words, letter_runs, spelling_groups


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_groups_equal_brute_force(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 7))) for _ in range(400)}
    counts = {w: draw.choice([3, 5, 6, 11, 40, 200, 5000]) for w in words} | {"aaaaaaaaa": 3, "aaaaaaaa": 6, "lonely": 9}
    found = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == expected(counts)


def test_words_are_runs_of_letters(spark):
    # Texts made up for this test.
    texts = ["Straße STRASSE naïve×word œuvre", "it's l'Été\u0000Été 日本word", None, "", "12 34", "word_Word-WORD " * 2000]
    words = Counter(w.decode("latin-1") for t in texts if t for w in letter_runs(t))
    assert words["straße"] == 1 and words["naïve×word"] == 1 and words["uvre"] == 1 and words["Été"] == 2 and words["word"] == 6001
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    found = {r.word: r.n for r in count_words(docs, 4, 2).collect()}
    assert found == {w: n for w, n in words.items() if len(w) >= 4 and n >= 2}


def test_no_words(spark):
    none = count_words(spark.createDataFrame([(None,), ("",)], "text string"))
    assert spelling_groups(none).count() == 0
