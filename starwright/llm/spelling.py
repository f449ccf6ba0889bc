"""Spelling variants: words one edit apart, grouped under their most frequent spelling.

Permuterm rotations find the neighbours. Of a word closed by a terminator, all rotations are made. The
rotation that starts just behind an edited character ends with that character, so words that differ by one
replacement share everything before it, and a word without the character has exactly that rest as a
rotation of its own. Rotations are dealt by this rest and sorted, and each group is read once: it holds
at most one word for each letter of the alphabet, and one without the letter. No pairs are made; every
member takes the group's counts and its best other member.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.text import text_slices
from starwright.session import stored

#: Ends a word in its rotations; no letter.
TERMINATOR = "\0"

#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000

# The letters a-z and U+00C0 to U+00FF, A-Z as a-z, every other character of Latin-1 as a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The text's maximal runs of letters (a-z, A-Z, U+00C0 to U+00FF), in Latin-1 and with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word occurs in the column ``text`` of all rows: ``word`` and ``n``.

    Words are runs of letters (see :func:`letter_runs`) of at least ``min_length`` characters. Nulls and
    texts without letters have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= min_length]
            columns = [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for texts in text_slices(batch["text"]):
                for text in texts:
                    counts.update(letter_runs(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Every rotation under the rest that it shares with its neighbours, as an array of structs.

    ``skips`` marks a rotation without its last character. A character deleted anywhere in a run of equal
    ones leaves the same word, so only the run's last character ``deletes``.
    """
    ring, size = F.concat(word, F.lit(TERMINATOR), word), F.length(word)

    def skipping(at: Column) -> Column:
        edited, following = F.substring(word, at, F.lit(1)), F.substring(word, at + 1, F.lit(1))
        return F.struct(F.substring(ring, at + 1, size).alias("rest"), F.lit(1).alias("skips"), (edited != following).cast("int").alias("deletes"))

    def whole(at: Column) -> Column:
        return F.struct(F.substring(ring, at, size + 1).alias("rest"), F.lit(0).alias("skips"), F.lit(0).alias("deletes"))

    return F.concat(F.transform(F.sequence(F.lit(1), size), skipping), F.transform(F.sequence(F.lit(1), size + 1), whole))


def neighbours(counts: DataFrame) -> DataFrame:
    """For each word with any neighbour: ``n_near`` of them, and ``best``, the most frequent one.

    Two words are neighbours if they differ by one inserted, deleted or replaced character. Among equally
    frequent ones the first in code-point order is the best. ``counts`` holds each ``word`` once, with its ``n``.
    """
    rotations = counts.select("word", (-F.col("n")).alias("rank"), F.inline(_rotations(F.col("word"))))
    group = Window.partitionBy("rest")
    by_rank = group.orderBy("rank", "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("rank", "word")
    first, second = F.first(member).over(by_rank), F.nth_value(member, 2).over(by_rank)
    size, skips, deletes = F.count(F.lit(1)).over(by_rank), F.sum("skips").over(by_rank), F.sum("deletes").over(by_rank)
    near = F.when(F.col("skips") == 0, F.col("_deletes")).otherwise(F.col("_skips") - 1 + F.col("deletes") * (F.col("_size") - F.col("_skips")))
    read = rotations.select(
        "word", "skips", "deletes", size.alias("_size"), skips.alias("_skips"), deletes.alias("_deletes"), first.alias("_first"), second.alias("_second")
    ).where(F.col("_size") > 1)
    other = F.when(F.col("_first.word") == F.col("word"), F.col("_second")).otherwise(F.col("_first"))
    best = read.select("word", near.alias("near"), other.alias("other")).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("other").alias("best"))
    return best.select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.rank")).alias("best_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the form's own form, and so on: ``word`` and its last one, ``root``.

    ``forms`` must be free of cycles. Each round doubles the steps taken, so few are needed.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(reached.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word-forms")
        reached = further.select("word", "root")
        if further.where("_moved").isEmpty():
            return reached


def spelling_groups(counts: DataFrame, ratio: float = 2) -> DataFrame:
    """The usual form of every word: its most frequent neighbour, if at least ``ratio`` times as frequent.

    Returns ``word``, ``form`` (null if it has none), ``root`` (the form's form, and so on to the last; the
    word itself if it has no form), ``n``, ``n_near`` and ``form_n``. ``counts`` holds each ``word`` once,
    with its ``n``; ``ratio`` must be above 1. No words give no rows.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    is_form = F.col("best_n") >= ratio * F.col("n")
    found = counts.join(neighbours(counts), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n"),
    )
    found = stored(found, "word-neighbours")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
