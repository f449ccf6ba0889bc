"""Text quality by weak supervision, in built-in functions only.

Each rule looks at one measure of a text and votes that it is poor, that it is sound, or abstains.
No rule decides alone: expectation-maximisation over all documents' votes estimates how often each
rule votes poor on sound texts and on each kind of poor ones, and a text's votes together give the
probability that it is poor. The votes are counted by pattern first, so the estimation works on a table whose size
depends on the number of rules only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import exp, log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.text import free_name
from starwright.session import stored

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_symbol_runs``, ``n_capitals``, ``n_shouts``
    (exclamation marks), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` (words in five-word windows that occur twice or more), ``n_echoes``
    (words equal to the one before).
    """
    whole = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]+")).cast("long").alias("n_symbol_runs"),
            (F.length(whole) - F.length(F.regexp_replace(whole, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
            (F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
            _with(F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda lines: F.struct(
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            )).alias("lines"),
            _with(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.struct(
                _repeated(hashes).alias("n_repeat_words"),
                F.size(F.filter(hashes, lambda h, i: (i > 0) & (h == F.get(hashes, i - 1)))).cast("long").alias("n_echoes"),
            )).alias("repeats"),
        )

    return _with(F.array_remove(F.split(whole, BLANKS), ""), counts)


def _repeated(hashes: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more."""
    last = F.size(hashes) - WINDOW
    windows = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        def same(row: Column, i: Column) -> Column:
            return F.coalesce(F.get(found, i)["window"] == row["window"], F.lit(False))

        again = F.filter(found, lambda row, i: same(row, i - 1) | same(row, i + 1))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda row: row["at"])), start,
            lambda seen, at: F.struct((at + WINDOW).alias("end"), (seen["words"] + at + WINDOW - F.greatest(at, seen["end"])).alias("words")),
            lambda seen: seen["words"],
        )

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _with(F.sort_array(placed), covered)).otherwise(0)

    return F.when(last >= 1, _with(windows, count)).otherwise(0).cast("long")


@dataclass(frozen=True)
class Rule:
    """Votes poor where ``part / whole`` is above ``poor``, sound where it is at most ``sound``."""

    kind: str
    part: str
    whole: str
    sound: float
    poor: float


#: Poor texts are of several kinds, and each kind has rules that can confirm one another.
RULES = [
    Rule("symbols", "n_symbols", "word_chars", 0.002, 0.02),
    Rule("symbols", "n_symbol_runs", "n_words", 0.02, 0.1),
    Rule("shouting", "n_capitals", "word_chars", 0.15, 0.3),
    Rule("shouting", "n_shouts", "n_words", 0.01, 0.05),
    Rule("repetition", "lines.n_dup_lines", "lines.n_lines", 0.1, 0.3),
    Rule("repetition", "repeats.n_repeat_words", "n_words", 0.05, 0.15),
    Rule("repetition", "repeats.n_echoes", "n_words", 0.05, 0.15),
]
KINDS = ["sound", *dict.fromkeys(rule.kind for rule in RULES)]


def votes(measured: Column) -> list[Column]:
    """Each rule's vote: 1 for poor, -1 for sound, 0 where it abstains or has nothing to measure."""

    def value(name: str) -> Column:
        return reduce(lambda column, field: column[field], name.split("."), measured)

    return [
        F.when(value(r.whole) == 0, 0).when(value(r.part) > r.poor * value(r.whole), 1).when(value(r.part) <= r.sound * value(r.whole), -1).otherwise(0)
        for r in RULES
    ]


@dataclass(frozen=True)
class Accuracies:
    """Of each kind of text, its share and how often each rule that votes on it votes poor."""

    shares: tuple[float, ...]
    rates: tuple[tuple[float, ...], ...]

    def logs(self, kind: int) -> tuple[float, list[tuple[float, float]]]:
        """The log of a kind's share, and of each rule's votes for poor and for sound on it."""
        return log(self.shares[kind]), [(log(r), log(1 - r)) for r in self.rates[kind]]


#: Where the estimation starts, and for how many documents of each kind that counts as evidence.
START_WEIGHT = 20.0
START = Accuracies(
    tuple(0.91 if kind == "sound" else 0.03 for kind in KINDS),
    tuple(tuple(0.8 if rule.kind == kind else 0.01 for rule in RULES) for kind in KINDS),
)


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> Accuracies:
    """Expectation-maximisation over the number of documents with each pattern of votes."""
    found, kinds = START, range(len(KINDS))
    for _ in range(rounds):
        logs, weights = [found.logs(k) for k in kinds], [START_WEIGHT * share for share in START.shares]
        poor = [[START_WEIGHT * r for r in START.rates[k]] for k in kinds]
        voted = [[START_WEIGHT] * len(RULES) for _ in kinds]
        for pattern, n in patterns.items():
            likely = [exp(share + sum(by[v < 0] for v, by in zip(pattern, rates) if v)) for share, rates in logs]
            for k in kinds:
                part = n * likely[k] / sum(likely)
                weights[k] += part
                for rule, vote in enumerate(pattern):
                    voted[k][rule] += part * (vote != 0)
                    poor[k][rule] += part * (vote > 0)
        rates = tuple(tuple(min(max(p / v, 1e-4), 1 - 1e-4) for p, v in zip(poor[k], voted[k])) for k in kinds)
        found = Accuracies(tuple(w / sum(weights) for w in weights), rates)
    return found


def fit(measured: DataFrame) -> Accuracies:
    """The rules' accuracies over all rows of ``measured`` (column ``m`` of :func:`measures`)."""
    names = [f"v{i}" for i in range(len(RULES))]
    counted = measured.select(*(v.alias(n) for v, n in zip(votes(F.col("m")), names))).groupBy(names).count()
    return estimate({tuple(r[n] for n in names): r["count"] for r in counted.collect()})


def poor_probability(measured: Column, accuracies: Accuracies) -> Column:
    """The probability that a text is of a poor kind, given all rules' votes."""

    def likely(cast: Column, kind: int) -> Column:
        share, rates = accuracies.logs(kind)
        parts = (F.when(cast[i] > 0, bad).when(cast[i] < 0, good).otherwise(0.0) for i, (bad, good) in enumerate(rates))
        return F.exp(reduce(add, parts, F.lit(share)))

    def probability(cast: Column) -> Column:
        sound, *poor = (likely(cast, k) for k in range(len(KINDS)))
        return 1 - sound / reduce(add, poor, sound)

    return _with(F.array(*votes(measured)), probability)


def base_failed(measured: Column) -> Column:
    """Whether a text is too short to judge or repeats itself too much, whatever the rules say."""
    return (measured["n_words"] < 10) | (100 * measured["repeats"]["n_repeat_words"] > 20 * measured["n_words"])


def judge(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): its measures ``m``, ``base_failed``, ``p_poor`` and ``kept``.

    Every row is judged, also one that repeats another or has no id; a null or blank text fails.
    """
    measured = stored(docs.select("doc_id", measures(F.col("text")).alias("m")), "measures")
    judged = measured.withColumns({"base_failed": base_failed(F.col("m")), "p_poor": poor_probability(F.col("m"), fit(measured))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_poor") < 0.5))


def keep_sound(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`judge` does not keep; all columns stay as they are."""
    name = free_name(docs, "measured")
    measured = stored(docs.withColumn(name, measures(F.col("text"))), "measured")
    poor = poor_probability(F.col(name), fit(measured.select(F.col(name).alias("m"))))
    return measured.where(~base_failed(F.col(name)) & (poor < 0.5)).drop(name)
