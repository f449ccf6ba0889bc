"""Language identification of mixed-language text.

A word's script narrows its candidate languages, and its character trigrams score them. Over a
document's words, Viterbi decoding with a penalty for switching gives the best sequence of languages,
so that one odd word does not break a span. The document's language is the one with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.text import code_points, free_name, general_categories, text_slices

UNDETERMINED = "und"

#: A model is fitted on about so many different texts of each language at most.
SAMPLE_DOCUMENTS = 400
#: Trigrams are counted by hash.
FEATURES = 1 << 16
#: What a switch of language between two words costs, in natural log units.
SWITCH_PENALTY = 12.0
#: So many words of one language in a row are credible in a text that has no main language.
CREDIBLE_WORDS = 3
#: A language is a candidate for a script that at least this share of its letters is written in.
SCRIPT_SHARE = 0.01

#: First code points of runs of one script; letters outside them count as Latin's neighbours, script 0.
SCRIPTS = {
    "Latin": 0x0041, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600,
    "Devanagari": 0x0900, "Bengali": 0x0980, "Gurmukhi": 0x0A00, "Gujarati": 0x0A80, "Oriya": 0x0B00, "Tamil": 0x0B80,
    "Telugu": 0x0C00, "Kannada": 0x0C80, "Malayalam": 0x0D00, "Sinhala": 0x0D80, "Thai": 0x0E00, "Lao": 0x0E80,
    "Tibetan": 0x0F00, "Myanmar": 0x1000, "Georgian": 0x10A0, "Hangul Jamo": 0x1100, "Ethiopic": 0x1200, "Khmer": 0x1780,
    "Mongolian": 0x1800, "Latin Additional": 0x1E00, "Greek Extended": 0x1F00, "Kana": 0x3040, "Han": 0x3400,
    "Yi": 0xA000, "Hangul": 0xAC00, "Other": 0xD7B0,
}
_STARTS = np.array(list(SCRIPTS.values()))


@dataclass
class Words:
    """The words of some texts: runs of letters, in lower case."""

    features: np.ndarray  # hashed trigrams, word by word
    feature_starts: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    text_starts: np.ndarray  # each text's first word; one more at the end


def words_of(texts: list[str]) -> Words:
    lowered = [t.lower() for t in texts]
    points = code_points("\n".join(lowered) + "\n").astype(np.int64)
    letter = general_categories()[points] == ord("L")
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    # The blanks around a word are part of its first and last trigram.
    padded = np.concatenate(([0], np.where(letter, points, 0), [0]))
    trigram = (padded[:-2] * 0x9E3779B1 + padded[1:-1] * 0x85EBCA77 + padded[2:] * 0xC2B2AE3D) & 0xFFFFFFFF
    features = ((trigram ^ (trigram >> 15)) * 0x2C1B3C6D >> 12) & (FEATURES - 1)
    sizes = ends - starts
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    return Words(
        features[letter],
        np.cumsum(sizes) - sizes,
        sizes,
        np.searchsorted(_STARTS, points[starts], side="right"),
        np.searchsorted(starts, np.concatenate(([0], text_ends))),
    )


@dataclass
class LanguageModel:
    """Trigram log probabilities by language, and which languages each script is a candidate for."""

    languages: list[str]
    weights: np.ndarray  # (FEATURES, languages)
    allowed: np.ndarray  # (scripts, languages)

    @staticmethod
    def fit(texts: list[str], languages: list[str]) -> LanguageModel:
        names = sorted(set(languages))
        counts = np.full((FEATURES, len(names)), 0.1)
        scripts = np.zeros((len(SCRIPTS) + 1, len(names)))
        for i, name in enumerate(names):
            for text in (t for t, own in zip(texts, languages) if own == name):
                words = words_of([text])
                counts[:, i] += np.bincount(words.features, minlength=FEATURES)
                scripts[:, i] += np.bincount(words.script, words.letters, minlength=len(SCRIPTS) + 1)
        allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        allowed[~allowed.any(axis=1)] = True  # a script that no language is known to use excludes none
        return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32), allowed)

    def label_words(self, words: Words) -> np.ndarray:
        """Each word's language, as decoded over its whole text."""
        count = len(self.languages)
        scores = np.add.reduceat(self.weights[words.features], words.feature_starts, axis=0) if len(words.letters) else np.zeros((0, count), np.float32)
        scores[~self.allowed[words.script]] -= 1000
        lengths = np.diff(words.text_starts)
        order = np.argsort(-lengths, kind="stable")
        firsts, lengths = words.text_starts[:-1][order], lengths[order]
        longest = int(lengths.max(initial=0))
        active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts longer than each position
        label = np.min_scalar_type(count - 1)
        came_from = np.zeros((len(scores), count), dtype=label)
        own = np.arange(count, dtype=label)
        best = np.zeros((len(lengths), count), dtype=np.float32)
        for at in range(longest):
            n = active[at]
            now = best[:n]
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top][:, None] - SWITCH_PENALTY
            rows = firsts[:n] + at
            came_from[rows] = np.where(now >= switched, own, top[:, None])
            now = np.maximum(now, switched) + scores[rows]
            best[:n] = now - now.max(axis=1, keepdims=True)
        labels = np.zeros(len(scores), dtype=label)
        state = best.argmax(axis=1)
        for at in range(longest - 1, -1, -1):
            rows = firsts[: active[at]] + at
            labels[rows] = state[: active[at]]
            state[: active[at]] = came_from[rows, state[: active[at]]]
        return labels

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray, pa.Array]:
        """Each text's language, its share of the letters, and the spans of words of one language."""
        words = words_of(texts)
        labels = self.label_words(words)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.text_starts))
        count = len(self.languages)
        letters = np.bincount(owner * count + labels, words.letters, minlength=len(texts) * count).reshape(len(texts), count)
        total = letters.sum(axis=1)
        top = letters.argmax(axis=1)
        names = [self.languages[i] if n else UNDETERMINED for i, n in zip(top.tolist(), total.tolist())]
        new = np.ones(len(labels), dtype=bool)
        new[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        spans = pa.StructArray.from_arrays(
            [
                pa.array(np.array([*self.languages, ""], dtype=object)[labels[at]], pa.string()),
                pa.array((at - words.text_starts[owner[at]]).astype(np.int32)),
                pa.array(np.diff(at, append=len(labels)).astype(np.int32)),
            ],
            names=["lang", "first_word", "words"],
        )
        starts = np.searchsorted(owner[at], np.arange(len(texts) + 1))
        return names, letters.max(axis=1) / np.maximum(total, 1), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), spans)


def fit_languages(docs: DataFrame, training: Column) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of the rows where ``training`` holds and ``lang`` is known.

    About ``SAMPLE_DOCUMENTS`` texts of each language are used, drawn by a hash; copies count once.
    """
    known = docs.where(training & F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["count"] for r in known.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((FEATURES, 1), np.float32), np.ones((len(SCRIPTS) + 1, 1), bool))
    size = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[F.col("lang")]
    drawn = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30) * size < SAMPLE_DOCUMENTS
    sample = known.where(drawn | (size <= SAMPLE_DOCUMENTS)).dropDuplicates(["lang", "hash"]).toArrow()
    return LanguageModel.fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, spans>``: the text's main language and its share of the letters (0 to 1).

    A text that is null or has no letter is ``und`` with score 0 and no spans. Spans are in words
    (runs of letters).
    """

    @F.arrow_udf("lang string, score double, spans array<struct<lang: string, first_word: int, words: int>>")
    def languages_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for texts in text_slices(column):
                names, shares, spans = model.identify(texts)
                parts.append(pa.StructArray.from_arrays([pa.array(names), pa.array(shares), spans], names=["lang", "score", "spans"]))
            yield pa.concat_arrays(parts) if parts else _nothing(model)

    return languages_of(text)


def _nothing(model: LanguageModel) -> pa.Array:
    names, shares, spans = model.identify([""])
    return pa.StructArray.from_arrays([pa.array(names), pa.array(shares), spans], names=["lang", "score", "spans"]).slice(1)


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float = 0.5) -> DataFrame:
    """``docs`` whose text has a credible language; all columns stay.

    That is one that ``least_share`` of the letters are in, or one of several that has
    ``CREDIBLE_WORDS`` words in a row. A model that knows no language keeps every text with letters.
    """
    name = free_name(docs, "_found")
    found = F.col(name)
    main = (found["lang"] != UNDETERMINED) & (found["score"] >= least_share)
    span = F.exists(found["spans"], lambda s: (s["lang"] != UNDETERMINED) & (s["words"] >= CREDIBLE_WORDS))
    credible = found["score"] > 0 if model.languages == [UNDETERMINED] else main | span
    return docs.withColumn(name, identify(F.col("text"), model)).where(credible).drop(name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
