"""Packing tokenised documents into training sequences of a fixed length.

Best fit runs over the histogram of piece lengths, never over documents: for each length, longest
first, all pieces of that length are laid into the fullest open sequences that still have room for
them. The histogram has as many rows as a sequence has tokens, so this plan is small at any corpus
size. Every piece then takes the slot planned for its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm.text import text_slices
from starwright.session import stored

#: Words whose ids a worker remembers; when full, it starts over.
CACHED_WORDS = 600_000

# The tokenizer ignores letter case and never joins a word with the mark that ends it, so one word
# needs no more than one entry for its spellings.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CLOSED = re.compile(rb"(?<=[a-z])([.,])(?=\s|\Z)")

#: Pieces of one length are ranked in cells of about so many rows, so that a frequent length is split.
ROWS_PER_CELL = 1_000


class WordEncoder:
    """Token ids of whole texts by a tokenizer that drops white space, so that each word stands alone."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.packed: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        lower = text.encode("utf-8", "surrogatepass").translate(_LOWER)
        words = _CLOSED.sub(rb" \1", lower).split()  # of bytes: at ASCII white space only
        packed = list(map(self.packed.get, words))
        if None in packed:
            new = list({w for w, ids in zip(words, packed) if ids is None})
            if len(self.packed) + len(new) > CACHED_WORDS:
                self.packed.clear()
                new = list(set(words))
            encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
            self.packed.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, encoded))
            packed = list(map(self.packed.__getitem__, words))
        return b"".join(packed)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_pieces(text: Column, tokenizer_file: str, end_id: int, capacity: int) -> Column:
    """The text's tokens and a closing ``end_id``, cut into pieces of ``capacity`` tokens.

    Returns ``array<binary>``; each piece holds little-endian unsigned 32-bit ids. Only the last one
    may be shorter. A null or empty text is the closing token alone.
    """

    @F.arrow_udf("array<binary>")
    def pieces_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end, size = word_encoder(tokenizer_file), end_id.to_bytes(4, "little"), 4 * capacity
        for column in batches:
            out = []
            for texts in text_slices(column):
                for text in texts:
                    ids = encoder.encode(text) + end
                    out.append([ids[i : i + size] for i in range(0, len(ids), size)])
            yield pa.array(out, pa.list_(pa.binary()))

    return pieces_of(text)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit over counts: ``histogram`` has the number of pieces of each length.

    Returns runs of slots ``(length, first rank, slots, first sequence, offset)``: the pieces of that
    length ranked from ``first rank`` on go to successive sequences, at that offset. The number of
    runs depends on the capacity, not on the number of pieces.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room left: (first sequence, sequences)
    rooms: list[int] = []
    sequences = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_runs:
                open_runs[room] = []
                insort(rooms, room)
            open_runs[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            fits = room // length
            full = min(n, left // fits)  # sequences that take as many pieces as fit
            for i in range(fits if full else 0):
                slots.append((length, rank, full, first, capacity - room + i * length))
                rank += full
            left -= full * fits
            leave(room - fits * length, first, full)
            rest = min(left, fits - 1) if full < n else 0  # the last pieces share one more sequence
            for i in range(rest):
                slots.append((length, rank, 1, first + full, capacity - room + i * length))
                rank += 1
            left -= rest
            leave(room - rest * length, first + full, bool(rest))
            leave(room, first + full + bool(rest), n - full - bool(rest))
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset`` (both long).

    ``pieces`` has ``length`` (1 to ``capacity``), ``doc_id`` and ``piece``; other columns stay, but for those of the two names. Rows
    that repeat a ``doc_id`` and ``piece`` each get a place. The pieces are written once to the shared
    checkpoint folder, so their tokens are not computed again for the histogram and the ranks.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    lengths = pa.array(list(histogram), pa.int64())
    cells = pa.array([-(-c // ROWS_PER_CELL) for c in histogram.values()], pa.int64())
    cells = spark.createDataFrame(pa.table({"_length": lengths, "_cells": cells}))
    ranked = pieces.join(F.broadcast(cells), F.col("length") == F.col("_length")).withColumn(
        "_cell", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_cells"))
    )
    before = (
        ranked.groupBy("_length", "_cell").count()
        .select(
            F.col("_length").alias("_l"), F.col("_cell").alias("_c"),
            (F.sum("count").over(Window.partitionBy("_length").orderBy("_cell")) - F.col("count")).alias("_before"),
        )
    )
    in_cell = F.row_number().over(Window.partitionBy("_length", "_cell").orderBy("doc_id", "piece"))
    ranked = (
        ranked.withColumn("_in_cell", in_cell)
        .join(before, (F.col("_length") == F.col("_l")) & (F.col("_cell") == F.col("_c")))
        .withColumn("_rank", F.col("_before") + F.col("_in_cell") - 1)
    )
    return ranked.select(*pieces.columns, F.inline(F.array(_place(F.col("_length"), F.col("_rank"), histogram, capacity))))


def _place(length: Column, rank: Column, histogram: dict[int, int], capacity: int) -> Column:
    """The planned sequence and offset of the piece with this length and rank."""
    slots = np.array(sorted(plan_slots(histogram, capacity)), dtype=np.int64).reshape(-1, 5)

    @F.arrow_udf("sequence_id long, offset long")
    def place_of(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted, ranks = lengths.to_numpy(), ranks.to_numpy()
        step = int(slots[:, 1].max(initial=0)) + int(slots[:, 2].max(initial=0)) + 1
        run = np.searchsorted(slots[:, 0] * step + slots[:, 1], wanted * step + ranks, side="right") - 1
        _, first_rank, _, first_sequence, offset = slots[run].T
        return pa.StructArray.from_arrays(
            [pa.array(first_sequence + ranks - first_rank), pa.array(offset)], names=["sequence_id", "offset"]
        )

    return place_of(length, rank)
