"""Packing by concatenation: all documents form one stream of tokens, cut into fixed windows.

Each input partition is tokenised once and stored with the running total of its tokens. A prefix sum
over the partitions' totals then places every document in the stream, and the window borders inside
a document cut it into pieces, the boundary records. What remains after the last full window is cut
into lengths that are powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.llm.packing import word_encoder
from starwright.llm.text import text_slices
from starwright.session import stored

_STREAM = (
    T.StructType().add("_ids", T.BinaryType()).add("_block", T.IntegerType()).add("_before", T.LongType()).add("doc_tokens", T.LongType())
)

#: What :func:`pack_stream` adds to a document's columns.
PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_stream(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenise ``text`` (null: empty) and close each document with ``end_id``.

    ``text`` is replaced by ``_ids`` (little-endian unsigned 32-bit), the partition ``_block`` and the
    tokens ``_before`` the document in it, and ``doc_tokens``. All of a partition's values come from the
    one task attempt that stored it, so they fit together whatever order a repeated task reads its rows in.
    """
    kept = [c for c in docs.columns if c != "text" and c not in (*_STREAM.names, *PIECE_COLUMNS)]
    schema = T.StructType([docs.schema[c] for c in kept] + _STREAM.fields)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, block, total = word_encoder(tokenizer_file), end_id.to_bytes(4, "little"), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                rows = batch.slice(at, len(texts)).select(kept)
                at += len(texts)
                ids = [encoder.encode(t) + end for t in texts]
                sizes = [len(i) // 4 for i in ids]
                before = []
                for n in sizes:
                    before.append(total)
                    total += n
                added = [pa.array(ids, pa.binary()), pa.array([block] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=schema.names)

    return docs.select(*kept, F.col("text").cast("string")).mapInArrow(tokenise, schema)


def tail_windows(total: int, capacity: int) -> list[int]:
    """Where the windows after the last full one start, and where the stream ends.

    The rest is cut by its binary digits, longest first: 11 tokens become windows of 8, 2 and 1.
    """
    starts, rest = [total - total % capacity], total % capacity
    while rest:
        size = 1 << (rest.bit_length() - 1)
        starts.append(starts[-1] + size)
        rest -= size
    return starts


def pack_stream(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Lay all documents end to end and cut the stream into sequences of ``capacity`` tokens.

    Returns one row for each piece: the document's columns but ``text``, then ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (its place
    in the sequence). Columns of ``docs`` with these names, or that of a working column (``_ids``,
    ``_block``, ``_before``), are left out. Each row is a document, repeated ones too; a null or empty text
    is its closing token alone, and an empty table gives no rows.
    """
    stream = stored(token_stream(docs, tokenizer_file, end_id), "token-stream")
    # One row for each partition of the input: the ordered window and the join see nothing else.
    totals = stream.groupBy("_block").agg(F.sum("doc_tokens").alias("_total"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(totals.select("_block", "_total", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base")), "stream-blocks")
    total = places.agg(F.sum("_total")).first()[0] or 0
    placed = stream.join(F.broadcast(places.drop("_total")), "_block").withColumn("_at", F.col("_base") + F.col("_before"))
    piece = F.inline(_pieces(F.col("_at"), F.col("doc_tokens"), F.col("_ids"), tail_windows(total, capacity), capacity))
    others = [c for c in stream.columns if c not in (*_STREAM.names, *PIECE_COLUMNS)]
    return placed.select(*others, "doc_tokens", piece).select(*others, *PIECE_COLUMNS)


def _pieces(at: Column, tokens: Column, ids: Column, tail: list[int], capacity: int) -> Column:
    """The pieces of a document that starts at ``at`` in the stream, as an array of structs."""
    end, full = at + tokens, tail[0] // capacity
    last = F.floor((end - 1) / capacity)
    windows = F.transform(F.sequence(F.floor(at / capacity), last), lambda w: w * capacity)
    borders = F.filter(F.concat(windows, F.array(*[F.lit(t).cast("long") for t in tail[1:]])), lambda b: (b > at) & (b < end))
    starts = F.array_sort(F.array_distinct(F.concat(F.array(at), borders)))
    bounds = F.arrays_zip(starts.alias("a"), F.concat(F.slice(starts, 2, F.size(starts)), F.array(end)).alias("b"))

    def piece(bound: Column) -> Column:
        a, b = bound["a"], bound["b"]
        in_tail = [F.when(a >= t, F.lit(i)) for i, t in reversed(list(enumerate(tail[:-1])))]
        window_start = F.coalesce(*[F.when(a >= t, F.lit(t)) for t in reversed(tail[:-1])], F.floor(a / capacity) * capacity)
        number = F.coalesce(*[F.lit(full) + i for i in in_tail], F.floor(a / capacity))
        return F.struct(
            (a - at).alias("start"),
            (b - a).alias("length"),
            F.crc32(F.substring(ids, ((a - at) * 4 + 1).cast("int"), ((b - a) * 4).cast("int"))).alias("ids_crc32"),
            number.cast("long").alias("sequence_id"),
            (a - window_start).cast("long").alias("offset"),
        )

    return F.transform(bounds, piece)
