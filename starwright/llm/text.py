"""Helpers shared by the text operators: bounded slices of Arrow columns and code-point tables."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text handed to one round of array work, in bytes. It bounds a task's memory, not its result:
#: a longer text is a slice of its own.
SLICE_BYTES = 600_000

#: Unicode's White_Space characters.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The column's texts in order, as lists of about ``limit`` bytes; a null counts as an empty text."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // limit
    edges = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)]):
        if end > start:
            yield [t or "" for t in column.slice(start, end - start).to_pylist()]


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added as long as ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def code_points(text: str) -> np.ndarray:
    """The text's code points as an array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


@lru_cache(maxsize=1)
def general_categories() -> np.ndarray:
    """The first letter of every code point's general category (``L``, ``N``, ``P``, ...), as bytes."""
    return np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), dtype=np.uint8)
