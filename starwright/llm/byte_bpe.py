"""Byte-level BPE encoding and decoding.

Text is cut into pre-tokens (contractions, words, numbers, punctuation and white space, a single
space going with what follows it), and each pre-token's bytes are merged pairwise by rank.

The cuts are found without a regular expression. Every code point has a class, every class is a
transition of a small automaton, and transitions compose associatively. So a long text is laid out
as a table whose columns are advanced together, the rows' composed transitions are scanned in
logarithmically many steps, and one lookup then gives the automaton's state at every character.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.text import WHITE_SPACE, code_points, general_categories, text_slices

# Character classes. The letters of the contractions 's 't 'm 'd 're 've 'll have their own.
END, SPACE, BLANK, QUOTE, OTHER, NUMBER, LETTER, STMD, R, V, E, L = range(12)

# Automaton states, named for what the last character belongs to. QUOTED: an apostrophe that may
# open a contraction; the next three: its first letter has been read; SHORT: a whole contraction.
S_END, S_SPACE, S_BLANK, S_OTHER, S_NUMBER, S_WORD, QUOTED, Q_R, Q_V, Q_L, SHORT = range(11)

#: Pieces whose encoding a worker remembers; when full, it starts over. Longer pieces are rare and are not
#: remembered, so that the memory held has a bound too.
CACHED_PIECES = 300_000
CACHED_LENGTH = 48


def _next_state(state: int, kind: int) -> int:
    fixed = {END: S_END, SPACE: S_SPACE, BLANK: S_BLANK, OTHER: S_OTHER, NUMBER: S_NUMBER}
    if kind in fixed:
        return fixed[kind]
    if kind == QUOTE:
        return S_OTHER if state in (S_OTHER, QUOTED, S_SPACE) else QUOTED
    contracted = {
        (QUOTED, STMD): SHORT, (QUOTED, R): Q_R, (QUOTED, V): Q_V, (QUOTED, L): Q_L,
        (Q_R, E): SHORT, (Q_V, E): SHORT, (Q_L, L): SHORT,
    }
    return contracted.get((state, kind), S_WORD)


class _Automaton:
    """All compositions of the classes' transitions, with tables to compose and apply them."""

    def __init__(self) -> None:
        steps = [tuple(_next_state(s, k) for s in range(11)) for k in range(12)]
        known = {tuple(range(11)): 0}
        for f in known_so_far(known, steps):
            known.setdefault(f, len(known))
        functions = np.array(list(known), dtype=np.uint8)
        find = {f: i for f, i in known.items()}
        #: after[f, k]: function f followed by class k
        self.after = np.array([[find[tuple(s[x] for x in f)] for s in steps] for f in known], dtype=np.uint16)
        #: then[f, g]: function f followed by function g
        self.then = np.array([[find[tuple(g[x] for x in f)] for g in known] for f in known], dtype=np.uint16)
        #: apply[f, s]: the state that f makes of state s
        self.apply = functions

    def states(self, kinds: np.ndarray, width: int = 128) -> np.ndarray:
        """The state after each character, from the start state."""
        n = len(kinds)
        rows = -(-n // width)
        table = np.zeros(rows * width, dtype=np.uint8)
        table[:n] = kinds
        table = np.ascontiguousarray(table.reshape(rows, width).T)
        prefix = np.empty((width, rows), dtype=np.uint16)
        so_far = np.zeros(rows, dtype=np.uint16)
        for column in range(width):
            so_far = self.after[so_far, table[column]]
            prefix[column] = so_far
        total, reach = so_far.copy(), 1
        while reach < rows:
            total[reach:] = self.then[total[:-reach], total[reach:]]
            reach *= 2
        entered = np.zeros(rows, dtype=np.uint8)
        entered[1:] = self.apply[total[:-1], S_END]
        return self.apply[prefix, entered].T.reshape(-1)[:n]


def known_so_far(known: dict, steps: list[tuple]) -> Iterator[tuple]:
    """Every function that composing ``steps`` can make, each once it is first reached."""
    queue, seen = list(known), set(known)
    while queue:
        f = queue.pop()
        for step in steps:
            g = tuple(step[x] for x in f)
            if g not in seen:
                seen.add(g)
                queue.append(g)
                yield g


@lru_cache(maxsize=1)
def _automaton() -> _Automaton:
    return _Automaton()


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    categories = general_categories()
    classes[categories == ord("L")] = LETTER
    classes[categories == ord("N")] = NUMBER
    classes[WHITE_SPACE] = BLANK
    classes[ord(" ")] = SPACE
    classes[ord("'")] = QUOTE
    for letters, kind in (("stmd", STMD), ("r", R), ("v", V), ("e", E), ("l", L)):
        classes[[ord(c) for c in letters]] = kind
    return classes


@lru_cache(maxsize=1)
def _continues() -> np.ndarray:
    """Whether a character in the second state goes on with the pre-token of one in the first."""
    same = np.zeros((11, 11), dtype=bool)
    same[S_SPACE, S_OTHER:] = True
    for a, b in (
        (S_OTHER, S_OTHER), (S_NUMBER, S_NUMBER), (S_WORD, S_WORD), (QUOTED, S_OTHER), (QUOTED, SHORT),
        (Q_R, SHORT), (Q_V, SHORT), (Q_L, SHORT), (Q_R, S_WORD), (Q_V, S_WORD), (Q_L, S_WORD),
    ):
        same[a, b] = True
    return same


def piece_starts(points: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """Positions at which a pre-token starts. ``ends`` are positions of separators between texts."""
    kinds = _character_classes()[points]
    if ends is not None:
        kinds[ends] = END
    now = _automaton().states(kinds)
    before = np.concatenate(([S_END], now[:-1])).astype(np.uint8)
    after = np.concatenate((now[1:], [S_END])).astype(np.uint8)
    blank = (now == S_SPACE) | (now == S_BLANK)
    start = ~_continues()[before, now]
    start &= ~((before == QUOTED) & (now >= Q_R) & (now <= Q_L) & (after == SHORT))
    inside = blank & ((before == S_SPACE) | (before == S_BLANK)) & ((after <= S_BLANK))
    return np.flatnonzero(start & ~inside)


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        vocabulary = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            vocabulary[rank] = token
        self.token_bytes = np.frombuffer(b"".join(vocabulary), dtype=np.uint8)
        self.token_ends = np.cumsum([len(t) for t in vocabulary])
        self.token_sizes = np.diff(self.token_ends, prepend=0)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All texts' bytes in a row, and the offset at which each text's start."""
        sizes = self.token_sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        shift = self.token_ends[ids] - ends[1:]
        data = self.token_bytes[np.repeat(shift, sizes) + np.arange(ends[-1])]
        return data.tobytes(), ends[offsets]


class PieceEncoder(TokenBytes):
    """Encodes texts pre-token by pre-token: each distinct one is merged once and then remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__(ranks)
        # The pattern takes a whole pre-token as one match, so that only the pair merging is left to do.
        self.merging = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.packed: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the offset at which each text's ids start (one more at the end)."""
        joined = "\0".join(texts) + "\0"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(code_points(joined), ends)
        cuts = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
        packed = self._packed(pieces)
        separators = np.searchsorted(starts, ends)
        for i in separators.tolist():
            packed[i] = b""
        before = np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4)
        return np.frombuffer(b"".join(packed), dtype="<i4"), np.concatenate(([0], before[separators]))

    def _packed(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as the bytes of an array."""
        known = self.packed
        if len(known) > CACHED_PIECES:
            known.clear()
        packed = list(map(known.get, pieces))
        for i in [i for i, ids in enumerate(packed) if ids is None]:
            piece = pieces[i]
            packed[i] = known.get(piece) or array("i", self.merging.encode_ordinary(piece)).tobytes()
            if len(piece) <= CACHED_LENGTH:
                known[piece] = packed[i]
        return packed


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The tokens of a rank file, whose lines hold a base64 token and its rank."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def piece_encoder(rank_file: str) -> PieceEncoder:
    """The encoder of a rank file; one for each worker."""
    return PieceEncoder(read_ranks(rank_file))


@lru_cache(maxsize=2)
def token_bytes(rank_file: str) -> TokenBytes:
    """The decoder of a rank file; one for each worker."""
    return TokenBytes(read_ranks(rank_file))


def encode(text: Column, rank_file: str) -> Column:
    """The text's token ids, ``array<int>``; a null or empty text has none.

    ``rank_file`` must be readable on every worker. Strings that look like special tokens are
    ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(rank_file)
        for column in batches:
            parts = [encoder.encode(texts) for texts in text_slices(column)]
            lists = [pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(ids)) for ids, o in parts]
            yield pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    return ids_of(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that the token ids stand for, ``binary``; a null list gives no bytes."""

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = token_bytes(rank_file)
        for column in batches:
            texts = []
            for start in range(0, len(column), 256):
                part = column.slice(start, 256).fill_null([])
                flat = part.flatten().to_numpy(zero_copy_only=False)
                offsets = part.offsets.to_numpy() - part.offsets[0].as_py()
                data, at = decoder.decode(flat, offsets)
                texts += [data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.array(texts, pa.binary())

    return bytes_of(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """Encode the text, decode its ids again, and digest both, without passing either on.

    Returns a struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by blanks) and
    ``decoded_sha256`` (of the decoded bytes). A null counts as an empty text.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(rank_file)
        names = [str(i) for i in range(len(encoder.token_ends))]
        for column in batches:
            counts, encoded, decoded = [], [], []
            for texts in text_slices(column):
                ids, offsets = encoder.encode(texts)
                data, at = encoder.decode(ids, offsets)
                for a, b, c, d in zip(offsets[:-1].tolist(), offsets[1:].tolist(), at[:-1].tolist(), at[1:].tolist()):
                    counts.append(b - a)
                    encoded.append(sha256(" ".join(map(names.__getitem__, ids[a:b].tolist())).encode()).hexdigest())
                    decoded.append(sha256(data[c:d]).hexdigest())
            columns = [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests_of(text)
