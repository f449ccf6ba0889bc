"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments where no pre-token can span the cut: between a visible character and
white space. A segment tree keeps the characters and tokens of every subtree. An edit encodes the
segments that it touches, and their neighbours where the cut beside them no longer holds, and then
updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.byte_bpe import PieceEncoder, piece_encoder
from starwright.llm.text import WHITE_SPACE, text_slices

SEGMENT_CHARS = 512
_SPACE = "".join(re.escape(chr(c)) for c in WHITE_SPACE)
_SEGMENT = re.compile(rf"(?s).{{{SEGMENT_CHARS},}}?[^{_SPACE}](?=[{_SPACE}])|.+")
_CUT = re.compile(rf"(?s)[^{_SPACE}][{_SPACE}]")


class TokenTree:
    """One document's segments, with sums of characters and tokens over every subtree."""

    def __init__(self, segments: list[str], tokens: list[int], encoder: PieceEncoder) -> None:
        self.encoder, self.segments = encoder, segments or [""]
        self.leaves = 1 << (len(self.segments) - 1).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), dtype=np.int64)
        self.sums[self.leaves : self.leaves + len(segments)] = list(zip(map(len, segments), tokens)) or np.zeros((0, 2))
        level = self.leaves
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level : 2] + self.sums[level + 1 : 2 * level : 2]
            level //= 2
        self.encoded_chars = 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds a position, and the position where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return min(node - self.leaves, len(self.segments) - 1), start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.segments[leaf] = text
        node = leaf + self.leaves
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def _beside(self, leaf: int, step: int) -> int | None:
        """The nearest segment in a direction that is not empty."""
        leaf += step
        while 0 <= leaf < len(self.segments):
            if self.segments[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on; what lies beyond the text is ignored."""
        first, last, text = self.spliced(start, removed, inserted)
        self.replace(first, last, text, len(self.encoder.encode([text])[0]))

    def spliced(self, start: int, removed: int, inserted: str) -> tuple[int, int, str]:
        """The first and last segment that an edit changes, and the text that takes their place."""
        length = int(self.sums[1, 0])
        start = min(max(start, 0), length)
        stop = min(start + max(removed, 0), length)
        first, at = self._find(start)
        last = max(first, self._find(stop)[0])
        text = "".join(self.segments[first : last + 1])
        text = text[: start - at] + inserted + text[stop - at :]
        while (left := self._beside(first, -1)) is not None and not _CUT.fullmatch(self.segments[left][-1:] + text[:1]):
            first, text = left, self.segments[left] + text
        while (right := self._beside(last, 1)) is not None and not _CUT.fullmatch(text[-1:] + self.segments[right][:1]):
            last, text = right, text + self.segments[right]
        return first, last, text

    def replace(self, first: int, last: int, text: str, tokens: int) -> None:
        """Put a text and its number of tokens in the place of some segments."""
        self.encoded_chars += len(text)
        self._set(first, text, tokens)
        for leaf in range(first + 1, last + 1):
            if self.segments[leaf]:
                self._set(leaf, "", 0)


def token_trees(texts: list[str], encoder: PieceEncoder) -> Iterator[TokenTree]:
    """A tree for each text; all their segments are encoded in one go."""
    cut = [_SEGMENT.findall(text) for text in texts]
    tokens = np.diff(encoder.encode([s for segments in cut for s in segments])[1]).tolist() if any(cut) else []
    at = 0
    for segments in cut:
        yield TokenTree(segments, tokens[at : at + len(segments)], encoder)
        at += len(segments)


def edit_all(trees: list[TokenTree], edits: list[list[dict]], encoder: PieceEncoder) -> list[list[int]]:
    """Apply each document's edits in order; returns its tokens after each.

    Documents take turns: what their first edits changed is encoded in one go, then the second edits, and so on.
    """
    after: list[list[int]] = [[] for _ in trees]
    for turn in range(max(map(len, edits), default=0)):
        edited = [i for i, own in enumerate(edits) if turn < len(own)]
        changes = [edits[i][turn] for i in edited]
        spliced = [trees[i].spliced(c["start"] or 0, c["removed"] or 0, c["inserted"] or "") for i, c in zip(edited, changes)]
        tokens = np.diff(encoder.encode([text for _, _, text in spliced])[1]).tolist()
        for i, (first, last, text), count in zip(edited, spliced, tokens):
            trees[i].replace(first, last, text, count)
            after[i].append(trees[i].tokens)
    return after


COUNTS = pa.struct([("n_tokens", pa.int64()), ("after_edits", pa.list_(pa.int64())), ("encoded_chars", pa.int64())])


def edited_token_counts(text: Column, edits: Column, rank_file: str) -> Column:
    """``struct<n_tokens, after_edits, encoded_chars>``: a text's tokens before and after each of its edits.

    ``edits`` is ``array<struct<start: int, removed: int, inserted: string>>``, applied in order; each
    position is one of the text as the earlier edits left it. ``encoded_chars`` is what the edits had
    encoded again. A null text is an empty one, and null edits are none.
    """

    @F.arrow_udf("n_tokens long, after_edits array<long>, encoded_chars long")
    def counts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = piece_encoder(rank_file)
        for texts, edits in batches:
            rows = []
            for part in text_slices(texts):
                trees = list(token_trees(part, encoder))
                before = [tree.tokens for tree in trees]
                changes = [own or [] for own in edits.slice(len(rows), len(trees)).to_pylist()]
                after = edit_all(trees, changes, encoder)
                rows += [{"n_tokens": n, "after_edits": a, "encoded_chars": tree.encoded_chars} for n, a, tree in zip(before, after, trees)]
            yield pa.array(rows, COUNTS)

    return counts(text, edits)
