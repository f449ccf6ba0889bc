"""Main text of web pages by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks. Each block is a vector of what its tag path says, its
words (both by hash) and its shape; a small bidirectional LSTM reads the sequence in both directions and
labels every block as article or not, with the whole page as context. ``train_html_text.py`` makes
the weights.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from importlib.resources import files
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.text import text_slices

WEIGHTS_FILE = "html_text.npz"
PATH_FEATURES = WORD_FEATURES = 1024
#: Padded block vectors that are labelled in one go.
BATCH_BLOCKS = 20_000

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)(?:((?:"[^"]*"|'[^']*'|[^'">]++)*+)>|([^>]*)>)|<[!?][^>]*>""", re.I | re.S
)
#: Class, id and role, whose words say what an element is for.
PURPOSE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Parts of a formula; those with text of their own are set apart by blanks.
FORMULA_TEXT = frozenset("mi mn mo ms mtext".split())
FORMULA = FORMULA_TEXT | frozenset(
    "math menclose merror mfenced mfrac mmultiscripts mover mpadded mphantom mprescripts mroot mrow mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtr munder munderover semantics".split()
)
INLINE = FORMULA | frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup and no page text, and is skipped up to their end tag.
SKIPPED = frozenset("iframe script style textarea title".split())
#: Elements whose content is markup, but no page text.
HIDDEN = frozenset("annotation annotation-xml noscript object svg template".split())
#: Elements that can stand in a page's head; any other one ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end an open drawing, as they cannot stand in it.
NOT_DRAWN = frozenset(
    "article aside b blockquote body br center code dd div dl dt em embed footer form h1 h2 h3 h4 h5 h6 header hr i img li main menu nav ol p pre "
    "s section small span strong sub sup table u ul var".split()
)
#: Elements that say what they are for. Others do so by class, id or role only, so a plain wrapper adds nothing.
TELLING = frozenset("address article aside blockquote button details dialog figcaption figure footer form header label main menu nav ol select table ul".split())
#: Elements that the next one of their kind closes.
SIBLINGS = frozenset("dd dt li option td th tr".split())


@dataclass
class Block:
    text: str
    path: list[int]  # hashed marks of all elements around it
    linked: int = 0  # characters inside links


class Element(NamedTuple):
    tag: str
    marks: frozenset[int]  # of this element and all around it
    linked: bool


OUTSIDE = Element("", frozenset(), False)


@lru_cache(maxsize=100_000)
def element_marks(tag: str, purpose: str) -> frozenset[int]:
    """What an element says of its content, by hash: its name if that tells, and the words of its purpose."""
    words = re.findall(r"[a-z]+", purpose)
    return frozenset(crc32(w.encode()) % PATH_FEATURES for w in (words + [tag] if tag in TELLING else words))


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    stack: list[Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    linked: int = 0
    hidden: int | None = None  # where the stack has its outermost hidden element

    def text(self, raw: str) -> None:
        if not raw or self.hidden is not None or not self.parts and raw.isspace():
            return
        if not self.parts:
            if self.stack and self.stack[-1].tag == "head":
                self.cut(len(self.stack) - 1)
            around = self.around()
            self.path = [*around.marks, crc32(f"<{around.tag}".encode()) % PATH_FEATURES]
        self.parts.append(raw)
        if self.around().linked:
            self.linked += len(raw)

    def around(self) -> Element:
        """The innermost open element."""
        return self.stack[-1] if self.stack else OUTSIDE

    def open(self, tag: str, purpose: str) -> None:
        around, own = self.around(), element_marks(tag, purpose)
        marks = around.marks if own <= around.marks else around.marks | own
        self.stack.append(Element(tag, marks, around.linked or tag == "a"))

    def close_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.path, self.linked))
        self.parts, self.linked = [], 0

    def cut(self, depth: int) -> None:
        """Close the elements from a depth on."""
        del self.stack[depth:]
        if self.hidden is not None and depth <= self.hidden:
            self.hidden = None

    def end_by(self, tag: str) -> None:
        """Close the head or drawing that an element cannot stand in."""
        if self.stack and self.stack[-1].tag == "head" and tag not in HEAD:
            self.cut(len(self.stack) - 1)
        if self.in_drawing() and tag in NOT_DRAWN and all(e.tag != "foreignobject" for e in self.stack[self.hidden :]):
            self.cut(self.hidden)

    def in_drawing(self) -> bool:
        return self.hidden is not None and self.stack[self.hidden].tag == "svg"

    def leave(self, tags: frozenset[str] | set[str], within: frozenset[str] | None = None) -> None:
        """Close the innermost open element of ``tags``, looking only through elements of ``within``."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in tags:
                self.cut(i)
                return
            if within is not None and self.stack[i].tag not in within:
                return


def read_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space collapsed."""
    page, at, endless = _Reader(), 0, set()
    while match := TAG.search(html, at):
        page.text(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        attributes = match[3] or match[4] or ""
        if match[1]:
            page.leave({tag})
        else:
            page.end_by(tag)
        if tag == "br" or tag in FORMULA_TEXT and not match[1]:
            page.text(" ")
        if page.hidden is None and tag not in INLINE and tag not in SKIPPED and tag not in HIDDEN:
            page.close_block()
        if match[1]:
            continue
        if tag in SKIPPED:
            end = None if tag in endless else re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                at = len(html)
            else:
                endless.add(tag)  # without an end tag, what follows is the page
        elif tag not in EMPTY and not (attributes.endswith("/") and (tag == "svg" or tag in FORMULA or page.in_drawing())):
            if tag not in INLINE and tag not in HIDDEN:
                page.leave({"p"}, within=INLINE)
            if tag in SIBLINGS:
                page.leave({tag}, within=INLINE | {"p"})
            words = " ".join(chain.from_iterable(PURPOSE.findall(attributes))).lower()
            if tag in HIDDEN and page.hidden is None:
                page.hidden = len(page.stack)
            page.open(tag, words)
    page.text(html[at:])
    page.close_block()
    return page.blocks


@lru_cache(maxsize=200_000)
def _word_id(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) % WORD_FEATURES


def block_features(blocks: list[Block]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
    """Hashed path marks, hashed words and shape of each block."""
    words = [b.text.lower().split() for b in blocks]
    shape = [  # beyond a thousand characters a text is simply long
        (np.log1p(min(len(b.text), 1000)) / 5, min(b.linked / len(b.text), 1), b.text[-1] in ".!?…\"»”。", len(w) > 8, len(w) < 4, 1.0)
        for b, w in zip(blocks, words)
    ]
    return [b.path for b in blocks], [list(map(_word_id, ws)) for ws in words], np.array(shape, dtype=np.float32).reshape(-1, 6)


def mean_rows(table: np.ndarray, ids: list[list[int]]) -> np.ndarray:
    """The mean of the table's rows that each list names."""
    sizes = np.array([len(i) for i in ids])
    return np.add.reduceat(table[np.fromiter(chain.from_iterable(ids), np.int64)], np.cumsum(sizes) - sizes) / sizes[:, None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lstm(x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of an LSTM over ``x`` (time, pages, inputs), and each step's values for training."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), dtype=x.dtype)
    inputs = x @ w[:-size] + b
    states, steps = np.empty((len(x), x.shape[1], size), dtype=x.dtype), []
    for t in range(len(x)):
        gates = inputs[t] + h @ w[-size:]
        i, f, o = (sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
        g, before = np.tanh(gates[:, 3 * size :]), (h, c)
        c = np.where(mask[t], f * c + i * g, c)
        h = np.where(mask[t], o * np.tanh(c), h)
        states[t] = h
        steps.append((i, f, o, g, c, before))
    return states, steps


class BlockLabeller:
    """The trained labeller; ``weights`` has the hash tables, both LSTMs and the output layer."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = {name: value.astype(np.float32) for name, value in weights.items()}

    def vectors(self, blocks: list[Block]) -> np.ndarray:
        paths, words, shape = block_features(blocks)
        return np.concatenate((mean_rows(self.weights["paths"], paths), mean_rows(self.weights["words"], words), shape), axis=1)

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each of its blocks is article text."""
        labels = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            batch = order[-max(1, BATCH_BLOCKS // longest) :]
            del order[-len(batch) :]
            vectors = self.vectors([b for i in batch for b in pages[i]])
            sizes = np.array([len(pages[i]) for i in batch])
            mask = np.arange(longest)[:, None] < sizes
            x = np.zeros((longest, len(batch), vectors.shape[1]), dtype=np.float32)
            x.transpose(1, 0, 2)[mask.T] = vectors
            w = self.weights
            forward, _ = lstm(x, mask[:, :, None], w["forward"], w["forward_bias"])
            backward, _ = lstm(x[::-1], mask[::-1, :, None], w["backward"], w["backward_bias"])
            scores = np.concatenate((forward, backward[::-1]), axis=2) @ w["out"] + w["out_bias"]
            for column, i in enumerate(batch):
                labels[i] = scores[: len(pages[i]), column, 0] > 0
        return labels


@lru_cache(maxsize=1)
def block_labeller() -> BlockLabeller:
    stored = files(__package__).joinpath(WEIGHTS_FILE).read_bytes()
    return BlockLabeller(dict(np.load(io.BytesIO(stored))))


def main_texts(pages: list[str]) -> list[str]:
    """The article text of each page, one line for each block."""
    blocks = [read_blocks(html) for html in pages]
    labels = block_labeller().label(blocks)
    return ["\n".join(b.text for b, keep in zip(page, kept) if keep) for page, kept in zip(blocks, labels)]


def main_text(html: Column) -> Column:
    """The page's article text; empty for a null or empty page and for one without an article."""

    @F.arrow_udf("string")
    def texts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([text for pages in text_slices(column) for text in main_texts(pages)], pa.string())

    return texts_of(html)
