"""Words, word hashes and n-gram hashes of Arrow text columns, computed with numpy.

Texts are handled as UTF-8 bytes, many documents at a time, so no Python object
is made for each word. A byte table says which bytes separate words and how the
others are folded. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _fold_upper(table: np.ndarray) -> np.ndarray:
    table[65:91] = np.arange(97, 123)
    return table


def alphanumeric_table() -> np.ndarray:
    """Letters, digits and every non-ASCII character make words; A-Z read as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[:48] = table[58:65] = table[91:97] = table[123:128] = 0
    return _fold_upper(table)


def spaced_table(fold: bool = False) -> np.ndarray:
    """Whatever stands between spaces, tabs and line ends makes a word. NUL reads as byte 255, which UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[[32, *range(9, 14)]] = 0
    return _fold_upper(table) if fold else table


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below a power of two that covers size."""
    return _powers(max(1 << 16, 1 << (size - 1).bit_length() if size > 1 else 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, skip_zero: bool) -> np.ndarray:
    """Hash of each data[start:end]; spans ascend, don't overlap and aren't empty. skip_zero: zero bytes lie between spans only."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(len(data))
    values = BYTE_VALUES[data]
    if skip_zero:
        values[data == 0] = 0
    values *= up[: len(data)]
    if skip_zero:
        sums = np.add.reduceat(values, starts)
    else:
        bounds = np.column_stack([starts, ends]).ravel()
        sums = np.add.reduceat(np.append(values, np.uint64(0)), bounds)[::2]
    return mix(sums * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some documents of a batch. rows: their first and last row in it; first: each document's first word, and the total."""

    rows: tuple[int, int]
    raw: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, skip_zero=True)

    def sums(self, of_bytes: np.ndarray) -> np.ndarray:
        """Per document, how many of its bytes are set in of_bytes."""
        total = np.concatenate([[0], np.cumsum(of_bytes, dtype=np.int64)])
        return np.diff(total[self.offsets])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def blocks(column: pa.Array, table: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's documents, whole and in order, in blocks of about block_bytes with their words found."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    data, offsets = text_buffers(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        raw = data[offsets[at] : offsets[to]]
        own = offsets[at : to + 1] - offsets[at]
        folded = table[raw]
        word = folded != 0
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = own[:-1][own[:-1] < len(raw)]
        begins[inner] = word[inner]
        finishes = word.copy()
        finishes[:-1] &= ~word[1:]
        last = own[1:][own[1:] > 0] - 1
        finishes[last] = word[last]
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(finishes) + 1
        yield Block((at, to), raw, own, folded, starts, ends, np.searchsorted(starts, own))
        at = to


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of size consecutive words, wherever it starts; documents aren't told apart."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def shingles(block: Block, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words inside a document, and the word each begins with.

    A document of fewer words, but not none, has one shingle: all its words.
    """
    runs = window_hashes(hashes, size)
    counts = np.maximum(block.counts - size + 1, 0)
    short = np.flatnonzero((block.counts > 0) & (block.counts < size))
    inside = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(inside, block.first[:-1][counts > 0], 1)
    np.add.at(inside, (block.first[:-1] + counts)[counts > 0], -1)
    keep = np.cumsum(inside[:-1]) > 0
    out = np.zeros(len(hashes), np.uint64)
    out[: len(runs)] = runs
    for doc in short:
        at = block.first[doc]
        words = hashes[at : block.first[doc + 1]]
        out[at] = window_hashes(words, len(words))[0] ^ np.uint64(len(words))
        keep[at] = True
    return out[keep], np.flatnonzero(keep)
