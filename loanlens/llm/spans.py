"""Vectorised word splitting and hashing over Arrow string arrays.

A word is a run of characters other than the space and the control characters
tab to carriage return. All work happens on the UTF-8 bytes of a whole block of
texts at once, so the cost per word is a few NumPy operations. Texts are never
cut; a block holds several short texts or a single long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; only a single longer text makes a larger block.
BLOCK_BYTES = 1 << 18
#: Texts copied at once out of a larger batch.
_SLICE_ROWS = 256

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_EXACT = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit affects every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse raised to 0..n-1, modulo 2**64."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, _BASE_INVERSE, np.uint64)
        steps[0] = back[0] = 1
        powers, inverses = np.cumprod(steps), np.cumprod(back)
        if size > BLOCK_BYTES + 1:
            return powers, inverses
        _POWERS, _INVERSES = powers, inverses
    return _POWERS[:n], _INVERSES[:n]


@dataclass
class Block:
    """Consecutive texts of one array: their bytes and the offsets of each."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each run of marked bytes; runs end with their text."""
        if not len(inside):
            none = np.zeros(0, np.int64)
            return none, none, none
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        begin, finish = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1] | edge[1:-1]
        finish[:-1] &= ~inside[1:] | edge[1:-1]
        start = np.flatnonzero(begin)
        return start, np.flatnonzero(finish) + 1, self.row_of(start)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~_IS_SPACE[self.data])

    def row_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, at, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each span; fold_case treats A-Z as a-z."""
        table = _FOLDED if fold_case else _EXACT
        powers, inverses = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(table[self.data] * powers[:-1], out=sums[1:])
        return mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes (or the sum of the marks) each text has."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an array of texts into blocks of about limit bytes; null reads as empty."""
    for at in range(0, len(texts), _SLICE_ROWS):
        part = pc.fill_null(texts.slice(at, _SLICE_ROWS).cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(part):
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(part))
            yield Block(at + first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last


def windows(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of size consecutive words of one text.

    Returns the hashes and the index of each run's first word.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:k + n]
    at = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(total[at]), at


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word shingles.

    Letters A-Z count as a-z. A text with fewer words than size has its whole
    word sequence as its only shingle; one without words has none.
    """
    for block in blocks(texts):
        start, end, rows = block.words()
        words = block.hashes(start, end, fold_case=True)
        hashes, at = windows(words, rows, size)
        bounds = np.searchsorted(rows[at], np.arange(block.rows + 1))
        word_bounds = np.searchsorted(rows, np.arange(block.rows + 1))
        for r in range(block.rows):
            low, high = word_bounds[r], word_bounds[r + 1]
            if low < high < low + size:
                total = np.uint64(high - low)
                with np.errstate(over="ignore"):
                    for w in words[low:high]:
                        total = total * np.uint64(_BASE) + w
                yield mix(np.array([total]))
                continue
            own = np.sort(hashes[bounds[r]:bounds[r + 1]])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own
