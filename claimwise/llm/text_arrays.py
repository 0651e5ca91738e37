"""Words of many texts at once, as numpy arrays over Arrow string columns.

The text operators read documents in Arrow batches.  Here a batch is cut into
slices of about a megabyte (one longer text is a slice of its own), and the
words of a slice are found and hashed with array operations over its UTF-8
bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])
ASCII_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def separators_except(word_bytes: bytes) -> np.ndarray:
    """Byte table in which every ASCII byte outside ``word_bytes`` ends a word."""
    table = np.zeros(256, bool)
    table[:128] = True
    table[list(word_bytes)] = False
    return table


def separators(separating: bytes) -> np.ndarray:
    """Byte table in which the given bytes end a word."""
    table = np.zeros(256, bool)
    table[list(separating)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; ``offsets`` has one more entry than there are texts."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in reading order: row within the slice and byte range."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def bounds(self, rows: int) -> np.ndarray:
        """Index of the first word of each row, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(rows + 1))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive runs of a string column with at most ``limit`` bytes each, or one longer text; NULL is empty."""
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        own = offsets[at : upto + 1]
        yield Texts(data[own[0] : own[-1]], own - own[0], at)
        at = upto


def find_words(texts: Texts, separating: np.ndarray) -> Words:
    """Maximal runs of bytes that do not separate words, never reaching over two texts."""
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(separating[texts.data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    begins = change & inside[1:]
    ends = change & inside[:-1]
    seams = np.unique(texts.offsets)
    seams = seams[inside[seams] & inside[seams + 1]]
    begins[seams] = True
    ends[seams] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(np.searchsorted(texts.offsets, start, "right") - 1, start, end)


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    n = len(texts.data)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[texts.data] * _powers_of(_MULTIPLIER, n), out=running[1:])
    return mix((running[words.end] - running[words.start]) * _powers_of(_INVERSE, n + 1)[words.start])


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``; empty ranges give 0."""
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[bounds[1:]] - running[bounds[:-1]]
