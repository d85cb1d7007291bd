"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D.
Texts are read as the UTF-8 bytes that Arrow already holds, so no Python
string is made per word: a whole slice of documents is hashed with a handful
of numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEED = 0x5EED
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))

_rng = np.random.default_rng(SEED)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES[SEPARATOR] = 0
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]     # A-Z count as a-z

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd constant and of its inverse, mod 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        made = []
        for base in (_ODD, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = tuple(made)
    return _powers[0][:n], _powers[1][:n]


def text_slices(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes`` of UTF-8.

    Yields the first row, the bytes, and the offsets of the rows in them; a
    null counts as an empty text.  A longer text gets a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = FOLDED_CODES, separator: np.ndarray = SEPARATOR
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its start byte, and each row's range of words.

    Row ``r`` owns words ``bounds[r]`` to ``bounds[r + 1]``.  ``separator`` tells
    which bytes lie between words; their codes are 0.
    """
    gap = separator[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = ~gap[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, bounds
    power, inverse = position_powers(len(data))
    sums = np.add.reduceat(codes[data] * power, starts)
    return mix(sums * inverse[starts]), starts, bounds


def run_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive items inside a row.

    A row with fewer items (but at least one) gives one run of all of them.
    Returns the hashes and each row's range among them.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(out_bounds[-1]) - out_bounds[row] + bounds[row]
    end = bounds[row + 1]
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        inside = at + j < end
        item = hashes[np.minimum(at + j, max(len(hashes) - 1, 0))]
        total = total * _ODD + np.where(inside, item, np.uint64(0))
    return mix(total), out_bounds
