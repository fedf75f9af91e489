"""64-bit hashes of every word of an Arrow text column, computed with numpy.

A word is a run of bytes that the given byte table maps to non-zero values;
all other bytes separate words. Hashing works on the UTF-8 bytes of the whole
column in pieces of a quarter of a megabyte, so a very long text needs no more
scratch memory than many short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
_STEP = 0x9E3779B97F4A7C17
_SPACE = [0x20, *range(0x09, 0x0E)]


def byte_values(separators: list[int]) -> np.ndarray:
    """A random 64-bit value per byte, equal for A-Z and a-z, 0 for separators."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[separators] = 0
    return values


#: Words are what stands between ASCII white space.
SPACED = byte_values(_SPACE)
#: Words are runs of letters; every byte beyond ASCII counts as one.
LETTERS = byte_values([b for b in range(128) if not chr(b).isalpha()])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for step in (_STEP, pow(_STEP, -1, 1 << 64)):
        factors = np.full(size, step, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, size: int = 8 << 20):
    """Cut a text column into row ranges of about ``size`` bytes, nulls as empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = _offsets(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, column.slice(start, stop - start)
        start = stop


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]


def count_words(column: pa.Array, values: np.ndarray) -> np.ndarray:
    """Number of words in each row."""
    offsets = _offsets(column)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    inside = (values != 0)[raw[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[offsets < len(inside)]
    begins[rows] = inside[rows]
    return np.diff(np.searchsorted(np.flatnonzero(begins), offsets))


def hash_words(
    column: pa.Array, values: np.ndarray, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin and end.

    Returns ``(hashes, bounds)``: row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.
    With ``prefixes``, ``hashes`` has one more column for each length, holding
    the hash of the word's first so many bytes.
    """
    offsets = _offsets(column)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    found, starts = [], []
    at, last, piece = int(offsets[0]), int(offsets[-1]), PIECE
    while at < last:
        value = values[raw[at : min(at + piece, last)]]
        end = at + len(value)
        if end < last:
            gaps = np.flatnonzero(value[-4096:] == 0)
            if not len(gaps):
                gaps = np.flatnonzero(value == 0)
                gap = at + int(gaps[-1]) if len(gaps) else at
            else:
                gap = end - min(4096, len(value)) + int(gaps[-1])
            row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            cut = max(gap, row)
            if cut <= at:
                piece *= 2  # one word fills the piece
                continue
            value, end = value[: cut - at], cut
        powers, inverse = _powers(max(piece, PIECE))
        inside = value != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins[rows] = inside[rows]
        where = np.flatnonzero(begins)
        if len(where):
            columns = [np.add.reduceat(value * powers[: len(value)], where) * inverse[where]]
            for length in prefixes:
                total, alive = value[where], np.ones(len(where), bool)
                for j in range(1, length):
                    near = np.minimum(where + j, len(value) - 1)
                    alive &= inside[near] & ~begins[near] & (where + j < len(value))
                    total = total + np.where(alive, value[near] * powers[j], np.uint64(0))
                columns.append(total * np.uint64(2 * length + 1))
            found.append(mix(np.stack(columns, 1) if prefixes else columns[0]))
            starts.append(where + at)
        at, piece = end, PIECE
    if not found:
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), np.zeros(len(column) + 1, np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets)
