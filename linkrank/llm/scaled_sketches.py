"""Document fingerprints that estimate how much of one text another contains.

A sketch keeps every hash of a text's character sequences below a fixed share of
the hash range, so long texts have longer sketches and a passage is found in a
text many times its size. It also keeps the smallest hashes up to a small number,
which makes short texts exact. The sketch of several texts together is that of
their sketches: the union of their hashes, less those beyond its own limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import mix, text_slices

#: Code points in a sequence. The first sequences of a text begin before it, with blanks.
WINDOW = 12
#: One hash in so many is kept, and at least so many hashes.
SCALE, LEAST = 32, 48
#: Hashes are 63 bits long, so that they are positive numbers everywhere.
LIMIT = (1 << 63) // SCALE
_PIECE = 1 << 16
_STEP = 0x9E3779B97F4A7C15


@cache
def _powers(step: int) -> np.ndarray:
    factors = np.full(_PIECE + WINDOW, step, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    # Numpy's stable sort is fastest on small integer types.
    small = rows[order].astype(np.min_scalar_type(rows.max(initial=0)))
    order = order[np.argsort(small, kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _smallest(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the distinct hashes below the limit, and the smallest ones in any case.

    Only hashes below the limit are sorted. For rows with too few of them the
    limit rises, so that even short texts have few hashes to sort.
    """
    found, limit = [], LIMIT
    while len(rows):
        low = hashes < limit if limit < 1 << 63 else slice(None)
        some_rows, some = _distinct(rows[low], hashes[low])
        few = np.bincount(some_rows, minlength=n) < (LEAST if limit < 1 << 63 else 0)
        place = np.arange(len(some_rows)) - np.searchsorted(some_rows, some_rows)
        kept = ~few[some_rows] & ((some < LIMIT) | (place < LEAST))
        found.append((some_rows[kept], some[kept]))
        left = few[rows]
        rows, hashes, limit = rows[left], hashes[left], limit * 4
    if not found:
        return rows, hashes
    rows, hashes = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(rows, kind="stable")
    return rows[order], hashes[order]


def _sketches(column: pa.Array) -> pa.ListArray:
    """The sketch of every text of a column, as rising hashes."""
    codes = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(column).to_numpy())])
    powers, inverse = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(codes), _PIECE):
        stop = min(start + _PIECE, len(codes))
        before = max(start - WINDOW + 1, 0)
        values = mix(codes[before:stop].astype(np.uint64) + np.uint64(1)) * powers[: stop - before]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
        # A sequence ends at every code point, and begins in the same text.
        held = np.diff(np.clip(bounds, start, stop))
        first = np.maximum(np.arange(start, stop) - WINDOW + 1, np.repeat(bounds[:-1], held))
        hashes = (sums[start + 1 - before :] - sums[first - before]) * inverse[start - before : stop - before]
        rows = np.repeat(np.arange(len(column)), held)
        found.append(_smallest(rows, (mix(hashes) >> np.uint64(1)).astype(np.int64), len(column)))
    rows, hashes = _smallest(*map(np.concatenate, zip(*found, strict=True)), len(column))
    ends = np.searchsorted(rows, np.arange(len(column) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))


def sketch(table: DataFrame, *columns: str) -> DataFrame:
    """Replace text ``columns`` by their sketches, arrays of rising long values.

    Whole texts are read, however long. A null or empty text has an empty
    sketch. Equal texts have equal sketches. Other columns are kept as they are,
    and so are repeated rows.
    """
    fields = [f"`{f.name}` {'array<long>' if f.name in columns else f.dataType.simpleString()}" for f in table.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = []
            for name, column in zip(batch.schema.names, batch.columns, strict=True):
                if name in columns:
                    parts = [_sketches(part) for _, part in text_slices(column)]
                    column = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))
                arrays.append(column)
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names)

    return table.mapInArrow(run, ", ".join(fields))


def _reach(sketch: Column) -> Column:
    """The hash up to which a sketch is complete."""
    every = F.lit((1 << 63) - 1)
    return F.when(F.size(sketch) < LEAST, every).otherwise(F.greatest(F.element_at(sketch, -1), F.lit(LIMIT - 1)))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of ``part``'s sequences that ``whole`` contains, from their sketches.

    Only hashes up to which both sketches are complete are compared; if the
    part has none, the estimate is 0. An empty text is contained in another
    empty text only.
    """
    shared_reach = F.least(_reach(part), _reach(whole))
    own = F.filter(part, lambda h: h <= shared_reach)
    share = F.size(F.array_intersect(own, whole)) / F.greatest(F.size(own), F.lit(1))
    return F.when(F.size(part) > 0, share).otherwise((F.size(whole) == 0).cast("double"))


def merge(first: Column, second: Column) -> Column:
    """The sketch of two texts' sequences together."""
    both = F.array_sort(F.array_union(first, second))
    reach = F.least(_reach(first), _reach(second))
    complete = F.filter(both, lambda h: h <= reach)
    return F.filter(complete, lambda h, i: (h < LIMIT) | (i < LEAST))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal hashes between blanks."""
    return F.lower(F.array_join(F.transform(sketch, F.hex), " "))
