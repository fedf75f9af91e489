"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Embeddings are put on an integer grid, so that counts and sums are exact. Spark
sums their covariance, a matrix as small as one vector is long, and the driver
finds its leading eigenvectors by spectrum slicing. By Sylvester's law of
inertia, the pivots of an LDL' factorization of ``V - s`` tell how many
eigenvalues lie above ``s``. Such counts isolate every eigenvalue in a slice of
its own and prove its number; Rayleigh quotient iteration then finds it to
double precision in a few steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.storage import write_scratch_table

#: Steps of the grid per unit, and what is added so that values are positive.
GRID, SHIFT = 64, 1_000_000
#: Eigenvalues below this share of the variance are rounding errors, not components.
NO_VARIANCE = 1e-13
#: Pivots may be this much smaller than what stands beside them.
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, level: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``level``.

    Counts the positive pivots of a factorization with single and double
    pivots, chosen by size so that rounding errors stay small.
    """
    rest = matrix - level * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        i = int(np.argmax(np.diagonal(size)))
        alone = size[i, i]
        np.fill_diagonal(size, 0.0)
        r, s = divmod(int(np.argmax(size)), len(rest))
        if not max(alone, size[r, s]):
            break
        if alone >= _PIVOT * size[r, s]:
            above += int(rest[i, i] > 0)
            chosen = [i]
        else:
            above += 1  # such a pair has one positive and one negative eigenvalue
            chosen = [r, s]
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _iterate(matrix: np.ndarray, found: np.ndarray, shift: float, scale: float) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from ``shift``, at right angles to the rows of ``found``."""
    n = len(matrix)
    vector = np.random.default_rng(len(found)).standard_normal(n)
    close = False
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(n), vector)
        except np.linalg.LinAlgError:
            shift += scale * np.finfo(float).eps
            continue
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if close:
            return value, vector  # one step more than needed, for the last digits
        close = np.linalg.norm(matrix @ vector - value * vector) <= 8 * n * np.finfo(float).eps * scale
        if step:  # the first steps keep to the slice
            shift = value
    return None


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Fewer are returned if the matrix has fewer that differ from 0. Equal
    eigenvalues get vectors at right angles to each other.
    """
    n = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    counts = {-scale: n, 2 * scale: 0}
    width = 64 * n * np.finfo(float).eps * scale

    def above(level: float) -> int:
        if level not in counts:
            counts[level] = eigenvalues_above(matrix, level)
        return counts[level]

    values, vectors = np.zeros(0), np.zeros((0, n))
    for number in range(1, min(k, n) + 1):
        if above(max(NO_VARIANCE * np.trace(matrix), width)) < number:
            break
        low = max(s for s, c in counts.items() if c >= number)
        high = min(s for s, c in counts.items() if c < number)
        while True:
            alone = above(low) - above(high) == 1
            pair = _iterate(matrix, vectors, (low + high) / 2, scale) if alone or high - low <= width else None
            # The counts on both sides prove that this is the eigenvalue of that number.
            if pair and above(pair[0] - width) >= number > above(pair[0] + width):
                break
            if high - low <= width / 4:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
            middle = (low + high) / 2
            if above(middle) >= number:
                low = middle
            else:
                high = middle
        values, vectors = np.append(values, pair[0]), np.vstack([vectors, pair[1]])
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of an Arrow list column, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _on_grid(column: pa.Array) -> np.ndarray:
    scaled = np.floor(_matrix(column).astype(np.float64) * GRID)
    return np.clip(scaled, -(2.0**53), 2.0**53).astype(np.int64) + SHIFT


def _total(table: DataFrame, column: str, part: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``part`` over all batches of a list column: in every task, then per cell in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(batch.column(0))
                total = new if total is None else total + new
        if total is not None:
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "total"])

    summed = table.select(column).mapInArrow(run, f"cell long, total {kind}").groupBy("cell").agg(F.sum("total").alias("total"))
    cells = summed.toArrow().sort_by("cell")
    return cells.column("total").to_numpy()


def _covariance(table: DataFrame, column: str, centred: Callable[[pa.Array], np.ndarray], n: int) -> np.ndarray:
    def products(part: pa.Array) -> np.ndarray:
        values = centred(part)
        return values.T @ values

    cells = _total(table, column, products, "double") / n
    size = round(len(cells) ** 0.5)
    return (cells.reshape(size, size) + cells.reshape(size, size).T) / 2


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors without null, infinite or undefined entries.

    Vectors of another length than most are left out as well: they have no
    place in the same space.
    """
    bound = F.lit(float("inf"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < bound))
    kept = table.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    size = F.size("embedding")
    lengths = kept.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(size == (lengths["size"] if lengths else 0))


def whiten(table: DataFrame, k: int = 32) -> DataFrame:
    """Whiten every vector of ``vec_id, embedding`` to its ``k`` strongest components.

    Returns ``vec_id``, ``n`` (vectors), ``deviation`` (squared distance from
    the mean times ``n`` squared, on the grid), ``whitened`` (an array with an
    entry per component), ``explained`` (each component's share of the
    variance) and ``identity_error``, the greatest deviation of the whitened
    values' measured covariance from the identity.

    Every vector that :func:`usable_vectors` keeps is fitted and returned,
    repeated rows and a null ``vec_id`` too. Directions without variance have
    no component, so few or equal vectors give fewer than ``k``. An empty table
    gives an empty one. Other columns are ignored.
    """
    kind = table.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, deviation long, whitened array<double>"
    vectors = usable_vectors(table)
    n = vectors.count()
    if n:
        sums = _total(vectors, "embedding", lambda part: _on_grid(part).sum(axis=0), "long")
        mean = sums / n
        spread = _covariance(vectors, "embedding", lambda part: _on_grid(part) - mean, n)
        values, axes = leading_eigenpairs(spread, k)
        explained = values / np.trace(spread) if len(values) else values
        scaled = (axes / np.sqrt(values)[:, None]).T if len(values) else np.zeros((len(spread), 0))
    else:
        sums, mean, scaled, explained = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grid = _on_grid(batch.column("embedding"))
            deviation = ((n * grid - sums) ** 2).sum(axis=1)
            whitened = (grid - mean) @ scaled
            bounds = np.arange(len(grid) + 1, dtype=np.int32) * scaled.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation), lists], ["vec_id", "deviation", "whitened"])

    whitened = write_scratch_table(vectors.mapInArrow(run, schema), "whitened")
    error = 0.0
    if len(explained):
        measured = _covariance(whitened, "whitened", _matrix, n)
        error = float(np.abs(measured - np.eye(len(explained))).max())
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return whitened.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error")
    )
