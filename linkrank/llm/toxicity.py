"""Toxicity scores from a factorization machine over hashed terms.

Terms are lower-case words and word beginnings, so that inflected and compound
forms of an insult share a term. Beside a weight per term, the machine learns
a short vector per term whose products weigh every pair of terms in a text,
such as an insult with a group's name, which additive weights miss.

Training reads every labelled text. The texts are dealt into blocks of bounded
size, a machine is fitted on each block where its texts are, and the machines
are averaged several times on the way, so that all texts shape one machine.
Scoring reads every text whole, in one pass and without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import LETTERS, hash_words, text_slices
from linkrank.storage import write_scratch_table

#: About so many texts are fitted together; more are dealt into several blocks.
BLOCK = 12_000
#: Labels are sent to every executor up to this many rows, joined beyond.
BROADCAST_ROWS = 1 << 20
#: Terms get weights if this share of the labelled texts holds them, and three texts at least.
TERM_SHARE = 0.002
_BITS = 20
_PREFIXES = (4, 5, 6)
_FACTORS = 4
#: How often the blocks' machines are averaged.
_AVERAGED = 4


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms; ``slots`` are their hashes, sorted."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probability for each of ``n`` texts, given (text, term) pairs without repeats."""
        return 1 / (1 + np.exp(-np.clip(_margin(self.bias, self.weights, self.factors, rows, terms, n)[0], -30, 30)))


def _margin(bias, weights, factors, rows, terms, n):
    total = bias + np.bincount(rows, weights[terms], n)
    sums = np.stack([np.bincount(rows, f[terms], n) for f in factors])
    squares = np.bincount(rows, (factors**2).sum(0)[terms], n)
    return total + ((sums**2).sum(0) - squares) / 2, sums


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Row offset, text numbers, term hashes and text count of each slice of a column."""
    for start, part in text_slices(column, 1 << 20):
        hashes, bounds = hash_words(part, LETTERS, _PREFIXES)
        rows = np.repeat(np.arange(len(part)), np.diff(bounds))
        slots = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
        yield start, rows, slots, len(part)


def _common_terms(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the terms that enough texts hold, the scale of each, and the texts of either label.

    A term whose share differs clearly between the labels has scale 1. Others
    stay in at a tenth or more: alone they tell nothing, but in pairs they may.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << _BITS), np.int64)
        texts = np.zeros(2, np.int64)
        for batch in batches:
            label = batch.column("label").to_numpy()
            texts += np.bincount(label, minlength=2)
            for start, rows, slots, _ in _terms(batch.column("text")):
                keys = np.unique(np.repeat(rows, slots.shape[1]) << _BITS | slots.ravel())
                of = label[start + (keys >> _BITS)]
                for y in (0, 1):
                    found[y] += np.bincount(keys[of == y] & ((1 << _BITS) - 1), minlength=1 << _BITS)
        used = np.flatnonzero(found.sum(0))
        columns = [np.append(used, -1), np.append(found[0][used], texts[0]), np.append(found[1][used], texts[1])]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["term", "zeros", "ones"])

    counts = labelled.select("text", "label").mapInArrow(run, "term long, zeros long, ones long").groupBy("term")
    counts = write_scratch_table(counts.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")), "terms")
    texts = counts.where("term = -1").first()
    if not texts or not texts["zeros"] or not texts["ones"]:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(2)
    n0, n1 = texts["zeros"], texts["ones"]
    p = (F.col("ones") + F.col("zeros")) / (n0 + n1)
    z = F.abs(F.col("ones") / n1 - F.col("zeros") / n0) / F.sqrt(
        F.greatest(p * (1 - p), F.lit(1 / (n0 + n1))) * (1 / n0 + 1 / n1)
    )
    enough = max(3.0, TERM_SHARE * (n0 + n1))
    table = counts.where((F.col("term") >= 0) & (F.col("ones") + F.col("zeros") >= enough)).select("term", z.alias("z")).toArrow()
    terms, z = (table.column(c).to_numpy() for c in ("term", "z"))
    order = np.argsort(terms)
    return terms[order], np.clip((z[order] / 6) ** 2, 0.1, 1), np.array([n0, n1], float)


def _blocks(labelled: DataFrame, chosen: np.ndarray, blocks: int) -> DataFrame:
    """``terms, lengths, labels``: a row for each block, with the numbers of the chosen terms that its texts hold."""
    number = np.dtype(np.uint16 if len(chosen) <= 1 << 16 else np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows, slots, n in _terms(batch.column("text")):
                at = np.minimum(np.searchsorted(chosen, slots), len(chosen) - 1)
                row, column = np.nonzero(chosen[at] == slots)
                keys = np.unique(rows[row] << _BITS | at[row, column])
                cuts = np.searchsorted(keys, np.arange(1, n) << _BITS)
                found = [(k & ((1 << _BITS) - 1)).astype(number).tobytes() for k in np.split(keys, cuts)]
                own = [batch.column(c).slice(start, n) for c in ("place", "spread", "label")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(found, pa.binary())], ["place", "spread", "label", "terms"])

    def pack(table: pa.Table) -> pa.Table:
        # In the order of the documents, whatever order the shuffle brings them in.
        table = table.sort_by("place")
        terms, labels = table.column("terms").to_pylist(), table.column("label").to_numpy()
        lengths = np.array([len(t) // number.itemsize for t in terms], np.int64)
        return pa.table({"terms": [b"".join(terms)], "lengths": [lengths.tobytes()], "labels": [labels.astype(np.int8).tobytes()]})

    held = labelled.mapInArrow(run, "place long, spread long, label int, terms binary")
    dealt = held.groupBy(F.pmod("spread", F.lit(blocks)).alias("block"))
    return write_scratch_table(dealt.applyInArrow(pack, "terms binary, lengths binary, labels binary"), "labelled-blocks")


def train(docs: DataFrame, labels: DataFrame, steps: int = 400) -> FactorizationMachine:
    """Fit the machine on every labelled text.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``; labels
    other than 0 and 1 are ignored. Each block of about :data:`BLOCK` texts takes
    ``steps`` steps. Without texts of both labels the machine gives every text the
    share of label 1.
    """
    labels = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    share = np.array([totals.get(0, 0), totals.get(1, 0)], float)
    bias = float(np.log((share[1] + 0.5) / (share[0] + 0.5)))
    known = F.broadcast(labels) if share.sum() <= BROADCAST_ROWS else labels
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    spread = F.xxhash64("doc_id", "text", F.lit(5)).alias("spread")
    labelled = labelled.select(F.monotonically_increasing_id().alias("place"), spread, "text", "label")
    if share.sum() > BROADCAST_ROWS:
        # This join shuffles the texts, and they are read twice.
        labelled = write_scratch_table(labelled, "labelled")
    chosen, scales, texts = _common_terms(labelled)
    if not len(chosen):
        return FactorizationMachine(bias, chosen, np.zeros(0), np.zeros((_FACTORS, 0)))
    # Each label weighs as much as it has in all the labelled rows.
    weight = share / share.sum() / (texts / texts.sum())
    machine = _fit_blocks(_blocks(labelled, chosen, math.ceil(texts.sum() / BLOCK)), weight, scales, steps)
    weights = machine[1:].reshape(1 + _FACTORS, -1) * scales
    return FactorizationMachine(float(machine[0]), chosen, weights[0], weights[1:])


def _fit_blocks(blocks: DataFrame, weight: np.ndarray, scales: np.ndarray, steps: int) -> np.ndarray:
    """Bias, weights and factors end to end, before scaling, averaged over the machines of all blocks."""
    size = len(scales)
    number = np.dtype(np.uint16 if size <= 1 << 16 else np.int32)
    draw = np.random.default_rng(0)
    machine = np.append(np.zeros(1 + size), draw.normal(0, 0.05, _FACTORS * size))
    values = ["weight", *(f"factor{i}" for i in range(_FACTORS))]

    def fit_from(machine: np.ndarray, taken: tuple[int, int], seed: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for terms, lengths, labels in zip(*batch.columns, strict=True):
                    terms, y = np.frombuffer(terms.as_buffer(), number), np.frombuffer(labels.as_buffer(), np.int8)
                    bounds = np.append(0, np.cumsum(np.frombuffer(lengths.as_buffer(), np.int64)))
                    draw = np.random.default_rng()
                    draw.bit_generator.state = seed
                    after = _fit(terms, bounds, y, weight[y], scales, machine, taken, steps, draw)
                    # A row for each term holds all its values; row 0 holds the bias as its weight.
                    factors = np.pad(after[1 + size :].reshape(_FACTORS, size), ((0, 0), (1, 0)))
                    columns = [np.arange(1 + size), after[: 1 + size], *factors]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", *values])

        return run

    stops = np.linspace(0, steps, 1 + (_AVERAGED if blocks.count() > 1 else 1)).astype(int).tolist()
    for taken in pairwise(stops):
        schema = ", ".join(["row long", *(f"{v} double" for v in values)])
        fitted = blocks.mapInArrow(fit_from(machine, taken, draw.bit_generator.state), schema).groupBy("row")
        # Decimals add up to the same sum in any order.
        means = [(F.sum(F.col(v).cast("decimal(38,16)")).cast("double") / F.count("row")).alias(v) for v in values]
        found = fitted.agg(*means).toArrow().sort_by("row")
        draw.random()  # the next steps take the texts in another order
        weights, *factors = (found.column(v).to_numpy() for v in values)
        machine = np.concatenate([weights, *(f[1:] for f in factors)])
    return machine


def _fit(terms, bounds, y, weight, scales, machine, taken, steps, draw, batch=256):
    """Take some of ``steps`` steps of Adam over small batches of texts; text ``i`` holds ``terms[bounds[i]:bounds[i + 1]]``."""
    size = len(scales)
    values = [machine[:1].copy(), machine[1 : 1 + size].copy(), machine[1 + size :].reshape(_FACTORS, size).copy()]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    queue = np.zeros(0, np.int64)
    for step in range(1, taken[1] - taken[0] + 1):
        if len(queue) < batch:
            queue = np.append(queue, draw.permutation(len(y)))
        texts, queue = queue[:batch], queue[batch:]
        n = len(texts)
        held = np.concatenate([terms[bounds[i] : bounds[i + 1]] for i in texts])
        of = np.repeat(np.arange(n), bounds[texts + 1] - bounds[texts])
        weights, factors = values[1] * scales, values[2] * scales
        margin, sums = _margin(values[0][0], weights, factors, of, held, n)
        error = weight[texts] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[texts]) / n
        pairs = [np.bincount(held, error[of] * (s[of] - f[held]), size) for s, f in zip(sums, factors, strict=True)]
        slopes = [
            error.sum(keepdims=True),
            np.bincount(held, error[of], size) * scales + 1e-4 * values[1],
            np.stack(pairs) * scales + 1e-4 * values[2],
        ]
        rate = 0.03 * min(1, 2 * (1 - (taken[0] + step) / steps))
        for value, slope, (first, second) in zip(values, slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return np.concatenate([v.ravel() for v in values])


def score(docs: DataFrame, machine: FactorizationMachine, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; a null text scores as an empty one.

    All other columns are kept; one already named ``name`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << _BITS, -1, np.int32)
        place[machine.slots] = np.arange(len(machine.slots))
        for batch in batches:
            rest = batch.drop_columns([name])
            for start, rows, slots, n in _terms(batch.column(text)):
                terms = place[slots]
                row, column = np.nonzero(terms >= 0)
                keys = np.unique(rows[row].astype(np.int64) << _BITS | terms[row, column])
                found = machine.score(keys >> _BITS, keys & ((1 << _BITS) - 1), n)
                yield rest.slice(start, n).append_column(name, pa.array(found))

    plain = docs.withColumn(name, F.lit(None).cast("double"))
    plain = plain.select(*[c for c in plain.columns if c != name], name)
    return plain.mapInArrow(run, plain.schema)
