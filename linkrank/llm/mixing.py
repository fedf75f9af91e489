"""Mix sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. Topics are clusters of
texts by their words, fitted on every text. Raking scales the
token weight of the cells until the shares of all three margins meet their
targets; the weights then give every document of a cell the same probability
to be drawn. Draws depend only on the document, so a task that runs again
draws the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from linkrank.llm.word_hashes import LETTERS, SPACED, count_words, hash_words, text_slices
from linkrank.storage import table_bytes, write_scratch_table

MARGINS = ("source", "lang", "topic")
#: Cells are sent to every executor up to this many bytes, joined beyond.
BROADCAST_BYTES = 8 << 20
_BUCKETS = 512
#: Word counts are worked on for so many texts at a time.
_BLOCK = 256
#: Parts of a vector of length 1 are added up as whole multiples of this share.
_UNIT = 1 << 20
_ADDED = ("mix_source", "mix_lang", "mix_topic", "mix_tokens", "probability", "drawn")


def _word_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row offset, word counts by hash bucket and number of tokens, a row for each text of a slice."""
    for start, part in text_slices(texts, 1 << 20):
        words, bounds = hash_words(part, LETTERS)
        rows = np.repeat(np.arange(len(part)), np.diff(bounds))
        slots = rows * _BUCKETS + (words % np.uint64(_BUCKETS)).astype(np.int64)
        counts = np.bincount(slots, minlength=len(part) * _BUCKETS).reshape(len(part), _BUCKETS)
        yield start, counts.astype(float), count_words(part, SPACED)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``counts, spread, tokens``: the word counts of each text, their hash and its number of tokens.

    ``counts`` holds the used buckets and their counts as pairs of 32-bit
    numbers, and nothing for a text without letters. Other columns than ``text`` are kept.
    """
    kept = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, counts, tokens in _word_buckets(batch.column("text")):
                rows = pa.array([row.tobytes() for row in counts.astype(np.int32)], pa.binary())
                own = [batch.column(c).slice(start, len(tokens)) for c in kept]
                yield pa.RecordBatch.from_arrays([*own, pa.array(tokens), rows], [*kept, "tokens", "counts"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).reshape(-1, _BUCKETS)
            rows, slots = np.nonzero(whole)
            pairs = np.stack([slots.astype(np.int32), whole[rows, slots]], 1)
            cuts = np.searchsorted(rows, np.arange(len(whole) + 1))
            packed = pa.array([pairs[i:j].tobytes() for i, j in pairwise(cuts)], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("counts"), "counts", packed)

    schema = StructType([*[docs.schema[c] for c in kept], StructField("tokens", LongType()), StructField("counts", BinaryType())])
    counted = docs.select(*kept, "text").mapInArrow(count, schema).withColumn("spread", F.xxhash64("counts"))
    return write_scratch_table(counted.mapInArrow(pack, counted.schema), "word-counts")


def _unpacked(column: pa.Array) -> np.ndarray:
    held = column.to_pylist()
    pairs = np.frombuffer(b"".join(held), np.int32).reshape(-1, 2)
    rows = np.repeat(np.arange(len(held)), [len(x) // 8 for x in held])
    counts = np.zeros((len(held), _BUCKETS))
    counts[rows, pairs[:, 0]] = pairs[:, 1]
    return counts


def _added_up(counted: DataFrame, part: Callable[[np.ndarray], np.ndarray], rows: int) -> np.ndarray:
    """The sum over all texts of the whole numbers that ``part`` gives for a block of word counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rows * _BUCKETS)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                total += part(_unpacked(batch.column(0).slice(at, _BLOCK))).ravel()
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots].astype(np.int64))], ["slot", "total"])

    sums = counted.select("counts").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    found = sums.toArrow()
    whole = np.zeros(rows * _BUCKETS)
    whole[found.column("slot").to_numpy()] = found.column("total").to_numpy()
    return whole.reshape(rows, _BUCKETS)


def fit_topics(counted: DataFrame, topics: int = 32, rounds: int = 20) -> np.ndarray:
    """Directions of at most ``topics`` clusters of all texts by their word counts, a column each.

    Each round gives every text to its nearest cluster and adds the clusters up
    where the texts are; only these sums are collected. They are sums of whole
    numbers, like those that :func:`add_topics` compares, so the clusters do not depend on
    how the rows are stored. Clusters start from texts with different hashes.
    """
    counted = counted.where(F.octet_length("counts") > 0).select("counts", "spread")
    held = _added_up(counted, lambda counts: np.count_nonzero(counts, axis=0), 1)[0]
    if not held.any():
        return np.zeros((_BUCKETS, 1))
    rare = np.log((1 + counted.count()) / (1 + held)) + 0.01

    def units(counts: np.ndarray) -> np.ndarray:
        points = counts * rare
        return np.rint(points / np.linalg.norm(points, axis=1, keepdims=True) * _UNIT)

    first = counted.groupBy(F.pmod("spread", F.lit(topics))).agg(F.min("spread").alias("spread"))
    chosen = counted.where(F.col("spread").isin([r["spread"] for r in first.collect()])).distinct()
    chosen = chosen.orderBy("spread", "counts").toArrow()
    sums = units(_unpacked(chosen.column("counts")))
    for _ in range(rounds):
        directions = _directions(sums, rare)

        def clusters(counts: np.ndarray, directions: np.ndarray = directions) -> np.ndarray:
            nearest = np.argmax(counts @ directions, axis=1)
            return (nearest == np.arange(directions.shape[1])[:, None]).astype(float) @ units(counts)

        found = _added_up(counted, clusters, len(sums))
        after = np.where(found.any(axis=1, keepdims=True), found, sums)
        if np.array_equal(after, sums):
            break
        sums = after
    return _directions(sums, rare)


def _directions(sums: np.ndarray, rare: np.ndarray) -> np.ndarray:
    centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return np.round(centres.T * rare[:, None] * _UNIT)


def _named(counts: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Names of the texts' clusters, ``topic 0`` and up, or ``none`` for a text without letters."""
    names = np.array([*[f"topic {k}" for k in range(directions.shape[1])], "none"], object)
    return names[np.where(counts.any(axis=1), np.argmax(counts @ directions, axis=1), -1)]


def add_topics(docs: DataFrame, directions: np.ndarray, topic: str = "topic", tokens: str = "tokens") -> DataFrame:
    """Add each whole text's cluster and its number of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = np.full(batch.num_rows, "none", object), np.zeros(batch.num_rows, np.int64)
            for start, counts, n in _word_buckets(batch.column("text")):
                names[start : start + len(n)] = _named(counts, directions)
                sizes[start : start + len(n)] = n
            batch = batch.drop_columns([tokens, topic])
            yield batch.append_column(tokens, pa.array(sizes)).append_column(topic, pa.array(names, pa.string()))

    docs = docs.drop(tokens, topic).withColumns({tokens: F.lit(None).cast("long"), topic: F.lit(None).cast("string")})
    return docs.mapInArrow(run, docs.schema)


def _cells(counted: DataFrame, directions: np.ndarray) -> DataFrame:
    """``source, lang, topic, tokens``: the tokens of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                names = pa.array(_named(_unpacked(part.column("counts")), directions), pa.string())
                yield part.drop_columns(["counts"]).append_column("topic", names)

    placed = counted.select("source", "lang", "tokens", "counts").mapInArrow(run, "source string, lang string, tokens long, topic string")
    return write_scratch_table(placed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")


def _exact_sum(amount: Column) -> Column:
    """A sum that does not depend on the order of the rows."""
    return F.sum(amount.cast("decimal(38,16)")).cast("double")


def tempered(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares of a margin: its natural shares to a power, below 1 to lift small values."""
    shares = cells.groupBy(margin).agg((F.sum("tokens") ** power).alias("part"))
    return shares.crossJoin(F.broadcast(shares.agg(_exact_sum(F.col("part")).alias("all")))).select(
        margin, (F.col("part") / F.col("all")).alias("share")
    )


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = 10, tolerance: float = 0.005) -> DataFrame:
    """Scale the cells' weights until each margin's token shares meet its targets.

    ``cells`` has the margin columns and ``tokens``; each target has its margin
    and ``share``. A value that no target names keeps nothing; targets are
    taken relative to the values that occur. Returns the cells with ``weight``,
    1 where a cell keeps its natural share.
    """
    cells = write_scratch_table(cells.withColumn("weight", F.lit(1.0)), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for _ in range(sweeps):
        after = cells.withColumn("moved", F.lit(0.0))
        for margin, target in targets.items():
            held = after.groupBy(margin).agg(_exact_sum(F.col("tokens") * F.col("weight")).alias("held"))
            scale = F.coalesce(F.col("share") * total / F.nullif("held", F.lit(0)), F.lit(0.0))
            # Written after each margin: every step reads the cells twice, so a plan of all steps would double with each.
            after = write_scratch_table(
                after.join(held.join(target, margin, "left").select(margin, scale.alias("scale")), margin)
                .withColumn("weight", F.col("weight") * F.col("scale"))
                .withColumn("moved", F.greatest("moved", F.abs(F.col("scale") - 1)))
                .drop("scale"),
                "cells",
            )
        cells = after.drop("moved")
        if (after.agg(F.max("moved")).first()[0] or 0) < tolerance:
            break
    return cells


def mix_sources(
    docs: DataFrame, powers: dict[str, float], topics: int = 32, seed: int = 0
) -> DataFrame:
    """Add to every document its cell, its probability and whether it is drawn.

    ``powers`` gives each margin's tempering power (see :func:`tempered`). The
    cell with the largest weight gets probability 1 and all others less in
    proportion, so all shares are met in expectation without repeating
    documents. Null sources and languages are values of their own, named by the
    empty string; texts without words weigh nothing and are drawn like the rest
    of their cell, or always if the cell holds no tokens. Equal rows are drawn
    together; an empty table stays empty. Adds ``mix_source, mix_lang, mix_topic,
    mix_tokens, probability, drawn``, in place of columns that have these names.
    """
    docs = docs.drop(*_ADDED)
    cell = {"mix_source": F.coalesce("source", F.lit("")), "mix_lang": F.coalesce("lang", F.lit(""))}
    counted = _word_counts(docs.select(*[c.cast("string").alias(m) for m, c in zip(MARGINS, cell.values(), strict=False)], "text"))
    directions = fit_topics(counted, topics)
    cells = _cells(counted, directions)
    cells = cells.where("tokens > 0")
    raked = rake(cells, {m: write_scratch_table(tempered(cells, m, powers.get(m, 1.0)), "targets") for m in MARGINS})
    most = raked.agg(F.max("weight")).first()[0] or 1.0
    rates = raked.select(
        *[F.col(m).alias(f"mix_{m}") for m in MARGINS], (F.col("weight") / most).alias("probability")
    )
    if table_bytes(raked) <= BROADCAST_BYTES:
        rates = F.broadcast(rates)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    placed = add_topics(docs.withColumns(cell), directions, "mix_topic", "mix_tokens")
    return (
        placed.join(rates, [f"mix_{m}" for m in MARGINS], "left")
        .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
        .withColumn("drawn", draw < F.col("probability"))
    )
