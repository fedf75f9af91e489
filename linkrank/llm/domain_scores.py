"""Cross-entropy difference: how much more a text reads like a target domain than like the corpus.

Two bigram models, one of the target texts and one of all texts, share one
vocabulary and one smoothing, so their losses per word can be subtracted. Low
scores mark texts worth selecting. Every word and every word pair of the corpus
has an entry in the models, which are Spark tables; texts are joined with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import SPACED, hash_words, mix, text_slices
from linkrank.storage import write_scratch_table

#: About so many of the most common entries are looked up in place; the others are joined, with equal results.
LOCAL = 1 << 20
#: Counts of up to so many words are sent to every executor, more are joined; in memory each takes about 50 bytes.
BROADCAST_ROWS = 1 << 20
_BACKOFF = 0.4


def _neighbours(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Position of every word that follows another one in its text."""
    second = np.ones(len(words), bool)
    second[bounds[:-1][bounds[:-1] < len(words)]] = False
    return np.flatnonzero(second)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << np.uint64(17) | second >> np.uint64(47))


def _counts(docs: DataFrame, pairs: bool) -> DataFrame:
    """Counts of words, or of neighbouring words, in target texts and in all."""
    names = ["key", "second"] if pairs else ["key"]

    def total(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        first, second, chosen = map(np.concatenate, zip(*held, strict=True))
        keys = _pair_keys(first, second) if pairs else first
        _, at, which = np.unique(keys, return_index=True, return_inverse=True)
        target = np.bincount(which, chosen, len(at)).astype(np.int64)
        columns = [x[at].view(np.int64) for x in (first, second)[: len(names)]] + [target, np.bincount(which, minlength=len(at))]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [*names, "target", "every"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            chosen = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
            for start, part in text_slices(batch.column("text")):
                words, bounds = hash_words(part, SPACED)
                of = np.repeat(chosen[start : start + len(part)], np.diff(bounds))
                used = _neighbours(words, bounds) if pairs else np.arange(len(words))
                held.append((words[used - 1] if pairs else words, words[used], of[used]))
                size += len(used)
                if size > 1 << 22:
                    yield total(held)
                    held, size = [], 0
        if size:
            yield total(held)

    schema = ", ".join(f"{name} long" for name in [*names, "target", "every"])
    counted = docs.select("text", "target").mapInArrow(run, schema)
    return counted.groupBy(*names).agg(F.sum("target").alias("target"), F.sum("every").alias("every"))


@dataclass(frozen=True)
class BigramModels:
    """The target and the general model.

    ``entries`` has the ``key`` of each word and pair, how often ``every`` text
    holds it, and what it adds to the loss under both models: a word to that of
    an unseen word (``unseen``), a pair to that of its second word alone.
    """

    entries: DataFrame
    unseen: tuple[float, float]


def train(docs: DataFrame) -> BigramModels:
    """Count ``docs`` (``text``, boolean ``target``) into two matched models."""
    docs = docs.select("text", F.coalesce("target", F.lit(False)).alias("target"))
    words = write_scratch_table(_counts(docs, pairs=False), "words")
    *totals, size = words.agg(F.sum("target"), F.sum("every"), F.count(F.lit(1))).first()
    # One more of every word, and of one unseen word, keeps all words possible in both models alike.
    mass = {name: float((total or 0) + size + 1) for name, total in zip(("target", "every"), totals, strict=True)}
    added = {name: -F.log(F.col(name) + F.lit(1.0)) for name in mass}

    def known(prefix: str) -> DataFrame:
        table = words.select(F.col("key").alias(prefix), *[F.col(m).alias(f"{prefix}_{m}") for m in mass])
        return F.broadcast(table) if size <= BROADCAST_ROWS else table

    pairs = _counts(docs, pairs=True).withColumnRenamed("key", "first")
    pairs = pairs.join(known("first"), "first").join(known("second"), "second")
    gains = {}
    for m, total in mass.items():
        alone = _BACKOFF * (F.col(f"second_{m}") + 1) / F.lit(total)
        seen = (1 - _BACKOFF) * F.col(m) / F.greatest(F.col(f"first_{m}"), F.lit(1))
        gains[m] = -F.log1p(seen / alone)
    turned = F.shiftleft("second", 17).bitwiseOR(F.shiftrightunsigned("second", 47))

    def entries(table: DataFrame, key, adds: dict) -> DataFrame:
        return table.select(
            key.alias("key"), "every", adds["target"].cast("float").alias("target_adds"), adds["every"].cast("float").alias("general_adds")
        )

    both = entries(words, F.col("key"), added).union(entries(pairs, F.col("first").bitwiseXOR(turned), gains))
    return BigramModels(write_scratch_table(both, "bigram-models"), tuple(float(np.log(m)) for m in mass.values()))


def _common(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the entries into at most ``LOCAL`` common ones and the others."""
    level = F.floor(8 * F.log2("every"))
    least, held = float("inf"), 0
    for row in sorted(entries.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > LOCAL:
            break
        least = row["level"]
    return entries.where(level >= F.lit(least)), entries.where(level < F.lit(least))


def score(docs: DataFrame, models: BigramModels) -> DataFrame:
    """Score every whole text: ``doc_id, n_words, target_loss, general_loss, score``.

    Losses are means per word, in nats; ``score`` is their difference, lower
    for texts closer to the target. A text without words, or a null one, has
    losses and a score of 0.
    """
    common, others = _common(models.entries)
    table = common.select("key", "target_adds", "general_adds").toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    adds = np.stack([table.column(c).to_numpy()[order] for c in ("target_adds", "general_adds")])
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], adds))
    unseen = models.unseen
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, adds = shared.value
        names = ["row", "doc_id", "key", "n", "n_words", "target", "general"]
        for batch in batches:
            row = batch.column("row").to_numpy()
            for start, part in text_slices(batch.column("text")):
                words, bounds = hash_words(part, SPACED)
                n, at = np.diff(bounds), np.repeat(np.arange(len(part)), np.diff(bounds))
                used = _neighbours(words, bounds)
                keys, of = np.concatenate([words, _pair_keys(words[used - 1], words[used])]), np.concatenate([at, at[used]])
                sums = [n * loss - np.maximum(n - 1, 0) * np.log(_BACKOFF) for loss in unseen]
                if len(local):
                    place = np.minimum(np.searchsorted(local, keys), len(local) - 1)
                    found = local[place] == keys
                    sums = [s + np.bincount(of[found], a[place[found]], len(part)) for s, a in zip(sums, adds, strict=True)]
                    keys, of = keys[~found], of[~found]
                # One row for each text with what is known here, then one for each entry to look up.
                rows = row[start : start + len(part)]
                own = [rows, batch.column("doc_id").slice(start, len(part)), mix(rows.view(np.uint64)).view(np.int64), np.zeros(len(part), np.int64), n, *sums]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in own], names)
                if len(keys):
                    order = np.lexsort((keys, of))
                    keys, of = keys[order], of[order]
                    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])])
                    none = np.zeros(len(first))
                    rest = [rows[of[first]], keys[first].view(np.int64), np.diff(np.r_[first, len(keys)]), none.astype(np.int64), none, none]
                    rest = list(map(pa.array, rest))
                    rest.insert(1, pa.nulls(len(first), batch.column("doc_id").type))
                    yield pa.RecordBatch.from_arrays(rest, names)

    schema = f"row long, doc_id {kind}, key long, n long, n_words long, target double, general double"
    held = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, schema)

    def loss(name: str):
        summed = F.sum(F.col(name) + F.col("n") * F.coalesce(f"{name}_adds", F.lit(0.0)))
        return (summed / F.greatest(F.sum("n_words"), F.lit(1))).alias(f"{name}_loss")

    return (
        held.join(others.drop("every"), "key", "left")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), loss("target"), loss("general"))
        .select("doc_id", "n_words", "target_loss", "general_loss", (F.col("target_loss") - F.col("general_loss")).alias("score"))
    )
