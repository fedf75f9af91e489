"""Exact ranked search of a batch of texts, with buckets of impact vectors by length.

A document's vector holds the impact of each term on its score, a query's the
terms' weights; the score is their product. Vectors are sorted by length and
searched in buckets, longest first. By the Cauchy-Schwarz inequality, a bucket
whose longest vector is too short for a query's tenth best score so far is
skipped for that query. Inside a bucket, the impacts of a query's heaviest
terms and the length of what remains bound each score. Only the survivors'
scores are computed, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import byte_values, hash_words, text_slices
from linkrank.storage import table_bytes, write_scratch_table

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII.
TERMS = byte_values([b for b in range(128) if not chr(b).isalnum()])
#: Queries are answered together up to so many bytes of their text.
QUERY_BYTES = 1 << 20
#: Entries of one bucket's table of impacts.
BUCKET_CELLS = 1 << 22
#: Bytes of written vectors in one task.
TASK_BYTES = 8 << 20
#: The share of vectors, the longest, that is searched first to learn which scores are good.
LEADING = 1 / 64
#: So many of a query's heaviest terms bound its scores.
FOCUS = 8


@dataclass(frozen=True)
class Queries:
    """A block of queries: its distinct terms, and which of them each query holds."""

    ids: pa.Array
    terms: np.ndarray
    held: list[np.ndarray]


def _queries(block: pa.Table) -> Queries:
    texts = block.column("text").combine_chunks()
    words, bounds = hash_words(texts.cast(pa.large_string()).fill_null(""), TERMS)
    terms, place = np.unique(words, return_inverse=True)
    held = [np.unique(place[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return Queries(block.column("item_id").combine_chunks(), terms, held)


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Every document's number of terms, and how often it holds which of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start, part in text_slices(batch.column("text")):
                words, bounds = hash_words(part, TERMS)
                place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                found = known[place] == words
                rows = np.repeat(np.arange(len(part)), np.diff(bounds))
                cells, times = np.unique(rows[found] * len(known) + place[found], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(part) + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (cells % len(known), times)]
                ids = batch.column("doc_id").slice(start, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, times array<int>")


def _vectors(postings: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Impact vectors: ``doc_id, terms, impacts, length``; long texts' terms count less."""
    damped = postings.where("size(terms) > 0 and doc_id is not null").selectExpr(
        "doc_id", "terms", "times", f"10 + (90 * n * {n_docs}L) div {n_terms}L as m"
    )
    impacts = damped.selectExpr(
        "doc_id", "terms", "transform(times, x -> int((1000000000L * x) div (1000L * x + 8 * m))) as impacts"
    )
    return impacts.selectExpr("*", "sqrt(aggregate(impacts, 0D, (s, x) -> s + double(x) * x)) as length")


class _Search:
    """The best scores of every query in one task, over buckets that come longest first."""

    def __init__(self, queries: Queries, weights: np.ndarray, floors: np.ndarray, k: int):
        self.held, self.k, self.floors = queries.held, k, floors.astype(np.float64)
        self.weights = [weights[h] for h in self.held]
        # A last, empty column stands in where a query has few terms.
        self.width = len(weights) + 1
        padded = np.append(weights, 0).astype(np.float64)
        self.focus = np.full((len(self.held), FOCUS), len(weights))
        for i, held in enumerate(self.held):
            heavy = held[np.argsort(-weights[held], kind="stable")][:FOCUS]
            self.focus[i, : len(heavy)] = heavy
        self.heavy = padded[self.focus]
        squares = np.array([float((w.astype(np.float64) ** 2).sum()) for w in self.weights])
        self.length = np.sqrt(squares)
        self.rest = np.sqrt(np.maximum(squares - (self.heavy**2).sum(axis=1), 0))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.held]

    def bucket(self, ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        slack = 1 + 1e-9
        alive = np.flatnonzero(self.length * lengths.max() * slack >= np.maximum(self.floors, 1))
        if not len(alive):
            return
        table = np.zeros((len(ids), self.width), np.int32)
        table[rows, terms] = impacts
        bound, left = np.zeros((len(ids), len(alive))), np.repeat(lengths[:, None] ** 2, len(alive), 1)
        for f in range(FOCUS):
            part = table[:, self.focus[alive, f]].astype(np.float64)
            bound += part * self.heavy[alive, f]
            left -= part**2
        bound += np.sqrt(np.maximum(left, 0) + 1) * self.rest[alive]
        likely = bound * slack >= np.maximum(self.floors[alive], 1)
        for at in np.flatnonzero(likely.any(axis=0)):
            q = alive[at]
            near = np.flatnonzero(likely[:, at])
            scores = table[np.ix_(near, self.held[q])].astype(np.int64) @ self.weights[q]
            good = scores >= max(self.floors[q], 1)
            if not good.any():
                continue
            scores = np.concatenate([self.best[q][0], scores[good]])
            found = np.concatenate([self.best[q][1], ids[near[good]]])
            order = np.lexsort((found, -scores))[: self.k]
            self.best[q] = scores[order], found[order]
            if len(order) == self.k:
                self.floors[q] = max(self.floors[q], scores[order[-1]])


def _search(vectors: DataFrame, queries: Queries, weights: np.ndarray, floors: np.ndarray, k: int) -> DataFrame:
    """Each task's best documents per query: ``query, doc_id, score``."""
    spark = vectors.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(table_bytes(vectors) / TASK_BYTES))
    # The identifier spreads copies of one text, which are equally long, over tasks.
    ordered = vectors.repartitionByRange(tasks, F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    shared = spark.sparkContext.broadcast((queries, weights, floors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, floors = shared.value
        search = _Search(queries, weights, floors, k)
        size = max(1, BUCKET_CELLS // search.width)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids, lengths = (part.column(c).to_numpy() for c in ("doc_id", "length"))
                terms, impacts = (part.column(c).flatten().to_numpy() for c in ("terms", "impacts"))
                rows = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                search.bucket(ids, lengths, rows, terms, impacts)
        n = [len(scores) for scores, _ in search.best]
        if sum(n):
            scores, found = map(np.concatenate, zip(*search.best, strict=True))
            columns = [np.repeat(np.arange(len(n)), n), found, scores]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "doc_id", "score"])

    best = ordered.mapInArrow(run, "query long, doc_id long, score long")
    return _ranked(best, k)


def _ranked(best: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answer(docs: DataFrame, block: pa.Table, k: int) -> DataFrame | None:
    queries = _queries(block)
    if not len(queries.terms):
        return None
    postings = write_scratch_table(_postings(docs, queries.terms), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_terms:
        return None
    frequency = np.zeros(len(queries.terms), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency.tolist()])
    vectors = write_scratch_table(_vectors(postings, n_docs, n_terms), "impact-vectors")
    cut = (vectors.approxQuantile("length", [1 - LEADING], LEADING / 4) or [0.0])[0]
    floors = np.zeros(len(queries.held), np.int64)
    leading = write_scratch_table(_search(vectors.where(F.col("length") >= cut), queries, weights, floors, k), "leading-matches")
    for query, score in leading.where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    others = _search(vectors.where(F.col("length") < cut), queries, weights, floors, k)
    best = _ranked(leading.unionByName(others).drop("rank"), k)
    names = docs.sparkSession.createDataFrame(
        pa.table({"query": pa.array(np.arange(len(queries.ids))), "item_id": queries.ids})
    )
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` ``item_id`` and
    ``text``; other columns are ignored. Every whole text is searched.
    Equal scores are ranked by ``doc_id``. Terms are told apart by 64-bit hashes.

    Null and empty texts hold no terms and match nothing, and a document
    without ``doc_id`` counts in the statistics only. Repeated documents and
    items are ranked and answered each. Empty tables give an empty result.
    """
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    answers = [_answer(docs, items.where(block == b).toArrow(), k) for b in range(blocks)]
    kind = items.schema["item_id"].dataType.simpleString()
    none = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, [a for a in answers if a is not None] or [none])
