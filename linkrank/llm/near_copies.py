"""Near-duplicate texts: an n-gram Jaccard self-join as a blocked sparse product.

Texts are rows and word n-grams are columns of a 0/1 matrix whose product with
its own transpose holds all overlaps. It is never computed whole:

1. Columns are put in one order for all rows, rarest first. Two rows whose
   similarity reaches the threshold must meet within a short first block of
   their columns, whose length follows from the size of each row. Only these
   first blocks are multiplied, column by column.
2. A pair that meets at a column can still overlap in what remains of both
   rows at most. Pairs for which that is below the bound given by their two
   sizes are discarded, first by where they meet, then by how many columns
   of their first blocks they share.
3. For the pairs left, whole rows are multiplied and the overlaps counted.

Rows with equal sets are one row of the matrix. In each column all rows are
first paired with the one that has the most left to match; further pairs are
looked at only between rows that these links have not yet joined, so a large
group of near copies costs about one pair per member, not one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.word_hashes import SPACED, hash_words, mix, text_slices
from linkrank.storage import table_bytes, write_scratch_table

#: Most n-grams whose frequency is used for the column order (16 bytes each).
#: It only sorts columns: an n-gram that is missing counts as rare.
ORDERED = 1 << 19
#: Row keys are sent to every executor up to this many bytes, joined beyond.
BROADCAST_BYTES = 16 << 20
_WINDOW = 1 << 22
#: Bytes of text whose n-grams are worked on at a time.
_SLICE = 1 << 20


def gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of every text; all words as one if fewer than ``n``."""
    for _, part in text_slices(column, _SLICE):
        words, bounds = hash_words(part, SPACED)
        grams = np.zeros(len(words), np.uint64)
        for j in range(n):
            grams[: len(words) - j] += mix(words[j:] + np.uint64(j + 1)) * np.uint64(2 * j + 1)
        grams = mix(grams).view(np.int64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            elif b > a:
                yield np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.int64)
            else:
                yield grams[:0]


def set_id(grams: np.ndarray) -> int | None:
    """64-bit hash of a whole set, None for an empty one; equal sets are one row of the matrix."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True) if len(grams) else None


def _repeated(grams: np.ndarray) -> pa.RecordBatch:
    """The n-grams that occur more than once and how often; sorts ``grams`` in place to spare copies."""
    grams.sort()
    same = np.zeros(len(grams) + 1, bool)
    np.equal(grams[1:], grams[:-1], out=same[1:-1])
    # A run of equal n-grams begins where the next one is the same but not the one before, and ends the other way round.
    first, last = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
    return pa.RecordBatch.from_arrays([pa.array(grams[first]), pa.array(last - first + 1)], ["gram", "n"])


def frequent_grams(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, each with its place from rare to common.

    Counts cover all texts. A task reports only n-grams that several texts of
    one window share, which spares the shuffle those that occur once. What
    stays unseen that way is rare enough for the pairs it forms to grow no
    faster than the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, size = np.empty(_WINDOW, np.int64), 0
        for batch in batches:
            for grams in gram_sets(batch.column("text"), n):
                if size + len(grams) > _WINDOW:
                    yield _repeated(window[:size])
                    size = 0
                # A text that fills a window alone shares its n-grams with no other there.
                if len(grams) <= _WINDOW:
                    window[size : size + len(grams)] = grams
                    size += len(grams)
        yield _repeated(window[:size])

    counts = texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "gram").limit(ORDERED).toArrow()
    grams = rows.column("gram").to_numpy()[::-1]
    place = np.argsort(grams)
    return grams[place], place + 1


def _row_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def _matrix_rows(texts: DataFrame, n: int, percent: int, order: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each text's set id, set size and first block of columns, in column order."""
    shared = texts.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = shared.value
        for batch in batches:
            ids, sizes, firsts = [], [], []
            for grams in gram_sets(batch.column("text"), n):
                size = len(grams)
                ids.append(set_id(grams))
                sizes.append(size)
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    grams = grams[np.argsort(np.where(known[at] == grams, place[at], 0), kind="stable")]
                # One more than may be missing from the other row.
                firsts.append(grams[: size - -(-percent * size // 100) + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                ["doc_id", "row_key", "set_id", "size", "first"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row_key long, set_id long, size long, first array<long>"
    return texts.mapInArrow(run, schema)


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Whether what is left of both rows suffices for the overlap their sizes demand."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return left * (100 + percent) >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _plausible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose first blocks overlap too little.

    Beyond the block that ends first in column order, the rows can share no
    more than what that row has left.
    """
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    blocks = rows.join(wanted, "set_id", "left_semi").select("set_id", "size", "first").dropDuplicates(["set_id"])
    left = blocks.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("first").alias("first_a"))
    right = blocks.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("first").alias("first_b"))
    rest = F.greatest(F.col("size_a") - F.size("first_a"), F.col("size_b") - F.size("first_b"))
    most = F.size(F.array_intersect("first_a", "first_b")) + rest
    enough = most * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _linked(pairs: DataFrame, rows: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of set ids whose whole rows overlap enough."""
    pairs = write_scratch_table(pairs, "pairs")
    pairs = write_scratch_table(_plausible(pairs, rows, percent), "pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    keys = rows.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    keys = write_scratch_table(keys.select("row_key"), "row-keys")
    if table_bytes(keys) <= BROADCAST_BYTES:
        keys = F.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column("text"), _SLICE):
                sets = list(gram_sets(part, n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_id, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "grams"]
                )

    grams = write_scratch_table(
        texts.join(keys, "row_key", "left_semi")
        .select("text")
        .mapInArrow(run, "set_id long, grams array<long>")
        .dropDuplicates(["set_id"]),
        "matrix-rows",
    )
    left = grams.select(F.col("set_id").alias("a"), F.col("grams").alias("row_a"))
    right = grams.select(F.col("set_id").alias("b"), F.col("grams").alias("row_b"))
    overlap = F.size(F.array_intersect("row_a", "row_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", overlap.alias("both"), (F.size("row_a") + F.size("row_b")).alias("sizes"))
        .where(F.col("both") * (100 + percent) >= percent * F.col("sizes"))
        .select("a", "b")
    )


def near_copies(
    docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Link texts whose word n-gram sets have a Jaccard similarity of ``percent``/100 or more.

    Words stand between ASCII white space, with A-Z in lower case. A text of
    fewer than ``n`` words has one n-gram, all its words; one without words,
    or a null text, has none and is linked with nothing. Returns for every row
    ``doc_id, n_shingles, component_id``: the size of its set and the smallest
    identifier that links can reach, its own included. Equal rows get equal
    results, null identifiers count only where a component has no other, and
    an empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = texts.withColumn("row_key", _row_key(F.col("doc_id"), F.col("text")))
    rows = write_scratch_table(_matrix_rows(texts, n, percent, frequent_grams(texts, n)), "first-blocks")

    columns = rows.select("set_id", "size", F.posexplode("first").alias("place", "gram"))
    shared = columns.groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    met = write_scratch_table(
        columns.join(shared.select("gram"), "gram", "left_semi").select("gram", "set_id", "size", "place").distinct(),
        "shared-columns",
    )
    heads = met.groupBy("gram").agg(F.min(F.struct("place", "set_id", "size")).alias("head")).select("gram", "head.*")
    near = (
        met.alias("x")
        .join(heads.alias("y"), "gram")
        .where((F.col("x.set_id") != F.col("y.set_id")) & _may_reach("x", "y", percent))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    links = write_scratch_table(_linked(near, rows, texts, n, percent), "links")
    joined = connected_components(links)

    placed = (
        met.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    split = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = write_scratch_table(
        placed.join(split.where("low <> high").select("gram"), "gram", "left_semi"), "columns-apart"
    )
    rest = (
        apart.alias("x")
        .join(apart.alias("y"), "gram")
        .where((F.col("x.component") < F.col("y.component")) & _may_reach("x", "y", percent))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    more = _linked(rest, rows, texts, n, percent)
    joined = connected_components(links.union(more)).withColumnRenamed("node", "set_id")

    members = (
        rows.select("doc_id", F.col("size").alias("n_shingles"), "set_id")
        .join(joined, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    least = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return members.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row with the smallest identifier of every group of near copies, with all its columns.

    Rows without an identifier stay: nothing tells them apart.
    """
    drop = near_copies(docs, n, percent, doc_id, text).where("doc_id <> component_id").select(F.col("doc_id").alias("_drop"))
    return docs.join(drop, docs[doc_id] == F.col("_drop"), "left_anti")
