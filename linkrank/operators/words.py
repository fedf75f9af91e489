"""A search index of ranked pages, and answers from it.

The index has a row per word and page, and numbers each word's pages in the
order of the published ranking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.functions.ordering import block_of
from linkrank.storage import require_absent, write_scratch_table

#: Folders of a written index; a word's pages are all in one.
BUCKETS = 64
#: A word's pages are numbered in blocks of at most 2 to this power.
BLOCK_BITS = 16
#: So many sets of searched words are looked up together in a block.
_SETS = 1 << 16
#: A word on fewer pages of a block gets no bitmap there.
_FEW = 512


def words(text: Column) -> Column:
    """The longest runs of letters, marks and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def body(line: Column) -> Column:
    """What stands between a line's first text tag and its end, or the end of the line."""
    return F.substring_index(F.regexp_extract(line, "(?s)<text[^>]*>(.*)", 1), "</text>", 1)


def word_index(corpus: DataFrame, ranking: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``word, position, page, occurrences, place`` over every page's title and latest text.

    ``ranking`` is a published one, and ``place`` a page's position in it. A word
    on more pages than a block holds is numbered in blocks of pages: the pages of
    earlier blocks are counted first, so no task needs all. The rows are shuffled
    once, into the layout that :func:`write_word_index` writes.
    """
    line = F.col("line")
    titled = corpus.select("line_no", F.explode(markup.titles(line)).alias("page"), body(line).alias("body"))
    texts = titled.groupBy("page").agg(F.max_by("body", "line_no").alias("body"))
    found = F.explode(words(F.concat_ws(" ", "page", "body"))).alias("word")
    placed = texts.join(ranking.select("page", F.col("position").alias("place")), "page").select("page", "place", found)
    counted = write_scratch_table(placed.groupBy("word", "place", "page").agg(F.count(F.lit(1)).alias("occurrences")), "page-words")

    n = F.count(F.lit(1)).alias("n")
    common = counted.groupBy("word").agg(n).where(F.col("n") > 1 << block_bits).select("word")
    block = block_of(F.col("place"), block_bits).alias("block")
    earlier = Window.partitionBy("word").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.select("word", block).join(F.broadcast(common), "word").groupBy("word", "block").agg(n)
    blocks = blocks.select("word", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Only blocks of common words are listed, so there is about one for each full block of rows.
    blocks = F.broadcast(write_scratch_table(blocks, "word-blocks"))

    rows = counted.select("*", block).join(blocks, ["word", "block"], "left")
    rows = rows.withColumn("block", F.when(F.col("before").isNotNull(), F.col("block")))
    parts = 1 + 4 * int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")) // BUCKETS
    dealt = {"bucket": _bucket(F.col("word")), "part": F.pmod(F.xxhash64("block", "word"), F.lit(parts))}
    inside = F.row_number().over(Window.partitionBy("bucket", "word", "block", "part").orderBy("place"))
    return (
        rows.withColumns(dealt)
        .repartition("bucket", "part")
        .withColumn("position", F.coalesce("before", F.lit(0)) + inside)
        .select("word", "position", "page", "occurrences", "place")
    )


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_word_index(index: DataFrame, out: str) -> None:
    """Write an index so that one word is read from one folder, and there from few blocks of few files.

    The rows stay in the partitions of :func:`word_index`, which spreads a very
    common word over several files. An ``out`` that exists is refused.
    """
    require_absent(index.sparkSession, out)
    sorted_rows = index.withColumn("bucket", _bucket(F.col("word"))).sortWithinPartitions("bucket", "word", "position")
    sorted_rows.write.partitionBy("bucket").parquet(out, compression="zstd")


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """``word, position, page, occurrences, place`` and the ``bucket`` folder of a written index."""
    schema = "word string, position long, page string, occurrences long, place long, bucket int"
    return spark.read.schema(schema).parquet(path)


def pages_with(index: DataFrame, word: str) -> DataFrame:
    """One word's pages from a written index, most important first."""
    asked = word.lower()
    return index.where((F.col("bucket") == _bucket(F.lit(asked))) & (F.col("word") == asked)).drop("bucket").orderBy("position")


class _Pages:
    """The pages of one block that hold each word, as offsets in the block."""

    def __init__(self, words: list[str], offsets: pa.ListArray):
        flat, ends = offsets.flatten().to_numpy(), np.cumsum(offsets.value_lengths().to_numpy())
        self.held = {w: np.sort(part) for w, part in zip(words, np.split(flat, ends[:-1]), strict=True)} if words else {}
        self.bits: dict[str, np.ndarray] = {}

    def with_all(self, asked: list[str]) -> np.ndarray:
        """Offsets of the pages that hold all words, found from the rarest word's."""
        lists = [self.held.get(w) for w in asked]
        if any(x is None for x in lists):
            return np.zeros(0, np.int32)
        rarest, *others = sorted(asked, key=lambda w: len(self.held[w]))
        left = self.held[rarest]
        for word in others:
            if len(self.held[word]) < _FEW:
                left = np.intersect1d(left, self.held[word], assume_unique=True)
                continue
            if word not in self.bits:
                marks = np.zeros(1 << BLOCK_BITS, bool)
                marks[self.held[word]] = True
                self.bits[word] = np.packbits(marks, bitorder="little")
            left = left[(self.bits[word][left >> 3] >> (left & 7) & 1).astype(bool)]
        return left


def search_pages(index: DataFrame, queries: DataFrame, k: int = 10, ranking: DataFrame | None = None) -> DataFrame:
    """``query_id, position, page, matches``: the ``k`` first pages that hold all words of each query.

    Equal sets of words are answered once. Each block of pages is searched for
    all of them where its word lists are, and gives only the number of matches
    and the first ``k``; matching pages are never listed in full. ``ranking`` is that of
    the index, for the titles; without it they are gathered from the index.
    """
    asked = queries.select("query_id", F.array_sort(F.array_distinct(words(F.coalesce("query", F.lit(""))))).alias("asked"))
    asked = write_scratch_table(asked.where(F.size("asked") > 0), "asked-words")
    sets = write_scratch_table(asked.select("asked").distinct(), "asked-sets")
    parts = 1 + sets.count() // _SETS
    used = index.join(sets.select(F.explode("asked").alias("word")).distinct(), "word", "left_semi")
    offset = F.col("place").bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")
    lists = used.groupBy("word", block_of(F.col("place"), BLOCK_BITS).alias("block")).agg(F.collect_list(offset).alias("offsets"))
    lists = write_scratch_table(lists, "word-lists")
    each = lists.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    part = F.pmod(F.xxhash64("asked"), F.lit(parts)).cast("int").alias("part")
    asked_of = sets.select("asked", part).crossJoin(F.broadcast(lists.select(F.col("block").alias("of_block")).distinct()))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        pages = _Pages(held.column("word").to_pylist(), held.column("offsets").combine_chunks())
        before = held.column("block")[0].as_py() << BLOCK_BITS if held.num_rows else 0
        found = [pages.with_all(words) for words in wanted.column("asked").to_pylist()]
        some = np.flatnonzero([len(x) for x in found])
        first = [(found[i][:k].astype(np.int64) + before).tolist() for i in some]
        columns = [wanted.column("asked").take(pa.array(some)), pa.array([len(found[i]) for i in some], pa.int64()), pa.array(first, pa.list_(pa.int64()))]
        return pa.table(columns, ["asked", "n", "first"])

    schema = "asked array<string>, n long, first array<long>"
    found = each.groupBy("block", "part").cogroup(asked_of.groupBy("of_block", "part")).applyInArrow(search, schema)
    found = write_scratch_table(found, "matching-pages")
    order = F.row_number().over(Window.partitionBy("asked").orderBy("place"))
    best = found.select("asked", F.explode("first").alias("place")).withColumn("position", order).where(F.col("position") <= k)
    titles = index.select("place", "page").distinct() if ranking is None else ranking.select(F.col("position").alias("place"), "page")
    matches = found.groupBy("asked").agg(F.sum("n").alias("matches"))
    return asked.join(best.join(titles, "place").join(matches, "asked"), "asked").select("query_id", "position", "page", "matches")
