"""Page dumps whose pages span many lines.

A dump file holds ``<page>...</page>`` elements with line breaks anywhere inside.
Spark's text reader is told that records begin at ``<page>``, so a page is read
whole by the task in whose part of the file it begins, whatever file splits it
crosses. Text outside page elements, and a page that the file's end cuts off,
give no row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.sources.text import require_paths
from linkrank.storage import require_absent, table_bytes, write_scratch_table

PAGE_START, PAGE_END = "<page>", "</page>"
#: About so many stored bytes of pages are put in order together.
SORTED_BYTES = 32 << 20


def _placed_pages(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """:func:`read_pages`' rows with each page's ``place`` in the whole dump, whose pages are ``total``.

    The dump is read once, into a scratch table. Places come from page counts
    per file split, one small row each, so the text is not shuffled.
    """
    listed = require_paths(spark, paths)
    if not listed:
        return spark.createDataFrame([], "path string, page_index bigint, line string, place bigint, total bigint")
    number = F.monotonically_increasing_id()
    records = spark.read.option("lineSep", PAGE_START).text(listed).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        number.alias("row"),
        F.contains("value", F.lit(PAGE_END)).alias("whole"),
        "value",
    )
    # Records that are no pages come twice here, so the new number is ahead of the old one by how many of them came before.
    copies = F.when(F.col("whole"), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))
    records = records.withColumn("copy", F.explode(copies)).withColumn("others", number - F.col("row")).where("copy = 1")
    text = F.make_valid_utf8(F.substring_index("value", PAGE_END, 1))
    for end in "\r\n":
        text = F.replace(text, F.lit(end), F.lit(" "))
    line = F.when(F.col("whole"), text).alias("line")
    records = records.select("path", "block", "split", "row", (F.col("row") - F.col("others")).alias("page"), "whole", line)
    records = write_scratch_table(records, "pages")

    # What stands before a file's first page is a record too; it is no page, even if it holds an end tag.
    stray = ((F.col("block") == 0) & F.min_by("whole", "row")).cast("int")
    counts = records.groupBy("path", "block", "split").agg(
        (F.min("page") + stray).alias("first"), (F.count_if("whole") - stray).alias("n")
    )
    earlier = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select(
        "split",
        "first",
        "before",
        F.min("before").over(Window.partitionBy("path")).alias("file_start"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    place = F.col("before") + F.col("page") - F.col("first")
    pages = records.where("whole").join(F.broadcast(write_scratch_table(splits, "page-counts")), "split")
    return pages.where("page >= first").select("path", (place - F.col("file_start")).alias("page_index"), "line", place.alias("place"), "total")


def read_pages(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every page of the dump files on one line: ``path, page_index, line``.

    ``page_index`` is the page's place in its file, from 0. Each CR and LF
    inside a page becomes a space; nothing else changes, but for invalid UTF-8,
    which becomes U+FFFD. Files ending in ``.gz`` or ``.bz2`` are unpacked.
    """
    return _placed_pages(spark, paths).select("path", "page_index", "line")


def import_pages(spark: SparkSession, paths: str | list[str], out: str) -> DataFrame:
    """Write a page dump to ``out`` as text files with a page per line; returns :func:`read_pages`' rows.

    The files are in the order of the dump, so that of pages with one title the
    last still counts. An ``out`` that exists is refused and left as it is.
    """
    require_absent(spark, out)
    pages = _placed_pages(spark, paths)
    # As places are known, pages go to their part of the output without a sample of the table.
    parts = math.ceil(table_bytes(pages) / SORTED_BYTES) or 1
    part = F.floor(F.col("place") * parts / F.col("total")).cast("int")
    pages.select("place", "line", part.alias("part")).repartitionById(parts, "part").sortWithinPartitions("place").select("line").write.text(out)
    return pages.select("path", "page_index", "line")
