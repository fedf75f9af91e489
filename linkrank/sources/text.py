"""Dump directories of plain and compressed text files.

The job takes a comma-separated list of paths, directories or globs. Hadoop
picks the codec from the file extension (``.gz``, ``.bz2``), files whose
name starts with ``_`` or ``.`` (markers, checksums) are skipped, and LF,
CRLF and a lone CR each end a line. Invalid UTF-8 bytes become U+FFFD. The
line reader drops a UTF-8 byte-order mark at the start of a file. That
leaves titles and links unchanged; only a first line holding nothing but
the mark would read as empty.

Input order is path order and then line order within a file. Rows are
tagged at the scan with their file, split offset and a per-partition row
id; that triple orders lines without any shuffle of the text. Only
``scan_corpus``, which reports each line's index within its file, joins
per-split line counts back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.storage import path_exists


def split_paths(spec: str | list[str]) -> list[str]:
    """Split a comma list of paths, keeping commas inside glob braces."""
    if not isinstance(spec, str):
        return [p for item in spec for p in split_paths(item)]
    parts, depth, current = [], 0, []
    for ch in spec:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(0, depth - 1)
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p.strip() for p in parts if p.strip()]


def require_paths(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """The listed paths and globs; raises if one matches nothing."""
    listed = split_paths(paths)
    missing = [p for p in listed if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"input paths do not exist: {missing}")
    return listed


def read_dump(spark: SparkSession, paths: str | list[str], check_exists: bool = True) -> DataFrame:
    """Every line of the dump files: ``path, block, row, line``.

    ``block`` is the split's byte offset in its file and ``row`` a row id that
    increases with line order inside a split.
    """
    listed = require_paths(spark, paths) if check_exists else split_paths(paths)
    if not listed:
        return spark.createDataFrame([], "path string, block bigint, row bigint, line string")
    return spark.read.text(listed).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.make_valid_utf8("value").alias("line"),
    )


def dump_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A corpus over dump files: ``line_no`` is the ordered triple (path, block, row)."""
    raw = read_dump(spark, paths)
    return raw.select(F.struct("path", "block", "row").alias("line_no"), "line")


def scan_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line read: ``path, line_index, line``, index from 0 per file.

    Line indexes come from per-split counts: one small row per split, summed
    over the earlier splits of the same file and broadcast, so no text is shuffled.
    """
    raw = read_dump(spark, paths)
    splits = raw.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("row").alias("_first")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(F.broadcast(splits), ["path", "block"]).select(
        "path",
        (F.col("_before") + F.col("row") - F.col("_first")).cast("long").alias("line_index"),
        "line",
    )


def number_lines(raw: DataFrame, file: str, block: str, row: str, name: str) -> DataFrame:
    """Add ``name``: each line's 0-based position across the files in name order.

    ``raw`` is a text scan tagged with each line's file, split offset and a
    row id that increases with line order inside a split (as
    :func:`read_dump` tags it). Lines are counted per split, the counts are
    summed over the earlier splits, and that table of one row per split is
    broadcast, so numbering does not shuffle the line text.
    """
    splits = raw.groupBy(file, block).agg(F.count(F.lit(1)).alias("_n"), F.min(row).alias("_first"))
    earlier = Window.orderBy(file, block).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(file, block, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    position = (F.col("_before") + F.col(row) - F.col("_first")).cast("long")
    return raw.join(F.broadcast(splits), [file, block]).withColumn(name, position).drop("_before", "_first")
