"""Line-level operators over a corpus.

A corpus is a DataFrame with ``line_no BIGINT`` (input order, greater means
later) and ``line STRING``. Rows that share a ``line_no`` are copies of one
line (a dump may redeliver lines), and a NULL line counts as the empty
string. Other columns, such as ``file_id`` and ``fetched_at``, ride along.

Copies are never removed from the raw text: that would shuffle every line.
Operators that must count lines de-duplicate on small derived columns
(``line_no`` and what was extracted), after extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.functions.ordering import block_of

# Lines per block for the "next line" and "later arrival" scans: every
# window runs over at most this many consecutive line numbers.
BLOCK_BITS = 20


def as_corpus(table: DataFrame) -> DataFrame:
    """Normalize a line table: NULL lines become empty strings."""
    return table.withColumn("line", F.coalesce(F.col("line"), F.lit("")))


def nonempty_lines(corpus: DataFrame) -> DataFrame:
    """Lines that count toward N: not exactly empty, unchanged, one per line_no."""
    return (
        corpus.where(F.col("line") != "")
        .select("line_no", "line")
        .dropDuplicates(["line_no"])
    )


def count_pages(corpus: DataFrame) -> DataFrame:
    """N, the number of distinct non-empty lines, as one row ``n_pages``."""
    return corpus.where(F.col("line") != "").agg(
        F.count_distinct("line_no").cast("long").alias("n_pages")
    )


def extract_titles(corpus: DataFrame) -> DataFrame:
    """One row per title match: ``line_no, idx, title``."""
    return (
        corpus.select("line_no", F.posexplode(markup.titles(F.col("line"))).alias("idx", "title"))
        .dropDuplicates(["line_no", "idx"])
    )


def extract_links(corpus: DataFrame) -> DataFrame:
    """One row per raw ``[[...]]`` span: ``line_no, idx, raw_link``."""
    return (
        corpus.select(
            "line_no", F.posexplode(markup.raw_links(F.col("line"))).alias("idx", "raw_link")
        )
        .dropDuplicates(["line_no", "idx"])
    )


def clean_links(corpus: DataFrame) -> DataFrame:
    """One row per cleaned link target: ``line_no, idx, link``."""
    return (
        corpus.select("line_no", F.posexplode(markup.links(F.col("line"))).alias("idx", "link"))
        .dropDuplicates(["line_no", "idx"])
    )


def titled_lines(corpus: DataFrame) -> DataFrame:
    """Every title with its line's link list, copies of a line not removed.

    Columns ``line_no, title_idx, page, links``. Untitled lines yield no
    rows. Used by the graph build, where copies are harmless because the
    list of the greatest ``line_no`` wins and copies are identical.
    """
    parsed = corpus.select(
        "line_no",
        markup.titles(F.col("line")).alias("titles"),
        markup.links(F.col("line")).alias("links"),
    )
    return parsed.select(
        "line_no", F.posexplode("titles").alias("title_idx", "page"), "links"
    )


def page_links(corpus: DataFrame) -> DataFrame:
    """Each title on a line paired with the line's whole link list, one row per match."""
    return titled_lines(corpus).dropDuplicates(["line_no", "title_idx"])


def line_facts(corpus: DataFrame) -> DataFrame:
    """Per distinct line: whether it is non-empty, its titles and link count."""
    line = F.col("line")
    return corpus.select(
        "line_no",
        (line != "").alias("nonempty"),
        markup.titles(line).alias("titles"),
        F.size(markup.links(line)).cast("long").alias("n_links"),
    )


def untitled_link_lines(corpus: DataFrame) -> DataFrame:
    """Lines with links but no title, whose links the ranking loses."""
    facts = line_facts(corpus)
    return (
        facts.where((F.size("titles") == 0) & (F.col("n_links") > 0))
        .select("line_no", "n_links")
        .dropDuplicates(["line_no"])
    )


def duplicate_titles(corpus: DataFrame) -> DataFrame:
    """Titles found on two or more distinct lines, with the first and last line.

    The (title, line) pairs are made distinct first, which spreads a hot
    title over many partitions; the per-title aggregate is then partial on
    the map side.
    """
    pairs = corpus.select(
        "line_no", F.explode(F.array_distinct(markup.titles(F.col("line")))).alias("page")
    ).distinct()
    return (
        pairs.groupBy("page")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .where(F.col("n_lines") >= 2)
    )


def multi_title_lines(corpus: DataFrame) -> DataFrame:
    """Lines with at least two title matches, with the titles in order."""
    parsed = corpus.select("line_no", markup.titles(F.col("line")).alias("titles"))
    return (
        parsed.where(F.size("titles") >= 2)
        .dropDuplicates(["line_no"])
        .select("line_no", F.size("titles").cast("long").alias("n_titles"), "titles")
    )


def split_page_lines(corpus: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Titled lines without links whose next line has links but no title.

    "Next" is the smallest greater ``line_no``. It is found inside bounded
    blocks of line numbers by a window, and across block edges from a
    per-block summary that holds one row per block.
    """
    facts = (
        line_facts(corpus)
        .select("line_no", "titles", "n_links")
        .dropDuplicates(["line_no"])
        .withColumn("_has_title", F.size("titles") > 0)
        .withColumn("_blk", block_of(F.col("line_no"), block_bits))
    )
    in_block = Window.partitionBy("_blk").orderBy("line_no")
    nxt = F.struct(
        F.col("line_no").alias("line_no"),
        F.col("_has_title").alias("has_title"),
        F.col("n_links").alias("n_links"),
    )
    with_lead = facts.withColumn("_next", F.lead(nxt).over(in_block))
    block_first = facts.groupBy("_blk").agg(F.min_by(nxt, F.col("line_no")).alias("_first"))
    following = block_first.select(
        "_blk", F.lead("_first").over(Window.orderBy("_blk")).alias("_following")
    )
    candidates = with_lead.where(F.col("_has_title") & (F.col("n_links") == 0))
    joined = candidates.join(following, "_blk", "left").withColumn(
        "_n", F.coalesce(F.col("_next"), F.col("_following"))
    )
    return joined.where(
        F.col("_n").isNotNull() & ~F.col("_n.has_title") & (F.col("_n.n_links") > 0)
    ).select(
        "line_no",
        "titles",
        F.col("_n.line_no").alias("next_line_no"),
        F.col("_n.n_links").alias("lost_links"),
    )


def redelivered_lines(corpus: DataFrame) -> DataFrame:
    """Line numbers held by two or more rows, with the number of rows."""
    return (
        corpus.groupBy("line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_lines(corpus: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Lines fetched after some line with a greater ``line_no``.

    ``delay_us`` is the gap to the earliest fetch among all greater line
    numbers. That suffix minimum is taken inside bounded blocks by a window
    and across blocks from a one-row-per-block summary.
    """
    lines = (
        corpus.select("line_no", "fetched_at")
        .dropDuplicates(["line_no"])
        .withColumn("_blk", block_of(F.col("line_no"), block_bits))
    )
    later_in_block = (
        Window.partitionBy("_blk")
        .orderBy(F.desc("line_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_min = lines.withColumn("_in_block", F.min("fetched_at").over(later_in_block))
    later_blocks = Window.orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    block_min = (
        lines.groupBy("_blk")
        .agg(F.min("fetched_at").alias("_bmin"))
        .select("_blk", F.min("_bmin").over(later_blocks).alias("_after"))
    )
    earliest = F.least(F.col("_in_block"), F.col("_after"))
    return (
        with_min.join(block_min, "_blk", "left")
        .withColumn("_earliest", earliest)
        .where(F.col("fetched_at") > F.col("_earliest"))
        .select(
            "line_no",
            "fetched_at",
            F.timestamp_diff("MICROSECOND", F.col("_earliest"), F.col("fetched_at"))
            .cast("long")
            .alias("delay_us"),
        )
    )


def file_profile(corpus: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: lines, non-empty lines, titled lines and links.

    Every row of ``files`` is kept, marker files with zeros.
    """
    line = F.col("line")
    per_line = corpus.select(
        "line_no",
        "file_id",
        (line != "").cast("long").alias("_nonempty"),
        (F.size(markup.titles(line)) > 0).cast("long").alias("_titled"),
        F.size(markup.links(line)).cast("long").alias("_links"),
    ).dropDuplicates(["line_no"])
    stats = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_nonempty").alias("nonempty_lines"),
        F.sum("_titled").alias("titled_lines"),
        F.sum("_links").alias("links"),
    )
    zero = F.lit(0).cast("long")
    return files.select("file_id", "path").join(stats, "file_id", "left").select(
        "file_id",
        "path",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "nonempty_lines", "titled_lines", "links")],
    )
