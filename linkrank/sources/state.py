"""Text formats of the ranking job: saved graph state and published ranking.

Saved state: one line per page, ``page<TAB>l1@@@@@l2...#####rank``, or
``page<TAB>#####rank`` for a page without links. Ranking: ``page<TAB>rank``
lines, no header, no quoting, sorted across part files read in name order.

Reading rules (a line that breaks them is quarantined with a reason):
one trailing CR is removed; the page is the text before the first tab and
must be non-empty; the rest must hold ``#####``; the text after its last
``#####`` is the rank and must, trimmed, be a finite decimal number; the
links are the text in between, split at each ``@@@@@`` from the left, an
empty text meaning no links. Of several readable lines of one page, the
greatest ``line_no`` wins.

Writers refuse an existing output folder and never delete anything. Ranks
are printed with Spark's double-to-string cast, which parses back to the
same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.markup import LINK_SEPARATOR, RANK_SEPARATOR
from linkrank.sources.text import number_lines
from linkrank.storage import require_absent

# A finite decimal, optionally signed, optionally with an exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Parse state lines; adds ``page, links, rank, reason`` (NULL reason = readable).

    ``lines`` holds ``line_no, line`` and any other columns, kept as they are.
    Copies of a ``line_no`` must be removed by the caller when they matter.
    """
    line = F.coalesce(F.col("line"), F.lit(""))
    df = lines.withColumn("line", line).withColumn(
        "_text",
        F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
            F.col("line")
        ),
    )
    df = df.withColumn("_rest", F.expr("substring(_text, instr(_text, '\t') + 1)")).withColumn(
        "_rank_text", F.substring_index("_rest", RANK_SEPARATOR, -1)
    )
    text, rest, rank_text = F.col("_text"), F.col("_rest"), F.col("_rank_text")
    page = F.substring_index(text, "\t", 1)
    links_text = F.expr(f"substring(_rest, 1, length(_rest) - length(_rank_text) - {len(RANK_SEPARATOR)})")
    trimmed = F.regexp_replace(rank_text, F.lit(r"^\s+|\s+$"), F.lit(""))
    value = trimmed.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    good_number = ~rank_text.contains("#") & trimmed.rlike(_NUMBER) & finite
    reason = (
        F.when(text == "", "empty")
        .when(F.instr(text, "\t") == 0, "no_tab")
        .when(page == "", "no_page")
        .when(~rest.contains(RANK_SEPARATOR), "no_rank")
        .when(~good_number, "bad_rank")
    )
    ok = F.col("reason").isNull()
    links = F.when(links_text == "", F.array().cast("array<string>")).otherwise(
        F.split(links_text, LINK_SEPARATOR, -1)
    )
    return df.withColumn("reason", reason).select(
        *[c for c in lines.columns if c != "line"],
        "line",
        F.when(ok, page).alias("page"),
        F.when(ok, links).alias("links"),
        F.when(ok, value).alias("rank"),
        "reason",
    )


def _winners(parsed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    readable = parsed.where(F.col("reason").isNull())
    return readable.groupBy(*by, "page").agg(
        F.max_by(F.struct("links", "rank"), "line_no").alias("_w"),
        F.max("line_no").alias("_last"),
    )


def read_link_graph(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Saved state lines (``line_no, line``) to ``page, links, rank``.

    ``by`` names columns of ``lines`` that tell several states apart (such as
    a round number); pages are then resolved within each state and the
    columns are kept in front.
    """
    w = _winners(parse_state_lines(lines.select("line_no", "line", *by)), by)
    return w.select(*by, "page", F.col("_w.links").alias("links"), F.col("_w.rank").alias("rank"))


def validate_state_lines(lines: DataFrame) -> DataFrame:
    """Every line the reader does not use, with the first reason that applies.

    Returns ``line_no, part_file, line, reason``; reasons are ``empty``,
    ``no_tab``, ``no_page``, ``no_rank``, ``bad_rank`` and ``superseded``
    (readable, but a later readable line has the same page).
    """
    parsed = parse_state_lines(lines)
    cols = ["line_no", "part_file", "line", "reason"]
    bad = parsed.where(F.col("reason").isNotNull()).select(*cols).dropDuplicates(["line_no"])
    # Superseded lines are found from (line_no, page) alone; their text is
    # then fetched by a semi-join, which Spark broadcasts when, as usual,
    # few lines are superseded, so readable lines are not shuffled with
    # their text.
    ids = parsed.where(F.col("reason").isNull()).select("line_no", "page").distinct()
    last = ids.groupBy(F.col("page").alias("_p")).agg(F.max("line_no").alias("_last"))
    old = (
        ids.join(last, F.col("page") == F.col("_p"))
        .where(F.col("line_no") < F.col("_last"))
        .select("line_no")
    )
    superseded = (
        parsed.where(F.col("reason").isNull())
        .join(old, "line_no", "left_semi")
        .dropDuplicates(["line_no"])
        .withColumn("reason", F.lit("superseded"))
    )
    return bad.unionByName(superseded.select(*cols))


def read_state_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """State text files to ``line_no, part_file, line`` in file-name order."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("part_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    return number_lines(raw, "part_file", "_block", "_row", "line_no").select("line_no", "part_file", "line")


def state_line_problem(page: Column, links: Column) -> Column:
    """Why a page cannot be written so that it reads back unchanged, else NULL."""
    bad_link = F.exists(
        links,
        lambda x: (x == "")
        | x.contains(LINK_SEPARATOR)
        | x.contains("\r")
        | x.contains("\n")
        | x.startswith("@")
        | x.endswith("@"),
    )
    return (
        F.when(page.contains("\t"), "page_has_tab")
        .when(page.contains("\r") | page.contains("\n"), "page_has_line_break")
        .when(page == "", "empty_page")
        .when(bad_link, "link_not_writable")
    )


def state_lines(graph: DataFrame) -> Column:
    """The saved-state text line of a ``page, links, rank`` row."""
    return F.concat(
        F.col("page"),
        F.lit("\t"),
        F.array_join("links", LINK_SEPARATOR),
        F.lit(RANK_SEPARATOR),
        F.col("rank").cast("string"),
    )


def write_link_graph(
    graph: DataFrame, path: str, quarantine_path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``page, links, rank`` rows as state lines; returns the set-aside pages.

    Pages that could not be read back unchanged are not written; they are
    returned as ``page, links, rank, reason`` and, when ``quarantine_path``
    is given, also written there as JSON lines. ``compression`` is that of the
    state files, such as ``gzip``; they are read back in the same way.
    """
    spark = graph.sparkSession
    require_absent(spark, path)
    if quarantine_path:
        require_absent(spark, quarantine_path)
    checked = graph.withColumn("reason", state_line_problem(F.col("page"), F.col("links")))
    checked.where(F.col("reason").isNull()).select(state_lines(checked).alias("value")).write.text(path, compression=compression)
    set_aside = checked.where(F.col("reason").isNotNull())
    if quarantine_path:
        set_aside.write.json(quarantine_path)
    return set_aside


def write_ranking(ranking: DataFrame, path: str, single_file: bool = False, in_order: bool = False) -> None:
    """Write ``position, page, rank`` as ``page<TAB>rank`` lines in position order.

    The frame is range partitioned on ``position``, so the part files, read
    in name order, give the ranking in order. ``in_order`` skips that sort
    for a frame whose partitions already hold consecutive positions in
    order, as a published ranking (:func:`linkrank.functions.ordering.number_rows`)
    does. ``single_file`` puts every line in one file, through one task; use
    it only for small rankings.
    """
    require_absent(ranking.sparkSession, path)
    ordered = ranking if in_order and not single_file else ranking.orderBy("position")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select(F.concat(F.col("page"), F.lit("\t"), F.col("rank").cast("string")).alias("value")).write.text(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read ranking files back: position in file-name and line order, page, rank."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    numbered = number_lines(raw, "_file", "_block", "_row", "_index")
    rank_text = F.substring_index("line", "\t", -1)
    return numbered.select(
        (F.col("_index") + 1).alias("position"),
        F.expr("substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)").alias("page"),
        rank_text.cast("double").alias("rank"),
    )
