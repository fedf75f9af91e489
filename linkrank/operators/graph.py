"""Link-graph operators.

A graph is ``page STRING, links ARRAY<STRING>``: one row per distinct title,
holding the link list of the last line (greatest ``line_no``) that carries
the title. Lists are never merged, keep order and repeats, and are empty,
never NULL, when a page has no links.

Edges are ``src, idx, dst, out_degree``: one row per list entry. The
out-degree counts every entry, including repeats, self-links and targets
that are not pages, and it is taken before unknown targets are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators.lines import titled_lines


def graph_from_titled(titled: DataFrame) -> DataFrame:
    """Keep, for each title, the link list of its greatest ``line_no``.

    ``max_by`` is a partial aggregate, so a title that sits on a large share
    of all lines is reduced to one row per map partition before the shuffle.
    Copies of a line are identical, so they need no de-duplication here.
    """
    return titled.groupBy("page").agg(F.max_by("links", "line_no").alias("links"))


def link_graph(corpus: DataFrame) -> DataFrame:
    """One adjacency list per distinct title: ``page, links``."""
    return graph_from_titled(titled_lines(corpus))


def out_degree(graph: DataFrame) -> DataFrame:
    """Length of every page's list: ``page, out_degree``."""
    return graph.select("page", F.size("links").cast("long").alias("out_degree"))


def link_edges(graph: DataFrame) -> DataFrame:
    """One edge per link occurrence: ``src, idx, dst, out_degree``."""
    return graph.select(
        F.col("page").alias("src"),
        F.size("links").cast("long").alias("out_degree"),
        F.posexplode("links").alias("idx", "dst"),
    ).select("src", "idx", "dst", "out_degree")


def dangling_pages(graph: DataFrame) -> DataFrame:
    """Pages whose winning list is empty."""
    return graph.where(F.size("links") == 0).select("page")


def pages_of(graph: DataFrame) -> DataFrame:
    return graph.select(F.col("page").alias("_page"))


def resolve_links(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """Edges whose target is a page, exactly; the out-degree is left as it was."""
    return edges.join(pages_of(graph), F.col("dst") == F.col("_page"), "left_semi")


def target_counts(edges: DataFrame) -> DataFrame:
    """Edges and distinct linking pages of every target, page or not.

    Counted per (target, source) first, which spreads a hub over all tasks.
    """
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy(F.col("dst").alias("target")).agg(
        F.sum("_n").cast("long").alias("n_links"),
        F.count(F.lit(1)).cast("long").alias("n_sources"),
    )


def missing_link_targets(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """Targets that match no page, with edge count and distinct linking pages.

    Links are counted per target before they meet the pages, so a very
    popular target is one row in that join.
    """
    counts = target_counts(edges).join(pages_of(graph), F.col("target") == F.col("_page"), "left_anti")
    return counts.select("target", "n_links", "n_sources")


def title_key(title: Column) -> Column:
    """Loose form of a title: spaces and underscores collapsed, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(title, F.lit("[ _\t]+"), F.lit(" "))))


def target_key(target: Column) -> Column:
    """Loose form of a link target: what stands before any ``|`` label and ``#`` section."""
    return title_key(F.substring_index(F.substring_index(target, "|", 1), "#", 1))


def near_miss_links(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """Missing targets that name an existing page but for label, section, spacing or case.

    One row per (target, page) whose loose forms agree, with the target's
    edge count and distinct linking pages: rank the exact matching rule
    loses, and the page it was meant for. Targets are counted first (per
    pair, then per target), so only distinct targets meet the pages.
    """
    keyed_pages = graph.select("page", title_key(F.col("page")).alias("_key"))
    missing = missing_link_targets(edges, graph).withColumn("_key", target_key(F.col("target")))
    return (
        missing.where(F.col("_key") != "")
        .join(keyed_pages, "_key")
        .select("target", "page", "n_links", "n_sources")
    )


def in_degree(graph: DataFrame, edges: DataFrame) -> DataFrame:
    """Inbound edges and distinct linking pages of every page, zeros included.

    ``edges`` may hold links to missing pages; they match no page here.
    """
    per_page = target_counts(edges)
    zero = F.lit(0).cast("long")
    return (
        graph.select("page")
        .join(per_page, F.col("page") == F.col("target"), "left")
        .select(
            "page",
            F.coalesce("n_links", zero).alias("in_links"),
            F.coalesce("n_sources", zero).alias("in_sources"),
        )
    )


def orphan_pages(graph: DataFrame, edges: DataFrame) -> DataFrame:
    """Pages no edge reaches, with their out-degree; self-links count as inbound."""
    return (
        out_degree(graph)
        .join(edges.select(F.col("dst").alias("page")).distinct(), "page", "left_anti")
        .select("page", "out_degree")
    )


def self_linking_pages(graph: DataFrame) -> DataFrame:
    """Pages whose list names themselves, with how many times."""
    selfs = F.size(F.filter("links", lambda x: x == F.col("page"))).cast("long")
    return graph.select(
        "page",
        selfs.alias("self_links"),
        F.size("links").cast("long").alias("out_degree"),
    ).where(F.col("self_links") > 0)


def reciprocal_link_pairs(graph: DataFrame) -> DataFrame:
    """Unordered pairs of different pages that link to each other.

    Edges are first counted per (source, target) pair, so the self-join
    matches unique pairs and cannot multiply rows within a page.
    """
    counted = (
        link_edges(graph)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    forward = counted.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("n").alias("links_a_to_b")
    )
    backward = counted.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("n").alias("links_b_to_a")
    )
    return forward.join(backward, ["page_a", "page_b"])


def namespace_link_matrix(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """Link occurrences from each title namespace to each, and how many reach a page.

    Edges are flagged as resolved by a left join to the pages, then counted
    per namespace pair: a handful of groups, aggregated partially before the
    shuffle however many edges there are.
    """
    flagged = edges.join(
        graph.select(F.col("page").alias("_page"), F.lit(True).alias("_is_page")),
        F.col("dst") == F.col("_page"),
        "left",
    )
    return flagged.groupBy(
        markup.namespace_of(F.col("src")).alias("source_namespace"),
        markup.namespace_of(F.col("dst")).alias("target_namespace"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("links"),
        F.count("_is_page").cast("long").alias("resolved_links"),
    )


def out_degree_histogram(graph: DataFrame) -> DataFrame:
    """Number of pages per out-degree value."""
    return out_degree(graph).groupBy("out_degree").agg(F.count(F.lit(1)).cast("long").alias("pages"))


def graph_profile(corpus: DataFrame, graph: DataFrame) -> DataFrame:
    """One row of sizes: lines, N, pages, edges, resolved edges, self-links,
    dangling pages and pages without inbound links."""
    spark = corpus.sparkSession
    line_stats = corpus.agg(
        F.count_distinct("line_no").cast("long").alias("lines"),
        F.count_distinct(F.when(F.col("line") != "", F.col("line_no"))).cast("long").alias("n_pages"),
    )
    graph_stats = graph.agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.coalesce(F.sum(F.size("links")), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(
            F.sum(F.size(F.filter("links", lambda x: x == F.col("page")))), F.lit(0)
        ).cast("long").alias("self_links"),
        F.count(F.when(F.size("links") == 0, 1)).cast("long").alias("dangling_pages"),
    )
    resolved = resolve_links(link_edges(graph), graph)
    resolved_stats = resolved.agg(F.count(F.lit(1)).cast("long").alias("resolved_edges"))
    orphans = orphan_pages(graph, resolved).agg(F.count(F.lit(1)).cast("long").alias("no_inbound_pages"))

    def scalar(df: DataFrame, col: str):
        return df.select(col).scalar().alias(col)

    return spark.range(1).select(
        scalar(line_stats, "lines"),
        scalar(line_stats, "n_pages"),
        scalar(graph_stats, "pages"),
        scalar(graph_stats, "edges"),
        scalar(resolved_stats, "resolved_edges"),
        scalar(graph_stats, "self_links"),
        scalar(graph_stats, "dangling_pages"),
        scalar(orphans, "no_inbound_pages"),
    )


def approx_distinct_link_targets(edges: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct targets."""
    return edges.agg(F.approx_count_distinct("dst", relative_sd).cast("long").alias("distinct_targets"))


def approx_top_linked_targets(edges: DataFrame, share: float = 0.0045) -> DataFrame:
    """Targets holding at least ``share`` of all edges, with their edge counts.

    Per-target counts are exact and partially aggregated on the map side, so
    memory per task stays bounded however popular a target is. At most
    ``1 / share`` rows come out. The threshold sits between the must-report
    (0.5%) and must-not-report (0.4%) shares.
    """
    counts = edges.groupBy(F.col("dst").alias("target")).agg(F.count(F.lit(1)).alias("links_est"))
    total = counts.agg(F.sum("links_est")).scalar()
    return counts.where(F.col("links_est") >= F.lit(share) * total).select(
        "target", F.col("links_est").cast("long")
    )


def most_linked_pages(in_degrees: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pages with most inbound links, ties by page, with positions.

    A top-k sort keeps only ``k`` rows per partition; positions are then
    numbered over those ``k`` rows.
    """
    order = [F.desc("in_links"), F.asc("page")]
    top = in_degrees.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "page",
        "in_links",
        "in_sources",
    )
