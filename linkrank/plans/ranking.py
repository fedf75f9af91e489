"""The ranking job and the reports built on its rounds.

``prepare`` reads the corpus once: each line's non-empty flag, titles and
links are extracted in one scan and kept as a Parquet scratch table, from
which both N and the link graph are computed. The graph is then laid out
for iteration (:func:`linkrank.operators.iterate.index_graph`) and every
report below reuses the checkpointed rounds rather than re-reading text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.functions.markup import namespace_of
from linkrank.functions.ordering import RELATIVE_TIE, number_rows, rank_order, with_ties
from linkrank.operators import iterate
from linkrank.operators.graph import graph_from_titled
from linkrank.operators.rank import BASE, DAMPING, ROUNDS
from linkrank.operators.redirects import resolve_redirects
from linkrank.storage import materialize, write_scratch_table


@dataclass(frozen=True)
class Prepared:
    """A corpus ready to rank: its indexed graph and its line count N."""

    graph: iterate.IndexedGraph
    n_pages: Column

    def start(self) -> DataFrame:
        """Round-zero ranks: every page at 1/N."""
        return iterate.start(self.graph, F.try_divide(F.lit(1.0), self.n_pages))


def parse_corpus(corpus: DataFrame, *keep: str) -> DataFrame:
    """One scan of the text: ``line_no, nonempty, titles, links`` and any ``keep`` columns per line row.

    Links are only extracted for lines that carry a title; the rest of the
    line text is dropped here and never shuffled.
    """
    line = F.col("line")
    found = markup.titles(line)
    return corpus.select(
        "line_no",
        (line != "").alias("nonempty"),
        found.alias("titles"),
        F.when(F.size(found) > 0, markup.links(line)).alias("links"),
        *keep,
    )


def graph_of_parsed(parsed: DataFrame) -> DataFrame:
    titled = parsed.where(F.size("titles") > 0).select(
        "line_no", F.posexplode("titles").alias("title_idx", "page"), "links"
    )
    return graph_from_titled(titled)


def count_of_parsed(parsed: DataFrame, unique_lines: bool = False) -> Column:
    nonempty = parsed.where("nonempty")
    counted = F.count(F.lit(1)) if unique_lines else F.count_distinct("line_no")
    return nonempty.agg(counted.cast("long").alias("n")).scalar()


def prepare(corpus: DataFrame, partitions: int | None = None, unique_lines: bool = False) -> Prepared:
    """Parse, count and index a corpus. ``unique_lines`` skips the copy check."""
    return prepare_parsed(write_scratch_table(parse_corpus(corpus), "parsed"), partitions, unique_lines)


def prepare_parsed(parsed: DataFrame, partitions: int | None = None, unique_lines: bool = False) -> Prepared:
    """Count and index lines that :func:`parse_corpus` has read."""
    graph = iterate.index_graph(graph_of_parsed(parsed), partitions)
    return Prepared(graph=graph, n_pages=count_of_parsed(parsed, unique_lines))


def prepare_graph(graph: DataFrame, n_pages: Column, partitions: int | None = None) -> Prepared:
    """Index an existing ``page, links`` graph with a known line count."""
    return Prepared(graph=iterate.index_graph(graph, partitions), n_pages=n_pages)


def resume_from_state(
    state: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    base: float = BASE,
    partitions: int | None = None,
) -> DataFrame:
    """Continue ranking from saved ``page, links, rank`` rows; returns ``page, rank``.

    No line count is needed: the saved ranks are the starting ranks.
    """
    ig = iterate.index_graph(state.withColumnRenamed("rank", "saved_rank"), partitions, keep=("saved_rank",))
    history = iterate.iterate(ig, iterate.start(ig, F.col("saved_rank")), rounds, damping, base)
    return iterate.named(ig, history[-1])


def pagerank_rounds(
    prepared: Prepared, rounds: int = ROUNDS, damping: float = DAMPING, base: float = BASE
) -> DataFrame:
    """``page, rank`` after ``rounds`` rounds (0 gives the starting ranks)."""
    history = iterate.iterate(prepared.graph, prepared.start(), rounds, damping, base)
    return iterate.named(prepared.graph, history[-1])


def rank_corpus(
    corpus: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    base: float = BASE,
    partitions: int | None = None,
    unique_lines: bool = False,
) -> DataFrame:
    """The whole job: ``position, page, rank`` after ten damped rounds."""
    prepared = prepare(corpus, partitions, unique_lines)
    return publish(pagerank_rounds(prepared, rounds, damping, base), prepared.graph.partitions)


def publish(ranks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Positions by rank descending, ties (relative 1e-12) by page ascending.

    The result's partitions hold consecutive positions in order, so it can
    be written without another sort (``write_ranking(..., in_order=True)``).
    ``partitions`` is their number, best that of the ranking state.
    """
    tied = with_ties(ranks.select("page", "rank"), partitions)
    return number_rows(tied, rank_order(), partitions=partitions).select("position", "page", "rank")


def reader_target(link: Column) -> Column:
    """The title a link leads a reader to: without label, section and outer spaces."""
    return F.trim(F.substring_index(F.substring_index(link, "|", 1), "#", 1))


def rank_following_redirects(corpus: DataFrame, redirects: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The whole job, with each link credited to the page that a reader would reach.

    ``redirects`` has ``redirect_id, title, target``. A title that redirects is
    no page, and its links are not followed. Links into a redirect loop or to a
    missing page lose their share of the rank.
    """
    resolved = write_scratch_table(resolve_redirects(redirects), "resolved-redirects")
    parsed = write_scratch_table(parse_corpus(corpus), "parsed")
    graph = graph_of_parsed(parsed).join(resolved.select(F.col("title").alias("page")), "page", "left_anti")
    graph = graph.select("page", F.transform("links", reader_target).alias("links"))
    aliases = resolved.where("final_target is not null").select(F.col("title").alias("alias"), F.col("final_target").alias("page"))
    prepared = Prepared(graph=iterate.index_graph(graph, aliases=aliases), n_pages=count_of_parsed(parsed))
    return publish(pagerank_rounds(prepared, rounds), prepared.graph.partitions)


#: A page revision's time; times in this form sort as text.
_REVISED = "<timestamp>([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)</timestamp>"


def yearly_ranking(corpus: DataFrame, first: int = 2004, last: int = 2025, rounds: int = ROUNDS) -> DataFrame:
    """The ranking as it stood at the end of each year: ``year, position, page, rank``.

    A year's graph has each title's latest revision up to then, and its line count
    only the lines revised by then; lines without a revision time are left out.
    All years are ranked in the same rounds: a page of the graph is a title in a
    year, and its links lead to titles in that year. Each revision is parsed once,
    and repeated only for the years in which it was the latest.
    """
    revised = F.regexp_extract("line", _REVISED, 1)
    lines = parse_corpus(corpus.withColumn("revised", revised).where("revised <> ''"), "revised")
    year = F.greatest(F.substring("revised", 1, 4).cast("int"), F.lit(first))
    lines = write_scratch_table(lines.withColumn("year", year).where(F.col("year") <= last), "revisions")

    years = lines.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    added = years.join(lines.groupBy("year").agg(F.count_distinct("line_no").alias("n")), "year", "left")
    so_far = F.sum("n").over(Window.orderBy("year"))
    starts = added.select("year", F.try_divide(F.lit(1.0), so_far).alias("first_rank"))

    latest = F.max_by("links", F.struct("revised", "line_no")).alias("links")
    versions = lines.select("year", "revised", "line_no", "links", F.explode("titles").alias("title"))
    versions = versions.groupBy("title", "year").agg(latest)
    following = F.lead("year", 1, last + 1).over(Window.partitionBy("title").orderBy("year"))
    valid = versions.withColumn("until", following - 1).withColumn("year", F.explode(F.sequence("year", "until")))

    def in_year(title: Column) -> Column:
        return F.struct(F.col("year").alias("year"), title.alias("title"))

    graph = valid.join(F.broadcast(starts), "year").select(
        in_year(F.col("title")).alias("page"), F.transform("links", in_year).alias("links"), "first_rank"
    )
    ig = iterate.index_graph(graph, keep=("first_rank",))
    ranks = iterate.named(ig, iterate.iterate(ig, iterate.start(ig, F.col("first_rank")), rounds)[-1])
    tied = with_ties(ranks.select("page.year", F.col("page.title").alias("page"), "rank"), ig.partitions, within="year")
    placed = number_rows(tied, [F.asc("year"), *rank_order()], "place", ig.partitions)
    before = placed.groupBy("year").agg((F.min("place") - 1).alias("before"))
    return placed.join(F.broadcast(before), "year").select(
        "year", (F.col("place") - F.col("before")).alias("position"), "page", "rank"
    )


def build_link_graph(prepared: Prepared) -> DataFrame:
    """Round-zero state: ``page, links, rank`` with every rank at 1/N."""
    return prepared.graph.lists.select(
        "page", "links", F.try_divide(F.lit(1.0), prepared.n_pages).alias("rank")
    )


def rank_history(prepared: Prepared, rounds: int = ROUNDS) -> DataFrame:
    """``page, round, rank`` for rounds 0..rounds."""
    history = iterate.iterate(prepared.graph, prepared.start(), rounds)
    frames = [
        iterate.named(prepared.graph, ranks).withColumn("round", F.lit(k))
        for k, ranks in enumerate(history)
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select("page", "round", "rank")


def round_change(prepared: Prepared, rounds: int = ROUNDS) -> DataFrame:
    """Per round: rank sum, largest and total change, rank held by dangling
    pages and rank sent to targets that are not pages."""
    ig = prepared.graph
    history = iterate.iterate(ig, prepared.start(), rounds)
    resolved = ig.edges.groupBy("src").agg(F.count(F.lit(1)).alias("_resolved"))
    loss = materialize(
        ig.pages.join(resolved, F.col("pid") == F.col("src"), "left").select(
            "pid",
            "out_degree",
            (F.col("out_degree") - F.coalesce(F.col("_resolved"), F.lit(0))).alias("_lost"),
        ),
        ig.partitions,
    )
    frames = []
    for k in range(1, rounds + 1):
        new = history[k].select("pid", F.col("rank").alias("_new"))
        old = history[k - 1].select("pid", F.col("rank").alias("_old"))
        change = F.abs(F.col("_new") - F.col("_old"))
        lost = F.when(
            F.col("out_degree") > 0, F.col("_old") * F.col("_lost") / F.col("out_degree")
        ).otherwise(F.lit(0.0))
        frames.append(
            new.join(old, "pid")
            .join(loss, "pid")
            .agg(
                F.count(F.lit(1)).alias("_pages"),
                F.sum("_new").alias("rank_sum"),
                F.max(change).alias("max_abs_change"),
                F.sum(change).alias("l1_change"),
                F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("_old"))), F.lit(0.0)).alias("dangling_rank"),
                F.sum(lost).alias("lost_rank"),
            )
            .where(F.col("_pages") > 0)
            .select(F.lit(k).alias("round"), "rank_sum", "max_abs_change", "l1_change", "dangling_rank", "lost_rank")
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def pagerank_until_stable(prepared: Prepared, eps: float = 1e-10, max_rounds: int = 100) -> DataFrame:
    """``page, rank, rounds``: ranks once no page moves by more than ``eps``."""
    ranks, k = iterate.iterate_until_stable(prepared.graph, prepared.start(), eps, max_rounds)
    return iterate.named(prepared.graph, ranks).withColumn("rounds", F.lit(k))


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` positions of the published order, from a top-k sort."""
    order = rank_order()
    top = with_ties(ranks.select("page", "rank")).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "page", "rank"
    )


def rank_by_namespace(ranks: DataFrame) -> DataFrame:
    """Pages, rank sum, largest rank and top page per title namespace."""
    best = F.min(F.struct((-F.col("tie")).alias("k"), F.col("page").alias("p")))
    return with_ties(ranks).groupBy(namespace_of(F.col("page")).alias("namespace")).agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.sum("rank").alias("rank_sum"),
        F.max("rank").alias("rank_max"),
        best.getField("p").alias("top_page"),
    )


def rank_mass_summary(ranks: DataFrame, base: float = BASE) -> DataFrame:
    """One row: pages, rank sum, min, max and pages at the base rank."""
    at_base = F.abs(F.col("rank") - F.lit(base)) <= F.lit(RELATIVE_TIE * base)
    return ranks.agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.sum("rank").alias("rank_sum"),
        F.min("rank").alias("rank_min"),
        F.max("rank").alias("rank_max"),
        F.count(F.when(at_base, 1)).cast("long").alias("pages_at_base"),
    )


def in_degrees_by_pid(ig: iterate.IndexedGraph) -> DataFrame:
    """``pid, in_links, in_sources`` over resolved edges, zeros included.

    Edges are partitioned by source, so the per-pair count needs no shuffle;
    the per-target total is partially aggregated before its one shuffle.
    """
    per_pair = ig.edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    per_page = per_pair.groupBy("dst").agg(
        F.sum("_n").cast("long").alias("in_links"), F.count(F.lit(1)).cast("long").alias("in_sources")
    )
    zero = F.lit(0).cast("long")
    return ig.pages.select("pid").join(per_page, F.col("pid") == F.col("dst"), "left").select(
        "pid",
        F.coalesce("in_links", zero).alias("in_links"),
        F.coalesce("in_sources", zero).alias("in_sources"),
    )


def rank_report(prepared: Prepared) -> DataFrame:
    """Published ranking with out-degree, inbound counts and the dangling flag."""
    ig = prepared.graph
    final = iterate.iterate(ig, prepared.start(), ROUNDS)[-1]
    rows = (
        final.select("pid", "rank")
        .join(ig.pages.select("pid", "page", "out_degree"), "pid")
        .join(in_degrees_by_pid(ig), "pid")
        .withColumn("dangling", F.col("out_degree") == 0)
        .drop("pid")
    )
    n = ig.partitions
    return number_rows(with_ties(rows, n), rank_order(), partitions=n).select(
        "position", "page", "rank", "out_degree", "in_links", "in_sources", "dangling"
    )


def strongest_inbound_source(prepared: Prepared, rounds: int = ROUNDS - 1) -> DataFrame:
    """For each linked page, the source that sent it the most rank in round ``rounds + 1``.

    ``share(q, p) = r(q) * c / out_degree(q)`` with ``c`` the edges from q to
    p and ``r`` the ranks after ``rounds`` rounds. The largest share wins,
    ties (relative 1e-12) by source title ascending.
    """
    ig = prepared.graph
    ranks = iterate.iterate(ig, prepared.start(), rounds)[-1]
    pairs = ig.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_c"))
    senders = ranks.select("pid", "rank").join(ig.pages.select("pid", "out_degree"), "pid")
    shares = pairs.join(senders, F.col("src") == F.col("pid")).select(
        "dst", "src", (F.col("rank") * F.col("_c") / F.col("out_degree")).alias("share")
    )
    # Written, so that the join can split the links to a hub over several tasks.
    most = write_scratch_table(shares.groupBy("dst").agg(F.max("share").alias("most")), "largest-shares")
    leaders = shares.join(most, "dst").where(F.col("share") >= F.col("most") * (1 - RELATIVE_TIE))
    best = (
        leaders.join(ig.pages.select(F.col("pid").alias("src"), F.col("page").alias("source")), "src")
        .groupBy("dst")
        .agg(F.min(F.struct("source", "share")).alias("_b"))
    )
    return best.join(ig.pages.select("pid", "page"), F.col("dst") == F.col("pid")).select("page", "_b.source", "_b.share")


def rank_movers(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each page's published place changed between two rankings.

    ``before`` and ``after`` are published rankings (``position, page,
    rank``). Every page of either side is kept: ``moved`` is the positions
    gained (before minus after), NULL for a page on one side only.
    """
    old = before.select("page", F.col("position").alias("position_before"), F.col("rank").alias("rank_before"))
    new = after.select("page", F.col("position").alias("position_after"), F.col("rank").alias("rank_after"))
    return old.join(new, "page", "full_outer").select(
        "page",
        "position_before",
        "position_after",
        "rank_before",
        "rank_after",
        (F.col("position_before") - F.col("position_after")).alias("moved"),
    )


def approx_rank_quantiles(ranks: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Greenwald-Khanna quantiles 0.5, 0.9, 0.99 and 0.999 of the ranks."""
    qs = [0.5, 0.9, 0.99, 0.999]
    approx = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("_v"))
    return approx.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("rank")))
    ).select(F.col("col.quantile").alias("quantile"), F.col("col.rank").alias("rank")).where(
        F.col("rank").isNotNull()
    )
