"""Named queries over a folder of line tables.

Each function takes a session and the folder holding ``wiki_lines``,
``rank_state_lines`` and ``corpus_files`` (as ``<name>.parquet``) and returns
a DataFrame. They are the library's catalogue of ready-made jobs: the
ranking itself, its steps one by one, and the quality and monitoring
reports that explain a ranking. Jobs that write files write them under a
fresh folder in the session's checkpoint location and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ordering import number_rows
from linkrank.operators import graph as G
from linkrank.operators import iterate, redirects
from linkrank.operators import lines as L
from linkrank.operators import network as N
from linkrank.operators import rank as R
from linkrank.operators import words as W
from linkrank.plans import jobs as J
from linkrank.plans import ranking as P
from linkrank.sources import state as S
from linkrank.sources.tables import read_table, wiki_corpus
from linkrank.storage import scratch_path, write_scratch_table
from linkrank.streaming import feeds as SF


def _graph(spark: SparkSession, folder: str) -> DataFrame:
    return G.link_graph(wiki_corpus(spark, folder))


def _edges(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The graph, written once as a scratch table, and its edges.

    For jobs that read the graph more than once (edges and the page set):
    the text is parsed once instead of once per use.
    """
    graph = write_scratch_table(_graph(spark, folder), "graph")
    return graph, G.link_edges(graph)


def _prepared(spark: SparkSession, folder: str) -> P.Prepared:
    return P.prepare(wiki_corpus(spark, folder))


def _final_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return P.pagerank_rounds(_prepared(spark, folder))


def _published(ranking: DataFrame, name: str) -> DataFrame:
    """Write a published ranking as ``page<TAB>rank`` text under a fresh folder; return it."""
    S.write_ranking(ranking, scratch_path(ranking.sparkSession, name), in_order=True)
    return ranking


# Lines


def nonempty_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.nonempty_lines(wiki_corpus(spark, folder))


def count_pages(spark: SparkSession, folder: str) -> DataFrame:
    return L.count_pages(wiki_corpus(spark, folder))


def extract_titles(spark: SparkSession, folder: str) -> DataFrame:
    return L.extract_titles(wiki_corpus(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.extract_links(wiki_corpus(spark, folder))


def clean_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.clean_links(wiki_corpus(spark, folder))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.page_links(wiki_corpus(spark, folder))


def untitled_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.untitled_link_lines(wiki_corpus(spark, folder))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_titles(wiki_corpus(spark, folder))


def multi_title_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.multi_title_lines(wiki_corpus(spark, folder))


def split_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.split_page_lines(wiki_corpus(spark, folder))


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.redelivered_lines(read_table(spark, folder, "wiki_lines"))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_lines(read_table(spark, folder, "wiki_lines"))


def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.file_profile(wiki_corpus(spark, folder), read_table(spark, folder, "corpus_files"))


# Graph


def link_graph(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degree(_graph(spark, folder))


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.link_edges(_graph(spark, folder))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.dangling_pages(_graph(spark, folder))


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    graph, edges = _edges(spark, folder)
    return G.resolve_links(edges, graph)


def missing_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    graph, edges = _edges(spark, folder)
    return G.missing_link_targets(edges, graph)


def near_miss_links(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted targets that would reach a page if labels, sections, spacing and case were ignored."""
    graph, edges = _edges(spark, folder)
    return G.near_miss_links(edges, graph)


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    graph, edges = _edges(spark, folder)
    return G.in_degree(graph, edges)


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    graph, edges = _edges(spark, folder)
    return G.orphan_pages(graph, edges)


def self_linking_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.self_linking_pages(_graph(spark, folder))


def reciprocal_link_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return G.reciprocal_link_pairs(_graph(spark, folder))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    corpus = wiki_corpus(spark, folder)
    return G.graph_profile(corpus, write_scratch_table(G.link_graph(corpus), "graph"))


def namespace_link_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Links between title namespaces, and how many of them reach a page."""
    graph, edges = _edges(spark, folder)
    return G.namespace_link_matrix(edges, graph)


def out_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degree_histogram(_graph(spark, folder))


def most_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    graph, edges = _edges(spark, folder)
    return G.most_linked_pages(G.in_degree(graph, edges))


def approx_distinct_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.approx_distinct_link_targets(G.link_edges(_graph(spark, folder)))


def approx_top_linked_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.approx_top_linked_targets(G.link_edges(_graph(spark, folder)))


# One round, step by step


def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    corpus = wiki_corpus(spark, folder)
    return R.initial_ranks(G.link_graph(corpus), L.count_pages(corpus))


def _first_shares(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The graph and the shares its pages send in round one; the text is parsed once."""
    parsed = write_scratch_table(P.parse_corpus(wiki_corpus(spark, folder)), "parsed")
    graph = write_scratch_table(P.graph_of_parsed(parsed), "graph")
    counts = parsed.where("nonempty").agg(F.count_distinct("line_no").alias("n_pages"))
    return graph, R.rank_contributions(G.link_edges(graph), R.initial_ranks(graph, counts))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return _first_shares(spark, folder)[1]


def inbound_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.inbound_rank(rank_contributions(spark, folder))


def rank_step(spark: SparkSession, folder: str) -> DataFrame:
    graph, shares = _first_shares(spark, folder)
    return R.rank_step(graph, R.inbound_rank(shares))


def sort_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return R.sort_ranking(rank_step(spark, folder))


# The ranking and its reports


def rank_wiki_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: rank every page and publish the sorted ranking as text."""
    return _published(P.rank_corpus(wiki_corpus(spark, folder)), "ranking")


def pagerank_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return P.pagerank_rounds(_prepared(spark, folder))


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    return P.rank_history(_prepared(spark, folder))


def round_change(spark: SparkSession, folder: str) -> DataFrame:
    return P.round_change(_prepared(spark, folder))


def pagerank_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    return P.pagerank_until_stable(_prepared(spark, folder))


def top_ranked_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_ranked(_final_ranks(spark, folder))


def rank_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    return P.rank_by_namespace(_final_ranks(spark, folder))


def rank_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.rank_report(_prepared(spark, folder))


def rank_mass_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.rank_mass_summary(_final_ranks(spark, folder))


def strongest_inbound_source(spark: SparkSession, folder: str) -> DataFrame:
    return P.strongest_inbound_source(_prepared(spark, folder))


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_rank_quantiles(_final_ranks(spark, folder))


def build_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Round-zero state, also written as state text with unwritable pages set aside."""
    state = P.build_link_graph(_prepared(spark, folder))
    S.write_link_graph(state, scratch_path(spark, "state"), scratch_path(spark, "state-set-aside"))
    return state


# The link network


def _network(spark: SparkSession, folder: str) -> iterate.IndexedGraph:
    return iterate.index_graph(_graph(spark, folder))


def clicks_from_main_page(spark: SparkSession, folder: str, start: str = "Main Index") -> DataFrame:
    """How many clicks each page lies from the main page; NULL if no reader gets there."""
    return N.clicks_from(_network(spark, folder), start)


def strongly_connected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages among which readers can click back and forth; the largest is the wiki's core."""
    return N.strongly_connected(_network(spark, folder))


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """A map of topics: groups of pages that link mostly among themselves."""
    return N.link_communities(_network(spark, folder))


def page_core_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each page lies in the densely linked core of the wiki."""
    return N.page_core_depth(_network(spark, folder))


def page_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the pages around each page are linked, to tell topics from hubs."""
    return N.page_triangles(_network(spark, folder))


# Redirects and search


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Where every redirect finally leads, and which ones run in a loop."""
    return redirects.resolve_redirects(read_table(spark, folder, "wiki_redirects"))


def rank_following_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job, past labels, sections and redirects; published as text."""
    ranking = P.rank_following_redirects(wiki_corpus(spark, folder), read_table(spark, folder, "wiki_redirects"))
    return _published(ranking, "ranking")


def yearly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking at the end of each year, to show how pages gained or lost importance."""
    return P.yearly_ranking(wiki_corpus(spark, folder))


def _index(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The search index, written and read back, and the ranking that it follows."""
    corpus = wiki_corpus(spark, folder)
    ranking = write_scratch_table(P.rank_corpus(corpus), "ranking")
    out = scratch_path(spark, "word-index")
    W.write_word_index(W.word_index(corpus, ranking), out)
    return W.read_word_index(spark, out).drop("bucket"), ranking


def ranked_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with the pages that hold it, most important page first."""
    return _index(spark, folder)[0].drop("place")


def search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each search query, the ten most important pages that hold all its words."""
    index, ranking = _index(spark, folder)
    return W.search_pages(index, read_table(spark, folder, "search_queries"), ranking=ranking)


# Saved state and published files


def read_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_link_graph(read_table(spark, folder, "rank_state_lines"))


def validate_state_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unused state lines with their reason; the lines are also written unchanged as JSON."""
    out = scratch_path(spark, "state-quarantine")
    S.validate_state_lines(read_table(spark, folder, "rank_state_lines")).write.json(out)
    return spark.read.schema("line_no long, part_file string, line string, reason string").json(out).select(
        "line_no", "part_file", "reason"
    )


def sort_state_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """A saved state's ranks, sorted and published as text without further rounds."""
    ranks = S.read_link_graph(read_table(spark, folder, "rank_state_lines")).select("page", "rank")
    ranking = number_rows(ranks, [F.desc("rank"), F.asc("page")]).select("position", "page", "rank")
    return _published(ranking, "ranking")


def resume_ranking_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds five to ten from a state saved after round four, published as text."""
    return J.resume_ranking(
        read_table(spark, folder, "rank_state_lines"),
        scratch_path(spark, "ranking"),
        scratch_path(spark, "state-quarantine"),
        rounds=6,
    )


def write_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The round-zero state written as text, set-aside pages quarantined, and read back."""
    out = scratch_path(spark, "state")
    S.write_link_graph(P.build_link_graph(_prepared(spark, folder)), out, scratch_path(spark, "state-set-aside"))
    return S.read_link_graph(S.read_state_files(spark, [out]))


def write_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking written as text and read back in file-name and line order."""
    out = scratch_path(spark, "ranking")
    S.write_ranking(P.rank_corpus(wiki_corpus(spark, folder)), out, in_order=True)
    return S.read_ranking(spark, out)


def rank_state_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state after each of rounds 0..10, written as text and read back."""
    out = scratch_path(spark, "round-states")
    paths = J.write_round_states(_prepared(spark, folder), out)
    lines = S.read_state_files(spark, paths).withColumn(
        "round", F.regexp_extract("part_file", r"/round-(\d+)/", 1).cast("int")
    )
    return S.read_link_graph(lines, by=("round",)).select("page", "round", "links", "rank")


# Operational variants


def rank_selected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the lines of every file the manifest lists, given as a path list."""
    files = read_table(spark, folder, "corpus_files")
    return J.rank_selected_files(wiki_corpus(spark, folder), files, files.select("path"))


def rank_runs_sharing_state(spark: SparkSession, folder: str) -> DataFrame:
    """Seven ranking runs on one state folder: which may continue from it, and from which round.

    Runs with other input, damping or base than the saved state, or with an
    output folder that exists, are refused before any ranking work.
    """
    corpus = wiki_corpus(spark, folder)
    shorter = corpus.where(F.col("line_no") < corpus.agg(F.max("line_no")).scalar())
    state, root = scratch_path(spark, "shared-state"), scratch_path(spark, "runs")
    runs = {
        "first": {"rounds": 6},
        "longer": {},
        "shorter": {"rounds": 3},
        "damping": {"damping": 0.5},
        "base": {"base": 0.2},
        "input": {},
        "occupied": {},
    }
    report = []
    for name, options in runs.items():
        out = f"{root}/{'longer' if name == 'occupied' else name}"
        lines = shorter if name == "input" else corpus
        try:
            start = J.rank_into(lines, state, out, keep_rounds=True, **options)
        except (J.StateMismatchError, FileExistsError):
            report.append((name, False, None, None, None))
            continue
        total = spark.read.parquet(out).agg(F.count(F.lit(1)), F.coalesce(F.sum("rank"), F.lit(0.0))).first()
        report.append((name, True, start, *total))
    return spark.createDataFrame(
        report, "run string, accepted boolean, start_round int, pages long, rank_sum double"
    )


def resume_interrupted_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the ranking after round four, then start it again to the end."""
    corpus = wiki_corpus(spark, folder)
    state_dir = scratch_path(spark, "ranking-state")
    J.rank_resumable(corpus, state_dir, stop_after=4)
    return J.rank_resumable(corpus, state_dir)


def incremental_rank_refresh(
    spark: SparkSession, folder: str, cutoff: str = "2026-11-15 00:00:00"
) -> DataFrame:
    """Rank the lines fetched before ``cutoff``, then merge in the rest and re-rank."""
    corpus = wiki_corpus(spark, folder)
    before = F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz")
    first = scratch_path(spark, "graph-state")
    J.save_state(J.graph_state(corpus.where(before)), J.line_count(corpus.where(before)), first)
    refreshed = scratch_path(spark, "graph-state")
    J.refresh_state(spark, first, corpus.where(~before), refreshed)
    return _published(J.rank_state(spark, refreshed), "ranking")


def rank_movers(spark: SparkSession, folder: str, cutoff: str = "2026-11-15 00:00:00") -> DataFrame:
    """Places gained or lost by every page once the lines fetched from ``cutoff`` on are ranked in."""
    corpus = wiki_corpus(spark, folder)
    before = P.rank_corpus(corpus.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz")))
    return P.rank_movers(before, P.rank_corpus(corpus))


# Streams, run to the end of the available input


def _drain(query) -> None:
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")


#: A batch of the feed takes files of about this many bytes, so small files share one.
FEED_BATCH_BYTES = 256 << 20


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the line table's files, whether it is one file or a folder of part files."""
    return SF.line_stream(spark, f"{folder}/wiki_lines.parquet*", bytes_per_batch=FEED_BATCH_BYTES)


def stream_count_pages(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-count")
    _drain(SF.count_pages_stream(_feed(spark, folder), f"{root}/sink", f"{root}/checkpoint", True))
    return SF.count_pages_view(spark, f"{root}/sink")


def stream_link_graph_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-graph")
    _drain(SF.link_graph_upsert_stream(_feed(spark, folder), f"{root}/table", f"{root}/checkpoint", True))
    return SF.link_graph_view(spark, f"{root}/table")


def stream_missing_targets(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-graph")
    _drain(SF.link_graph_upsert_stream(_feed(spark, folder), f"{root}/table", f"{root}/checkpoint", True))
    return SF.missing_targets_view(spark, f"{root}/table")


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-arrivals")
    _drain(SF.arrivals_stream(_feed(spark, folder), f"{root}/log", f"{root}/checkpoint", True))
    return SF.daily_arrivals_view(spark, f"{root}/log")
