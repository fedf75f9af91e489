"""Properties on random small graphs, plan shape, and empty input."""

from __future__ import annotations

import math
import re

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators import iterate
from linkrank.operators import lines as L
from linkrank.plans import ranking as P
from linkrank.storage import static_plan

NAMES = ["A", "B", "C", "D", "E", "Ghost"]

# A random corpus: each line is empty, untitled, or titled with 0-5 links
# drawn from a few names, one of which never gets a page.
line_strategy = st.one_of(
    st.just(""),
    st.lists(st.sampled_from(NAMES), max_size=4).map(lambda ls: "text " + " ".join(f"[[{t}]]" for t in ls)),
    st.tuples(st.sampled_from(NAMES[:-1]), st.lists(st.sampled_from(NAMES), max_size=5)).map(
        lambda tl: f"<title>{tl[0]}</title>" + " ".join(f"[[{t}]]" for t in tl[1])
    ),
)


def _corpus(spark, lines):
    return L.as_corpus(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(line_strategy, min_size=1, max_size=12), partitions=st.sampled_from([1, 3, 8]))
def test_random_graphs(spark, lines, partitions):
    rows = list(enumerate(lines))
    g, n = brute.graph(rows), brute.line_count(rows)
    prepared = P.prepare(_corpus(spark, lines), partitions=partitions)
    got = {r["page"]: r["rank"] for r in P.pagerank_rounds(prepared).collect()}
    # The page set is the set of titles; every rank after a round is at least the base.
    assert set(got) == set(g)
    assert all(v >= 0.15 for v in got.values())
    want = brute.rank(g, n) if g else {}
    assert all(math.isclose(got[p], v, rel_tol=1e-12) for p, v in want.items())
    # Four rounds, then six more from the saved ranks, equal ten.
    if g:
        four = P.pagerank_rounds(prepared, rounds=4).join(
            prepared.graph.lists.select("page", "links"), "page"
        )
        resumed = {r["page"]: r["rank"] for r in P.resume_from_state(four, rounds=6).collect()}
        assert all(math.isclose(resumed[p], v, rel_tol=1e-12) for p, v in want.items())


def test_empty_corpus_gives_empty_ranking(spark):
    corpus = _corpus(spark, [])
    assert L.count_pages(corpus).first()["n_pages"] == 0
    assert P.rank_corpus(corpus).count() == 0
    only_blank = _corpus(spark, ["", "untitled [[A]]"])
    assert P.rank_corpus(only_blank).count() == 0


def test_round_plan_has_one_exchange_and_no_python(spark):
    lines = [f"<title>P{i}</title> [[P{(i * 3) % 50}]] [[P{(i + 1) % 50}]] [[Hub]]" for i in range(50)]
    prepared = P.prepare(_corpus(spark, lines + ["<title>Hub</title> [[P0]]"]), partitions=4)
    plan = iterate.next_ranks(prepared.graph, prepared.start())
    # Planned as the checkpoint of a round plans it: statically, with the
    # state's partition count (4, while the session default is 8).
    with static_plan(spark, prepared.graph.partitions):
        text = plan._sc._jvm.PythonSQLUtils.explainString(plan._jdf.queryExecution(), "formatted")
    # Edges, ranks and pages share one hash partitioning by page id: the
    # per-target sum is the round's only shuffle.
    assert len(re.findall(r"Exchange \(\d+\)", text)) == 1, text
    assert "BroadcastExchange" not in text
    assert "Python" not in text


# Random lines built from the pieces that make extraction hard: brackets,
# title tags in both cases, separators and every character Java's "." skips.
piece = st.sampled_from([
    "[[", "]]", "[", "]", "<title>", "</title>", "<TITLE>", "a", "B", " ", "|", "#",
    "\t", "\n", "\r", "\u0085", "\u2028", "\u2029", "\u00e9", "@@@@@", "#####",
])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(st.lists(piece, max_size=25).map("".join), min_size=200, max_size=200))
def test_markup_on_random_lines(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string").select(
        "i", markup.titles(F.col("line")).alias("t"), markup.links(F.col("line")).alias("l")
    )
    for row in df.collect():
        line = lines[row["i"]]
        assert row["t"] == brute.titles(line), line
        assert row["l"] == brute.links(line), line


def _plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_the_columns_they_use(spark, data_dir):
    from linkrank.plans import queries as Q

    folder = f"{data_dir}/sf0.001"
    expected = {
        "count_pages": {"struct<line_no:bigint,line:string>"},
        "link_graph": {"struct<line_no:bigint,line:string>"},
        "late_lines": {"struct<line_no:bigint,fetched_at:timestamp_ntz>"},
        "redelivered_lines": {"struct<line_no:bigint>"},
        "duplicate_titles": {"struct<line_no:bigint,line:string>"},
    }
    for name, schemas in expected.items():
        text = _plan_text(getattr(Q, name)(spark, folder))
        assert set(re.findall(r"ReadSchema: (struct<[^\n]*>)", text)) == schemas, name
        assert "Python" not in text, name


def test_state_partitions_follow_edge_bytes(spark, monkeypatch):
    lines = [f"<title>P{i}</title> " + " ".join(f"[[P{(i * k) % 400}]]" for k in range(1, 30)) for i in range(400)]
    corpus = _corpus(spark, lines)
    assert P.prepare(corpus).graph.partitions == 8
    # With a tiny per-partition budget the state spreads over more partitions,
    # and the ranking is unchanged.
    monkeypatch.setattr(iterate, "EDGE_BYTES_PER_PARTITION", 1024)
    spread = P.prepare(corpus)
    assert spread.graph.partitions > 8
    g, n = brute.graph(list(enumerate(lines))), brute.line_count(list(enumerate(lines)))
    want = brute.rank(g, n)
    got = {r["page"]: r["rank"] for r in P.pagerank_rounds(spread).collect()}
    assert all(math.isclose(got[p], v, rel_tol=1e-12) for p, v in want.items())
