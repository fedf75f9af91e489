"""The ranking job, its steps and its resumable forms, against the model."""

from __future__ import annotations

import math
import os

import brute
import pytest
from corpora import corpus_of

from linkrank.operators import graph as G
from linkrank.operators import lines as L
from linkrank.operators import rank as R
from linkrank.plans import jobs as J
from linkrank.plans import ranking as P
from linkrank.sources import state as S
from linkrank.storage import scratch_path

# A small wiki with a hub, a dangling page, a missing target, a self-link,
# repeated links, a revised title, a two-title line, copies of a line and
# lines that count toward N but hold no page.
LINES = [
    (0, "<title>Main Index</title> [[Alpha]] [[Beta]] [[Gamma]] [[Nowhere]]"),
    (1, "<title>Alpha</title> [[Main Index]] [[Beta]] [[Beta]]"),
    (2, "<title>Beta</title> [[Main Index]] [[Beta]]"),
    (3, "<title>Gamma</title> no links"),
    (4, "<title>Delta</title><title>Epsilon</title> [[Main Index]] [[Alpha]]"),
    (5, "   "),
    (6, ""),
    (7, None),
    (8, "untitled [[Alpha]]"),
    (9, "<title>Alpha</title> revised [[Main Index]] [[Gamma]]"),
    (9, "<title>Alpha</title> revised [[Main Index]] [[Gamma]]"),
    (10, "<title>Zeta</title> [[Category:Things]] [[Delta]]"),
    (11, "<title>Category:Things</title> [[Main Index]]"),
]


def close(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


@pytest.fixture(scope="module")
def corpus(spark):
    return L.as_corpus(spark.createDataFrame(LINES, "line_no long, line string"))


@pytest.fixture(scope="module")
def expected():
    g = brute.graph(LINES)
    n = brute.line_count(LINES)
    return g, n, brute.rank(g, n)


def test_whole_job_matches_model(corpus, expected):
    _, _, want = expected
    got = P.rank_corpus(corpus).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))
    ordered = brute.sorted_ranking(want)
    assert [r["page"] for r in got] == [p for p, _ in ordered]
    for row, (_, value) in zip(got, ordered):
        assert close(row["rank"], value)


def test_ranks_are_not_normalised(corpus, expected):
    g, n, want = expected
    assert n == 10
    got = {r["page"]: r["rank"] for r in P.pagerank_rounds(P.prepare(corpus)).collect()}
    assert close(got["Gamma"], want["Gamma"])
    # Zeta has no inbound links: exactly the base after any round.
    assert got["Zeta"] == 0.15
    assert not close(sum(got.values()), 1.0) and not close(sum(got.values()), len(g))


def test_round_zero_and_one_step(spark, corpus, expected):
    g, n, _ = expected
    graph = G.link_graph(corpus)
    starts = R.initial_ranks(graph, L.count_pages(corpus))
    assert all(close(r["rank"], 1.0 / n) for r in starts.collect())
    shares = R.rank_contributions(G.link_edges(graph), starts)
    one = {r["page"]: r["rank"] for r in R.rank_step(graph, R.inbound_rank(shares)).collect()}
    want = brute.rank(g, n, rounds=1)
    assert set(one) == set(want)
    for page, value in want.items():
        assert close(one[page], value)


def test_history_and_rounds_parameter(corpus, expected):
    g, n, _ = expected
    prepared = P.prepare(corpus)
    history = P.rank_history(prepared, rounds=3).collect()
    assert len(history) == 4 * len(g)
    for row in history:
        assert close(row["rank"], brute.rank(g, n, rounds=row["round"])[row["page"]])
    custom = {r["page"]: r["rank"] for r in P.pagerank_rounds(prepared, rounds=4, damping=0.5, base=0.5).collect()}
    want = brute.rank(g, n, rounds=4, damping=0.5, base=0.5)
    assert all(close(custom[p], v) for p, v in want.items())


def test_round_change_accounts_for_lost_rank(corpus, expected):
    g, n, _ = expected
    rows = P.round_change(P.prepare(corpus), rounds=2).orderBy("round").collect()
    assert [r["round"] for r in rows] == [1, 2]
    r0 = brute.rank(g, n, rounds=0)
    r1 = brute.rank(g, n, rounds=1)
    assert close(rows[0]["rank_sum"], sum(r1.values()))
    assert close(rows[0]["max_abs_change"], max(abs(r1[p] - r0[p]) for p in g))
    lost = sum(r0[q] * sum(1 for t in lst if t not in g) / len(lst) for q, lst in g.items() if lst)
    assert close(rows[0]["lost_rank"], lost)
    assert close(rows[0]["dangling_rank"], sum(r0[p] for p, lst in g.items() if not lst))


def test_until_stable_settles(corpus, expected):
    g, n, _ = expected
    rows = P.pagerank_until_stable(P.prepare(corpus), eps=1e-12, max_rounds=200).collect()
    k = rows[0]["rounds"]
    assert 10 < k < 200
    want = brute.rank(g, n, rounds=k)
    assert all(close(r["rank"], want[r["page"]]) for r in rows)


def test_resume_from_state_equals_uninterrupted(corpus, expected):
    g, n, want = expected
    after_four = brute.rank(g, n, rounds=4)
    state = corpus.sparkSession.createDataFrame(
        [(p, g[p], after_four[p]) for p in g], "page string, links array<string>, rank double"
    )
    got = {r["page"]: r["rank"] for r in P.resume_from_state(state, rounds=6).collect()}
    assert all(close(got[p], v) for p, v in want.items())


def test_interrupted_run_finishes_with_the_same_result(spark, corpus, expected):
    _, _, want = expected
    state_dir = scratch_path(spark, "test-resumable")
    assert J.rank_resumable(corpus, state_dir, stop_after=4) is None
    got = J.rank_resumable(corpus, state_dir).orderBy("position").collect()
    # Each run leaves only its last round: four from the first, ten from the restart.
    local = state_dir.replace("file:", "")
    graph_dir = next(d for d in os.listdir(local) if d.startswith("graph-"))
    left = sorted(name.split("-")[0] for name in os.listdir(os.path.join(local, graph_dir, "rounds")))
    assert left == ["0004", "0010"]
    ordered = brute.sorted_ranking(want)
    assert [r["page"] for r in got] == [p for p, _ in ordered]
    assert all(close(r["rank"], v) for r, (_, v) in zip(got, ordered))


def test_incremental_refresh_equals_full_rerun(spark, corpus, expected):
    _, _, want = expected
    first, second = corpus.where("line_no < 6"), corpus.where("line_no >= 6")
    saved = scratch_path(spark, "test-state")
    J.save_state(J.graph_state(first), J.line_count(first), saved)
    refreshed = scratch_path(spark, "test-state")
    J.refresh_state(spark, saved, second, refreshed)
    got = {r["page"]: r["rank"] for r in J.rank_state(spark, refreshed).collect()}
    assert all(close(got[p], v) for p, v in want.items())


def test_ties_are_ordered_by_page(spark):
    ranks = spark.createDataFrame(
        [("b", 0.15), ("a", 0.15), ("c", 0.15 * (1 + 1e-14)), ("d", 2.0), ("e", 0.3)],
        "page string, rank double",
    )
    got = [r["page"] for r in R.sort_ranking(ranks).orderBy("position").collect()]
    assert got == ["d", "e", "a", "b", "c"]
    top = [r["page"] for r in P.top_ranked(ranks, k=3).orderBy("position").collect()]
    assert top == ["d", "e", "a"]


def test_nearly_equal_ranks_tie_wherever_they_lie(spark):
    pairs = [(0.325434218538004, 0.3254342185380041), (7.0, 7.0 * (1 - 9e-13)), (2e-9, 2e-9 * (1 - 5e-13))]
    rows = [r for i, (x, y) in enumerate(pairs) for r in ((f"a{i}", min(x, y)), (f"b{i}", max(x, y)))]
    rows += [("c", 5.0), ("d", 5.0 * (1 - 3e-12)), ("z", 0.0), ("y", 0.0), ("n", None)]
    ranks = spark.createDataFrame(rows, "page string, rank double")
    got = [r["page"] for r in R.sort_ranking(ranks).orderBy("position").collect()]
    assert got == ["a1", "b1", "c", "d", "a0", "b0", "a2", "b2", "y", "z", "n"]


def test_ties_reach_over_partitions(spark):
    steps = [(f"p{i:03}", 1.0 + i * 5e-13) for i in range(200)]
    ranks = spark.createDataFrame(steps + [("q", 3.0), ("a", 0.5)], "page string, rank double")
    got = [r["page"] for r in R.sort_ranking(ranks).orderBy("position").collect()]
    assert got == ["q", *(p for p, _ in steps), "a"]


def test_reports(corpus, expected):
    g, n, want = expected
    prepared = P.prepare(corpus)
    report = {r["page"]: r for r in P.rank_report(prepared).collect()}
    assert report["Main Index"]["in_links"] == sum(lst.count("Main Index") for lst in g.values())
    assert report["Gamma"]["dangling"] and not report["Alpha"]["dangling"]
    summary = P.rank_mass_summary(P.pagerank_rounds(prepared)).first()
    assert summary["pages"] == len(g)
    assert close(summary["rank_sum"], sum(want.values()))
    assert summary["pages_at_base"] == sum(1 for v in want.values() if close(v, 0.15))
    spaces = {r["namespace"]: r["pages"] for r in P.rank_by_namespace(P.pagerank_rounds(prepared)).collect()}
    assert spaces == {"": len(g) - 1, "Category": 1}
    strongest = {r["page"]: r["source"] for r in P.strongest_inbound_source(prepared).collect()}
    r9 = brute.rank(g, n, rounds=9)
    best = {}
    for q, lst in g.items():
        for t in set(lst):
            if t in g:
                share = r9[q] * lst.count(t) / len(lst)
                if t not in best or share > best[t][0] + 1e-15 or (close(share, best[t][0]) and q < best[t][1]):
                    best[t] = (share, q)
    assert strongest == {t: q for t, (_, q) in best.items()}


def test_hub_skew_split_keeps_results(spark):
    # One target receives most edges and one title sits on a third of the
    # lines; broadcast joins are off and skew splitting is forced, so the
    # hub's partitions are split by adaptive execution.
    lines = []
    for i in range(1500):
        if i % 3 == 0:
            lines.append((i, f"<title>Sandbox</title> [[Hub]] [[P{i + 1}]]"))
        else:
            lines.append((i, f"<title>P{i}</title> [[Hub]] [[Hub]] [[P{(i * 7) % 1500}]]"))
    lines.append((1500, "<title>Hub</title> [[Sandbox]]"))
    g, n = brute.graph(lines), brute.line_count(lines)
    want = brute.rank(g, n)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        corpus = L.as_corpus(spark.createDataFrame(lines, "line_no long, line string").repartition(6))
        got = {r["page"]: r["rank"] for r in P.rank_corpus(corpus).collect()}
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert set(got) == set(want)
    assert all(close(got[p], v) for p, v in want.items())


def test_round_states_read_back(spark, corpus, expected):
    g, n, _ = expected
    folder = scratch_path(spark, "test-round-states")
    paths = J.write_round_states(P.prepare(corpus), folder, rounds=3)
    assert [p.rsplit("/", 1)[1] for p in paths] == ["round-0000", "round-0001", "round-0002", "round-0003"]
    for k, path in enumerate(paths):
        back = {r["page"]: (r["links"], r["rank"]) for r in S.read_link_graph(S.read_state_files(spark, [path])).collect()}
        want = brute.rank(g, n, rounds=k)
        assert {p: lst for p, (lst, _) in back.items()} == g
        assert all(close(rank, want[p]) for p, (_, rank) in back.items())


def test_round_states_are_compressed(spark, corpus):
    paths = J.write_round_states(P.prepare(corpus), scratch_path(spark, "test-round-states"), rounds=1)
    files = spark.read.text(paths).inputFiles()
    assert files and all(f.endswith(".gz") for f in files)


def test_restart_skips_a_half_written_round(spark, corpus, expected):
    _, _, want = expected
    state_dir = scratch_path(spark, "test-crash")
    assert J.rank_resumable(corpus, state_dir, stop_after=3) is None
    local = state_dir.replace("file:", "")
    graph_dir = next(d for d in os.listdir(local) if d.startswith("graph-"))
    # A crash while writing round four leaves a folder without _SUCCESS.
    broken = os.path.join(local, graph_dir, "rounds", "0004-crashed")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    got = {r["page"]: r["rank"] for r in J.rank_resumable(corpus, state_dir).collect()}
    assert all(close(got[p], v) for p, v in want.items())
    assert os.path.exists(broken)


def test_rank_quantiles_hold_ranks_at_their_share(spark):
    values = [0.15] * 700 + [0.15 + i / 1000.0 for i in range(300)]
    ranks = spark.createDataFrame([(f"P{i}", v) for i, v in enumerate(values)], "page string, rank double")
    ordered = sorted(values)
    for row in P.approx_rank_quantiles(ranks).collect():
        share = sum(1 for v in ordered if v <= row["rank"]) / len(ordered)
        exact = next(v for v in ordered if sum(1 for u in ordered if u <= v) >= row["quantile"] * len(ordered))
        assert row["rank"] in ordered
        assert abs(share - row["quantile"]) <= 0.001 or row["rank"] == exact
    assert P.approx_rank_quantiles(ranks.limit(0)).count() == 0


def test_saved_state_is_refused_to_other_inputs_and_parameters(spark, corpus, expected):
    g, n, _ = expected
    state_dir = scratch_path(spark, "test-shared-state")
    J.rank_resumable(corpus, state_dir, rounds=5, keep_rounds=True)
    with pytest.raises(J.StateMismatchError, match="damping"):
        J.rank_resumable(corpus, state_dir, damping=0.5)
    with pytest.raises(J.StateMismatchError, match="lines"):
        J.rank_resumable(corpus.where("line_no > 0"), state_dir)
    want = brute.rank(g, n, rounds=2)
    got = {r["page"]: r["rank"] for r in J.rank_resumable(corpus, state_dir, rounds=2).collect()}
    assert all(close(got[p], v) for p, v in want.items())


def test_published_ranking_keeps_the_partitions_of_the_state(spark):
    """The final sort uses the state's partition count, not the session's."""
    corpus = corpus_of(spark, [f"<title>P{i:02}</title>[[P{i * 7 % 40:02}]]" for i in range(40)])
    ranking = P.rank_corpus(corpus, rounds=2, partitions=3)
    assert ranking.rdd.getNumPartitions() == 3
    assert [r.position for r in ranking.collect()] == list(range(1, 41))
