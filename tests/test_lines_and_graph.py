"""Line and graph operators on small built corpora, checked against the model."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from corpora import corpus_of
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators import graph as G
from linkrank.operators import lines as L

# Odd lines on purpose: empty, blank, NULL, two titles, upper-case tag,
# empty title, untitled links, nested and piped links, empty and unclosed
# links, a line break inside a title, a carriage return at the end.
ODD_LINES = [
    "<title>A</title><text>[[B]] [[C|label]] [[B]] [[A]]</text>",
    "",
    "   ",
    None,
    "<title>B</title>[[A#Sec]] [[Missing]] [[]] [[ ]] [[C",
    "<title>C</title><title>D</title> [[A]] [[[E]]] [[File:x.jpg|thumb|see [[A]] here]]",
    "<TITLE>Upper</TITLE> [[A]]",
    "<title></title> [[A]]",
    "untitled [[A]] [[B]]",
    "<title>A</title> newer revision [[C]] [[C]] [[B]]",
    "<title>Lone</title> no links at all\r",
    "<title>Bro\nken</title> [[A]]",
    "<title> A </title> [[a]] [[A ]] [[ A]]",
    "<title>E</title>[[A\tB]] [[#####]] [[@@@@@]] [[X#]]",
]


def test_markup_matches_model(spark):
    df = spark.createDataFrame([(s,) for s in ODD_LINES], "line string").select(
        "line",
        markup.titles(F.col("line")).alias("t"),
        markup.raw_links(F.col("line")).alias("r"),
        markup.links(F.col("line")).alias("l"),
    )
    for row in df.collect():
        if row["line"] is None:
            assert row["t"] is None
            continue
        assert row["t"] == brute.titles(row["line"])
        assert row["r"] == brute.raw_links(row["line"])
        assert row["l"] == brute.links(row["line"])


def test_nested_link_is_cut_at_first_close(spark):
    row = spark.range(1).select(
        markup.links(F.lit("[[File:x.jpg|thumb|see [[A]] here]] [[[E]]]")).alias("l")
    ).first()
    # The shortest span of "[[[E]]]" is "[[[E]]"; removing "[[" and "]]" leaves "[E".
    assert row["l"] == ["File:x.jpg|thumb|see A", "[E"]


def test_count_pages_counts_copies_once(spark):
    rows = list(enumerate(ODD_LINES)) + [(0, ODD_LINES[0]), (9, ODD_LINES[9])]
    corpus = L.as_corpus(spark.createDataFrame(rows, "line_no long, line string"))
    assert L.count_pages(corpus).first()["n_pages"] == brute.line_count(rows)
    # The blank line of spaces counts: only the exact empty string is left out.
    assert L.nonempty_lines(corpus).count() == brute.line_count(rows)


def test_link_graph_keeps_last_list(spark):
    rows = list(enumerate(ODD_LINES)) + [(9, ODD_LINES[9])]
    corpus = L.as_corpus(spark.createDataFrame(rows, "line_no long, line string"))
    got = {r["page"]: r["links"] for r in G.link_graph(corpus).collect()}
    assert got == brute.graph(rows)
    assert got["A"] == ["C", "C", "B"]
    assert got["C"] == got["D"]
    assert got["Lone"] == []
    assert " A " in got and "Upper" not in got


def test_degrees_and_edges(spark):
    corpus = corpus_of(spark, ODD_LINES)
    g = brute.graph(list(enumerate(ODD_LINES)))
    graph = G.link_graph(corpus)
    edges = G.link_edges(graph)
    assert {r["page"]: r["out_degree"] for r in G.out_degree(graph).collect()} == {
        p: len(lst) for p, lst in g.items()
    }
    assert edges.count() == sum(len(lst) for lst in g.values())
    resolved = {(r["src"], r["idx"], r["dst"]) for r in G.resolve_links(edges, graph).collect()}
    expected = {(p, i, t) for p, lst in g.items() for i, t in enumerate(lst) if t in g}
    assert resolved == expected
    inbound = Counter(t for lst in g.values() for t in lst if t in g)
    got_in = {r["page"]: r["in_links"] for r in G.in_degree(graph, G.resolve_links(edges, graph)).collect()}
    assert got_in == {p: inbound.get(p, 0) for p in g}
    orphans = {r["page"] for r in G.orphan_pages(graph, G.resolve_links(edges, graph)).collect()}
    assert orphans == {p for p in g if inbound.get(p, 0) == 0}
    dangling = {r["page"] for r in G.dangling_pages(graph).collect()}
    assert dangling == {p for p, lst in g.items() if not lst}


def test_missing_targets(spark):
    corpus = corpus_of(spark, ODD_LINES)
    g = brute.graph(list(enumerate(ODD_LINES)))
    graph = G.link_graph(corpus)
    got = {r[0]: tuple(r[1:]) for r in G.missing_link_targets(G.link_edges(graph), graph).collect()}
    links = Counter(t for lst in g.values() for t in lst if t not in g)
    senders = Counter(t for lst in g.values() for t in set(lst) if t not in g)
    assert set(got) == set(links)
    for target, values in got.items():
        assert values[0] == links[target]
        assert values[1] == senders[target]


def test_self_links_and_reciprocal_pairs(spark):
    corpus = corpus_of(spark, ODD_LINES)
    g = brute.graph(list(enumerate(ODD_LINES)))
    graph = G.link_graph(corpus)
    got = {r[0]: r[1] for r in G.self_linking_pages(graph).collect()}
    assert got == {p: lst.count(p) for p, lst in g.items() if p in lst}
    pairs = {tuple(r[:2]) for r in G.reciprocal_link_pairs(graph).collect()}
    expected = {
        (a, b) for a in g for b in g if a < b and b in g[a] and a in g[b]
    }
    assert pairs == expected


def test_quality_reports(spark):
    corpus = corpus_of(spark, ODD_LINES)
    untitled = {r["line_no"] for r in L.untitled_link_lines(corpus).collect()}
    assert untitled == {
        i for i, s in enumerate(ODD_LINES) if s and not brute.titles(s) and brute.links(s)
    }
    multi = {r["line_no"] for r in L.multi_title_lines(corpus).collect()}
    assert multi == {i for i, s in enumerate(ODD_LINES) if len(brute.titles(s or "")) >= 2}
    dup = {r["page"] for r in L.duplicate_titles(corpus).collect()}
    assert dup == {"A"}


def test_hot_title_reduces_to_one_list(spark):
    # One title on a third of all lines must still give one row, the last list.
    rows = [(i, f"<title>Hot</title> [[P{i}]]" if i % 3 == 0 else f"<title>P{i}</title>") for i in range(3000)]
    corpus = L.as_corpus(spark.createDataFrame(rows, "line_no long, line string").repartition(8))
    graph = G.link_graph(corpus)
    hot = graph.where("page = 'Hot'").collect()
    assert len(hot) == 1 and hot[0]["links"] == ["P2997"]
    assert graph.count() == 1 + 2000


def test_near_miss_links(spark):
    lines = [
        "<title>Main Index</title> [[main index]] [[Main_Index#History]] [[ Main  Index |x]]",
        "<title>Other</title> [[Main Index]] [[#Top]] [[Nowhere]] [[main index]]",
        "<title> </title> [[ ]]",
    ]
    corpus = corpus_of(spark, lines)
    graph = G.link_graph(corpus)
    got = {(r["target"], r["page"]): (r["n_links"], r["n_sources"]) for r in G.near_miss_links(G.link_edges(graph), graph).collect()}
    # Exact targets ("Main Index", " ") are not missing; "#Top" has an empty loose form.
    assert got == {
        ("main index", "Main Index"): (2, 2),
        ("Main_Index#History", "Main Index"): (1, 1),
        (" Main  Index |x", "Main Index"): (1, 1),
    }


@pytest.mark.parametrize("bits", [1, 2, 20])
def test_block_scans_across_block_edges(spark, bits):
    # Line numbers with gaps, so that "next line" and "later lines" cross
    # block edges and skip empty blocks.
    import datetime as dt

    t0 = dt.datetime(2026, 10, 1)
    numbers = [0, 1, 3, 4, 9, 10, 17, 30, 31, 33]
    texts = {
        0: "<title>A</title> no links", 1: "untitled [[X]]", 3: "<title>B</title>",
        4: "<title>C</title>", 9: "more [[Y]] [[Z]]", 10: "<title>D</title>",
        17: "plain [[W]]", 30: "<title>E</title>", 31: "<title>F</title> [[A]]", 33: "<title>G</title>",
    }
    hours = {0: 5, 1: 1, 3: 7, 4: 2, 9: 9, 10: 3, 17: 8, 30: 4, 31: 6, 33: 5}
    rows = [(n, texts[n], t0 + dt.timedelta(hours=hours[n])) for n in numbers]
    corpus = L.as_corpus(spark.createDataFrame(rows, "line_no long, line string, fetched_at timestamp_ntz"))
    split = {(r["line_no"], r["next_line_no"], r["lost_links"]) for r in L.split_page_lines(corpus, bits).collect()}
    want = set()
    for i, n in enumerate(numbers[:-1]):
        nxt = numbers[i + 1]
        if brute.titles(texts[n]) and not brute.links(texts[n]) and not brute.titles(texts[nxt]) and brute.links(texts[nxt]):
            want.add((n, nxt, len(brute.links(texts[nxt]))))
    assert split == want == {(0, 1, 1), (4, 9, 2), (10, 17, 1)}
    late = {(r["line_no"], r["delay_us"]) for r in L.late_lines(corpus, bits).collect()}
    want_late = set()
    for n in numbers:
        later = [hours[m] for m in numbers if m > n]
        if later and hours[n] > min(later):
            want_late.add((n, (hours[n] - min(later)) * 3600 * 10**6))
    assert late == want_late


def test_approximate_counts_stay_in_bounds(spark):
    # One hot target takes about a third of all links; a few warm targets sit
    # near the reporting thresholds; the rest are rare.
    lines = []
    for i in range(600):
        links = ["Hot"] * 3 + [f"Warm{i % 7}"] + [f"Rare{(i * 13 + k) % 2000}" for k in range(5)]
        lines.append(f"<title>P{i}</title> " + " ".join(f"[[{t}]]" for t in links))
    g = brute.graph(list(enumerate(lines)))
    counts = Counter(t for lst in g.values() for t in lst)
    total = sum(counts.values())
    edges = G.link_edges(G.link_graph(corpus_of(spark, lines)))
    est = G.approx_distinct_link_targets(edges).first()["distinct_targets"]
    assert abs(est - len(counts)) <= 0.02 * len(counts)
    top = {r["target"]: r["links_est"] for r in G.approx_top_linked_targets(edges).collect()}
    assert {t for t, n in counts.items() if n >= 0.005 * total} <= set(top)
    assert all(counts[t] >= 0.004 * total and abs(n - counts[t]) <= 0.001 * total for t, n in top.items())
    assert "Hot" in top and not any(t.startswith("Rare") for t in top)
