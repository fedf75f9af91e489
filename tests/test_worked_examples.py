"""Worked examples with known answers: extraction cases, a hand-checked
graph, and a graph whose ten-round ranks reproduce a published ranking of
2,427 pages."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators.lines import as_corpus
from linkrank.plans import ranking as P

# line, titles, links
EXTRACTION = [
    ("[[A]] [[A]]", [], ["A", "A"]),
    ("[[A|b]] [[A#s]]", [], ["A|b", "A#s"]),
    ("[[]] [[ ]]", [], [" "]),
    ("[[Image:x|a [[B]] c]]", [], ["Image:x|a B"]),
    ("[[[A]]]", [], ["[A"]),
    ("[[A", [], []),
    ("[[A [[B]]", [], ["A B"]),
    ("[[a][[]b]]", [], ["ab"]),
    ("[[A\u2028B]] [[C]]", [], ["C"]),
    ("<title></title>", [], []),
    ("<title></title><title>B</title>", ["</title><title>B"], []),
    ("<title>A</title><title>B</title>", ["A", "B"], []),
    ("<TITLE>A</TITLE>", [], []),
    ("<title>[[A]]</title>", ["[[A]]"], ["A"]),
    ("<title> A &amp; B </title>", [" A &amp; B "], []),
]


def test_extraction_cases(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in EXTRACTION], "line string")
    got = df.select(
        "line", markup.titles(F.col("line")).alias("t"), markup.links(F.col("line")).alias("l")
    ).collect()
    assert [(r["line"], r["t"], r["l"]) for r in got] == EXTRACTION


SMALL = [
    (0, "<title>A</title>[[B]] [[B]] [[C]] [[Nowhere]]"),
    (1, "<title>B</title>[[E]]"),
    (2, ""),
    (3, "<title>C</title>[[A]] [[C]] [[D|see D]] [[]]"),
    (4, "<title>D</title>no links"),
    (5, " "),
    (6, "<title>E</title>[[D]]"),
    (7, "<title>B</title>[[C]]"),
    (8, "untitled [[A]]"),
]

# page: ranks after rounds 0, 1, 2 and 10 (N = 8; line 7 replaces line 1).
SMALL_RANKS = {
    "A": (0.125, 0.18541666666666667, 0.24016493055555554, 0.33348344335222546),
    "B": (0.125, 0.203125, 0.22880208333333332, 0.2911369681238614),
    "C": (0.125, 0.3182291666666667, 0.4522222222222222, 0.6507132818982212),
    "D": (0.125, 0.25625, 0.27749999999999997, 0.27749999999999997),
    "E": (0.125, 0.15, 0.15, 0.15),
}


def test_small_graph_rounds(spark):
    prepared = P.prepare(as_corpus(spark.createDataFrame(SMALL, "line_no long, line string")))
    history = {(r["page"], r["round"]): r["rank"] for r in P.rank_history(prepared).collect()}
    for page, values in SMALL_RANKS.items():
        for k, want in zip((0, 1, 2, 10), values):
            assert math.isclose(history[(page, k)], want, rel_tol=1e-12)
    order = [r["page"] for r in P.publish(P.pagerank_rounds(prepared)).orderBy("position").collect()]
    assert order == ["C", "A", "B", "D", "E"]


def _published_pattern_lines() -> list[str]:
    """One line per page for a graph built from link patterns.

    Pages are padded to out-degree k with links to a title that has no page.
    """
    lines: list[str] = []
    serial = iter(range(10**6))

    def page(links: list[str], name: str | None = None) -> str:
        name = name or f"Page {next(serial)}"
        lines.append(f"<title>{name}</title>" + " ".join(f"[[{t}]]" for t in links))
        return name

    def pad(links: list[str], k: int) -> list[str]:
        return links + ["No such page"] * (k - len(links))

    def self_once(k: int) -> None:
        name = f"Page {next(serial)}"
        page(pad([name], k), name)

    for k, copies in [(2, 2), (3, 98), (4, 18), (5, 1), (7, 2), (8, 1), (11, 1), (13, 1), (18, 1),
                      (19, 1), (20, 1), (22, 1), (30, 2), (38, 1), (39, 1), (41, 1), (71, 1), (91, 1)]:
        for _ in range(copies):
            self_once(k)
    # A feeder links once among k to a page without links.
    for k, copies in [(1, 4), (6, 1), (7, 2), (8, 1), (15, 2), (16, 1), (26, 1), (53, 1), (55, 1),
                      (69, 1), (145, 1), (413, 1)]:
        for _ in range(copies):
            target = page([])
            page(pad([target], k))
    # Two one-link feeders share a page without links.
    for _ in range(2):
        target = page([])
        page([target])
        page([target])
    # A page links to itself once and to a page without links twice.
    target = page([])
    name = f"Page {next(serial)}"
    page([name, target, target], name)
    # A feeder links three times to a page without links, out-degree 98.
    target = page([])
    page(pad([target] * 3, 98))
    # A page links to itself twice among 323.
    name = f"Page {next(serial)}"
    page(pad([name, name], 323), name)
    # Two pages link to each other once, out-degrees 62 and 38.
    a, b = f"Page {next(serial)}", f"Page {next(serial)}"
    page(pad([b], 62), a)
    page(pad([a], 38), b)
    for _ in range(2245):
        page([])
    return lines


@pytest.mark.parametrize("partitions", [3, 8])
def test_published_ranking_values(spark, partitions):
    lines = _published_pattern_lines()
    assert len(lines) == 2427
    corpus = as_corpus(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    ranks = [r["rank"] for r in P.rank_corpus(corpus, partitions=partitions).collect()]
    assert len(ranks) == 2427
    assert len(set(ranks)) == 37
    assert sum(1 for r in ranks if r == 0.15) == 2267
    assert math.isclose(sum(ranks), 372.29327358, rel_tol=1e-10)
    for value in (
        0.405, 0.2608194896101225, 0.20930162912333075, 0.19047615479087238,
        0.27749999999999997, 0.1659375, 0.2686032582466615, 0.1539030612244898,
        0.15079365079365079, 0.15340230609768912, 0.15210309613198444,
    ):
        assert value in ranks
