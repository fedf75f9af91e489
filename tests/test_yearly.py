"""The yearly ranking against a plain model that ranks every year on its own; all pages are made up."""

from __future__ import annotations

import random

import brute
import pytest
from corpora import corpus_of

from linkrank.plans import ranking as P


def test_each_year_ranks_as_if_on_its_own(spark):
    pick = random.Random(3)
    lines: list[str | None] = [None, "", "<title>No time</title> [[p1]]", "<timestamp>2006-1-01T00:00:00Z</timestamp>[[p2]]"]
    lines += ["<timestamp>2005-07-01T00:00:00Z</timestamp> no title [[p1]]", "<timestamp>2031-07-01T00:00:00Z</timestamp><title>Late</title>"]
    for _ in range(120):
        title, year, day = f"p{pick.randrange(25)}", pick.choice([1999, 2004, 2006, 2007, 2009]), pick.randrange(1, 4)
        links = "".join(f"[[p{pick.randrange(30)}]]" for _ in range(pick.choice([0, 1, 3, 6])))
        lines.append(f"<title>{title}</title><timestamp>{year}-05-0{day}T10:00:00Z</timestamp>{links}")
    corpus = corpus_of(spark, lines)
    got: dict[int, list] = {}
    for r in P.yearly_ranking(corpus.union(corpus), 2003, 2010).sort("year", "position").collect():
        got.setdefault(r["year"], []).append((r["position"], r["page"], r["rank"]))
    assert sorted(got) == list(range(2003, 2011))
    for year, rows in got.items():
        known = []
        for no, line in enumerate(lines):
            stamp = (line or "").partition("<timestamp>")[2][:20]
            if len(stamp) == 20 and stamp[19] == "Z" and int(stamp[:4]) <= year:
                known.append((stamp, no, line))
        # The model keeps the greatest line number of a title, so number the lines by revision time.
        ordered = [(i, line) for i, (*_, line) in enumerate(sorted(known))]
        want = brute.rank(brute.graph(ordered), brute.line_count(ordered))
        assert [r[0] for r in rows] == list(range(1, len(want) + 1))
        assert {r[1]: r[2] for r in rows} == pytest.approx(want, rel=1e-12)
        for (_, a, x), (_, b, y) in zip(rows, rows[1:], strict=False):
            assert x > y * (1 + 1e-12) or (x == pytest.approx(y, rel=1e-11) and a < b)


def test_a_corpus_without_revision_times_has_no_years(spark):
    assert P.yearly_ranking(corpus_of(spark, ["<title>A</title>", None])).collect() == []
