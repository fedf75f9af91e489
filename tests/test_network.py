"""Distance, groups, core and triangles against plain-Python models, on made-up graphs."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from linkrank.operators import network as N
from linkrank.operators.iterate import index_graph
from linkrank.operators.redirects import resolve_redirects


def _random_graph(seed: int) -> dict[str, list[str]]:
    """A hub that links to all, a dense part, a sparse part, a chain, a ring and lone pages."""
    pick = random.Random(seed)
    dense, sparse = [f"d{i}" for i in range(12)], [f"s{i}" for i in range(25)]
    links = {p: pick.choices(dense, k=6) for p in dense}
    links |= {p: pick.choices(dense + sparse + ["missing"], k=pick.randint(0, 2)) for p in sparse}
    links |= {f"c{i}": [f"c{i + 1}"] for i in range(9)} | {"c9": []}
    links |= {f"r{i}": [f"r{(i + 1) % 5}", f"r{i}"] for i in range(5)}
    links |= {"Ä lone": [], "self": ["self"], "\U0001f600": ["￮"], "￮": ["\U0001f600"]}
    links["hub"] = sparse + dense
    return links


def _indexed(spark, links, partitions=3):
    rows = list(links.items())
    return index_graph(spark.createDataFrame(rows, "page string, links array<string>"), partitions)


def _clicks(links, start):
    found, newest = ({start: 0}, [start]) if start in links else ({}, [])
    while newest:
        newest = [(q, found[p] + 1) for p in newest for q in links[p] if q in links and q not in found]
        found |= dict(newest)
        newest = list(dict(newest))
    return {p: found.get(p) for p in links}


def _near(links):
    pairs = {(a, b) for a in links for b in links[a] if b in links and a != b}
    return {p: {b for a, b in pairs if a == p} | {a for a, b in pairs if b == p} for p in links}


def _code_points(title):
    return [ord(c) for c in title]


@pytest.fixture(scope="module", params=[1, 2])
def graph(request, spark):
    links = _random_graph(request.param)
    return links, _indexed(spark, links)


def test_clicks(graph):
    links, ig = graph
    assert dict(map(tuple, N.clicks_from(ig, "d0").collect())) == _clicks(links, "d0")


def test_clicks_on_a_long_chain_and_from_a_missing_page(spark):
    links = {f"p{i}": [f"p{i + 1}", f"p{i}", f"p{i + 1}"] for i in range(105)}
    ig = _indexed(spark, links, 1)
    assert dict(map(tuple, N.clicks_from(ig, "p0").collect())) == {f"p{i}": i for i in range(105)}
    assert {r.clicks for r in N.clicks_from(ig, "P0").collect()} == {None}


def test_strongly_connected(graph):
    links, ig = graph
    reach = {p: {q for q, c in _clicks(links, p).items() if c is not None} for p in links}
    want = {}
    for p in links:
        group = [q for q in reach[p] if p in reach[q]]
        want[p] = (min(group, key=_code_points), len(group))
    assert {r.page: (r.component, r.pages) for r in N.strongly_connected(ig).collect()} == want


def test_communities_do_not_depend_on_partitions(spark, graph):
    links, ig = graph
    near = _near(links)
    label = {p: p for p in links}
    for _ in range(10):
        votes = {p: Counter(label[q] for q in near[p]) for p in links}
        leading = {p: [c for c, n in v.items() if n == max(v.values())] for p, v in votes.items()}
        label = {p: label[p] if not t or label[p] in t else min(t, key=_code_points) for p, t in leading.items()}
    sizes = Counter(label.values())
    want = {p: (c, sizes[c]) for p, c in label.items()}
    for laid_out in (ig, _indexed(spark, dict(reversed(links.items())), 1)):
        assert {r.page: (r.community, r.pages) for r in N.link_communities(laid_out).collect()} == want


def test_core_depth(graph):
    links, ig = graph
    near = _near(links)
    core = dict.fromkeys(links, 0)
    for k in range(1, len(links)):
        inside = set(links)
        while weak := {p for p in inside if len(near[p] & inside) < k}:
            inside -= weak
        core |= dict.fromkeys(inside, k)
    assert {r.page: (r.neighbours, r.core) for r in N.page_core_depth(ig).collect()} == {p: (len(near[p]), core[p]) for p in links}


def test_triangles(graph):
    links, ig = graph
    near = _near(links)
    got = {r.page: r for r in N.page_triangles(ig).collect()}
    assert set(got) == set(links)
    for p, around in near.items():
        closed = sum(b in near[a] for a, b in combinations(around, 2))
        share = closed / math.comb(len(around), 2) if len(around) > 1 else None
        assert (got[p].neighbours, got[p].triangles, got[p].clustering) == (len(around), closed, pytest.approx(share))


def test_redirect_chains_and_loops(spark):
    """A chain of 70, loops of one to six titles with ways in, repeated titles and missing targets."""
    rows = [(f"c{i}", f"c{i + 1}") for i in range(70)] + [("self", "self"), ("in", "self"), ("x", "old"), ("x", "c69"), ("C1", "c1")]
    rows += [(f"l{n}-{i}", f"l{n}-{(i + 1) % n}") for n in (2, 3, 6) for i in range(n)] + [(f"w{i}", f"w{i + 1}") for i in range(9)] + [("w9", "l3-1")]
    table = [(i, *r) for i, r in enumerate(rows)]
    target, want = dict(rows), {}
    for title in target:
        path = [title]
        while path[-1] in target and path[-1] not in path[:-1]:
            path.append(target[path[-1]])
        loop = path[path.index(path[-1]) :]
        want[title] = (None, None, min(loop)) if len(loop) > 1 else (path[-1], len(path) - 1, None)
    redirects = spark.createDataFrame(table, "redirect_id long, title string, target string").repartition(4)
    got = resolve_redirects(redirects)
    assert {r.title: (r.final_target, r.hops, r.loop) for r in got.collect()} == want
    assert resolve_redirects(redirects.limit(0)).count() == 0
