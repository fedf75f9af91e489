"""Every catalogued query against its DuckDB statement over the test tables.

Runs at the smallest scale and, when present, on the ``odd`` copy of the
tables (nulls, repeated rows, repeated keys). Rows are compared as
multisets; doubles to 1e-9 relative.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from linkrank.plans import queries as Q
from linkrank.plans import reference_sql as RS

TABLES = ["wiki_lines", "rank_state_lines", "corpus_files"]

NAMES = [
    "nonempty_lines", "count_pages", "extract_titles", "extract_links", "clean_links",
    "page_links", "link_graph", "untitled_link_lines", "duplicate_titles",
    "multi_title_lines", "out_degree", "link_edges", "dangling_pages", "resolve_links",
    "missing_link_targets", "near_miss_links", "in_degree", "orphan_pages",
    "self_linking_pages",
    "reciprocal_link_pairs", "graph_profile", "out_degree_histogram", "namespace_link_matrix",
    "most_linked_pages",
    "write_link_graph", "read_link_graph", "validate_state_lines", "write_ranking",
    "rank_state_rounds",
    "rank_wiki_corpus", "build_link_graph", "resume_ranking_from_state",
    "sort_state_ranking", "resume_interrupted_ranking", "rank_selected_files",
    "initial_ranks", "rank_contributions", "inbound_rank", "rank_step", "pagerank_rounds",
    "rank_history", "round_change", "sort_ranking", "top_ranked_pages", "rank_by_namespace",
    "rank_report", "rank_mass_summary", "strongest_inbound_source", "file_profile",
    "late_lines", "redelivered_lines", "split_page_lines", "stream_count_pages",
    "stream_link_graph_upsert", "stream_missing_targets", "daily_arrivals",
    "incremental_rank_refresh", "rank_movers",
]


def _folders() -> list[str]:
    root = os.environ["TEST_DATA_DIR"]
    folders = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _sort_key(row):
    return tuple(
        (0, round(v, 6)) if isinstance(v, float) else (1, repr(v)) for v in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module")
def duck():
    connections = {}
    for folder in _folders():
        con = duckdb.connect()
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        connections[folder] = con
    yield connections
    for con in connections.values():
        con.close()


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, duck, folder, name):
    df = getattr(Q, name)(spark, folder)
    relation = duck[folder].sql(getattr(RS, f"{name.upper()}_SQL"))
    assert df.columns == relation.columns
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in row) for row in relation.fetchall()), key=_sort_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:3]
