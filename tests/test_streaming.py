"""Streaming jobs end where the batch jobs over the same lines end."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linkrank.operators import graph as G
from linkrank.operators import lines as L
from linkrank.plans import jobs as J
from linkrank.storage import scratch_path
from linkrank.streaming import feeds as SF

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)

# Three deliveries in arrival order. Line 3 arrives late (after line 5),
# line 1 is delivered twice (identical copies, as the store keeps them),
# and the title B is revised by line 5 but an older B line (2) arrives
# after it.
DELIVERIES = [
    [
        (1, 1, "<title>A</title> [[B]] [[C]]", T0),
        (4, 1, "<title>C</title> [[A]] [[Wanted]]", T0),
        (5, 1, "<title>B</title> [[A]]", T0),
    ],
    [
        (2, 1, "<title>B</title> [[C]] [[C]]", T0 + dt.timedelta(days=1)),
        (3, 1, "", T0 + dt.timedelta(days=1)),
        (6, 1, None, T0 + dt.timedelta(days=1)),
    ],
    [
        (1, 1, "<title>A</title> [[B]] [[C]]", T0),
        (7, 1, "<title>Wanted</title>", T0 + dt.timedelta(days=2)),
        (8, 1, "untitled [[Other]]", T0 + dt.timedelta(days=2)),
    ],
]
SCHEMA = "line_no long, file_id long, line string, fetched_at timestamp_ntz"


@pytest.fixture(scope="module")
def feed(spark):
    folder = scratch_path(spark, "test-feed")
    for k, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/delivery={k}")
    return folder


def _stream(spark, folder):
    return SF.line_stream(spark, f"{folder}/delivery=*", files_per_batch=1)


def _all_rows(spark):
    return spark.createDataFrame([r for rows in DELIVERIES for r in rows], SCHEMA)


def test_stream_count_matches_batch(spark, feed):
    root = scratch_path(spark, "test-count")
    q = SF.count_pages_stream(_stream(spark, feed), f"{root}/sink", f"{root}/cp", available_now=True)
    q.awaitTermination()
    got = SF.count_pages_view(spark, f"{root}/sink").first()["n_pages"]
    assert got == L.count_pages(L.as_corpus(_all_rows(spark))).first()["n_pages"] == 6


@pytest.mark.parametrize("compact_every", [1, 2, 8])
def test_stream_graph_upsert_matches_batch(spark, feed, compact_every):
    root = scratch_path(spark, "test-graph")
    q = SF.link_graph_upsert_stream(
        _stream(spark, feed), f"{root}/table", f"{root}/cp", available_now=True, compact_every=compact_every
    )
    q.awaitTermination()
    got = {r["page"]: r["links"] for r in SF.link_graph_view(spark, f"{root}/table").collect()}
    want = {r["page"]: r["links"] for r in G.link_graph(L.as_corpus(_all_rows(spark))).collect()}
    assert got == want
    assert got["B"] == ["A"]
    missing = {r["target"] for r in SF.missing_targets_view(spark, f"{root}/table").collect()}
    # "Wanted" left the list once its page arrived.
    assert missing == set()


def test_restart_continues_without_doubling(spark):
    feed = scratch_path(spark, "test-feed-restart")
    root = scratch_path(spark, "test-restart")

    def run():
        stream = SF.line_stream(spark, feed, files_per_batch=1)
        SF.link_graph_upsert_stream(
            stream, f"{root}/table", f"{root}/cp", available_now=True, compact_every=2
        ).awaitTermination()
        SF.count_pages_stream(stream, f"{root}/count", f"{root}/cp-count", available_now=True).awaitTermination()

    # The first delivery arrives and is processed; the query stops; the rest
    # arrives and the same query, from the same checkpoint, picks it up.
    spark.createDataFrame(DELIVERIES[0], SCHEMA).coalesce(1).write.parquet(f"{feed}/delivery=0")
    run()
    for k in (1, 2):
        spark.createDataFrame(DELIVERIES[k], SCHEMA).coalesce(1).write.parquet(f"{feed}/delivery={k}")
    run()
    got = {r["page"]: (r["links"], r["line_no"]) for r in SF.link_graph_view(spark, f"{root}/table").collect()}
    want = {r["page"]: (r["links"], r["line_no"]) for r in J.graph_state(L.as_corpus(_all_rows(spark))).collect()}
    assert got == want
    assert SF.count_pages_view(spark, f"{root}/count").first()["n_pages"] == 6


def test_replayed_batch_writes_nothing(spark):
    root = scratch_path(spark, "test-commit")
    df = spark.createDataFrame([(1,)], "x long")
    assert SF.commit_batch(df, root, 0) is True
    assert SF.commit_batch(df, root, 0) is False
    assert SF.read_batches(spark, root, "x long").count() == 1


def test_daily_arrivals(spark, feed):
    root = scratch_path(spark, "test-arrivals")
    q = SF.arrivals_stream(_stream(spark, feed), f"{root}/log", f"{root}/cp", available_now=True)
    q.awaitTermination()
    got = {str(r["day"]): (r["rows"], r["lines"], r["late_lines"]) for r in SF.daily_arrivals_view(spark, f"{root}/log").collect()}
    # Lines 2 and 3 arrive after line 5; the copy of line 1 is one more row, not a line.
    assert got == {"2026-10-01": (4, 3, 0), "2026-10-02": (3, 3, 2), "2026-10-03": (2, 2, 0)}


def test_streams_read_a_table_of_many_part_files(spark, data_dir, tmp_path):
    from linkrank.plans import queries as Q

    small = os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(f"{small}/wiki_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/wiki_lines.parquet")
    want = Q.count_pages(spark, small).first()[0]
    assert want > 0
    assert Q.stream_count_pages(spark, small).first()[0] == want
    assert Q.stream_count_pages(spark, str(tmp_path)).first()[0] == want


def test_line_count_survives_a_lost_commit_record(spark, tmp_path):
    from linkrank.storage import scratch_path

    schema = "line_no long, file_id long, line string, fetched_at timestamp_ntz"
    rows = [(i, 0, f"line {i}", None) for i in range(20)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/lines")
    root = scratch_path(spark, "lost-commit")
    SF.count_pages_stream(SF.line_stream(spark, f"{tmp_path}/lines"), f"{root}/sink", f"{root}/checkpoint", True).awaitTermination()
    commits = os.path.join(root.replace("file:", ""), "checkpoint", "commits")
    for name in os.listdir(commits):
        os.rename(os.path.join(commits, name), os.path.join(str(tmp_path), f"lost-{name}"))
    spark.createDataFrame(rows[:5] + [(99, 0, "new", None)], schema).write.mode("append").parquet(f"{tmp_path}/lines")
    SF.count_pages_stream(SF.line_stream(spark, f"{tmp_path}/lines"), f"{root}/sink", f"{root}/checkpoint", True).awaitTermination()
    assert SF.count_pages_view(spark, f"{root}/sink").first()[0] == 21


def test_small_files_of_a_feed_share_a_batch(spark, tmp_path):
    from linkrank.plans import queries as Q

    table = f"{tmp_path}/wiki_lines.parquet"
    _all_rows(spark).repartition(6).write.parquet(table)
    root = scratch_path(spark, "test-batches")
    SF.count_pages_stream(Q._feed(spark, str(tmp_path)), f"{root}/sink", f"{root}/cp", True).awaitTermination()
    assert list(SF.committed_batches(spark, f"{root}/sink")) == [0]
    assert SF.count_pages_view(spark, f"{root}/sink").first()["n_pages"] == 6


def test_snapshots_are_written_only_once_deltas_have_caught_up(spark, tmp_path):
    for k in range(6):
        rows = [(i, 0, f"<title>P{k} {i}</title> [[A{i}]]", T0) for i in range(k * 400, k * 400 + 400)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/delivery={k}")
    root = scratch_path(spark, "test-snapshots")
    stream = SF.line_stream(spark, f"{tmp_path}/feed/delivery=*", files_per_batch=1)
    SF.link_graph_upsert_stream(stream, f"{root}/table", f"{root}/cp", True, compact_every=1).awaitTermination()
    assert len(SF.committed_batches(spark, f"{root}/table/deltas")) == 6
    assert 1 < len(SF.committed_batches(spark, f"{root}/table/snapshots")) < 6
    assert SF.link_graph_view(spark, f"{root}/table").count() == 2400
