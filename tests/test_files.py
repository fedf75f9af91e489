"""Saved state, published ranking and dump directories: exact round trips."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest

from linkrank.plans import jobs as J
from linkrank.sources import state as S
from linkrank.sources import text as T
from linkrank.storage import scratch_path

# Made-up saved-state lines with the faults a real state folder can hold.
STATE_LINES = [
    "A\tB@@@@@C#####0.15",
    "B\t#####1.0626023885685751",
    "C\tA@@@@@A@@@@@Missing#####4.12E-4\r",
    "",
    "D\tA",
    "E\tA#####",
    "F\tA#####NaN",
    "G\tA#####0.1x5",
    "H\tA#####-",
    "\tA#####0.3",
    "no tab at all",
    "B\tA#####2.5",
    "I\tX#@@@@@Y\tZ#####0.2",
]


def _state(spark, lines):
    rows = [(i, "part-r-00000", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, part_file string, line string")


def test_read_state_lines(spark):
    got = {r["page"]: (r["links"], r["rank"]) for r in S.read_link_graph(_state(spark, STATE_LINES)).collect()}
    assert got == {
        "A": (["B", "C"], 0.15),
        "B": (["A"], 2.5),
        "C": (["A", "A", "Missing"], 4.12e-4),
        # "X#" ends with the separator's first character; the split is from the left.
        "I": (["X#", "Y\tZ"], 0.2),
    }


def test_validate_state_lines(spark):
    report = {r["line_no"]: r["reason"] for r in S.validate_state_lines(_state(spark, STATE_LINES)).collect()}
    assert report == {
        1: "superseded",
        3: "empty",
        4: "no_rank",
        5: "bad_rank",
        6: "bad_rank",
        7: "bad_rank",
        8: "bad_rank",
        9: "no_page",
        10: "no_tab",
    }


def test_state_round_trip_sets_aside_unwritable_pages(spark):
    graph = spark.createDataFrame(
        [
            ("A", ["B", "C", "B"], 0.1),
            ("B", [], 1.0626023885685751),
            ("Odd#", ["X#", "Y"], 4.12e-4),
            ("Bad", ["x@@@@@y"], 0.5),
            ("Tab\tPage", ["A"], 0.5),
        ],
        "page string, links array<string>, rank double",
    )
    out = scratch_path(spark, "test-state-files")
    set_aside = {r["page"]: r["reason"] for r in S.write_link_graph(graph, out).collect()}
    assert set_aside == {"Bad": "link_not_writable", "Tab\tPage": "page_has_tab"}
    back = {r["page"]: (r["links"], r["rank"]) for r in S.read_link_graph(S.read_state_files(spark, [out])).collect()}
    assert back == {
        "A": (["B", "C", "B"], 0.1),
        "B": ([], 1.0626023885685751),
        "Odd#": (["X#", "Y"], 4.12e-4),
    }


def test_ranking_files_read_back_in_order(spark):
    rows = [(i + 1, f"Page {i:04d}", 1.0 / (i + 1)) for i in range(500)]
    ranking = spark.createDataFrame(rows, "position long, page string, rank double").repartition(7)
    out = scratch_path(spark, "test-ranking-files")
    S.write_ranking(ranking, out)
    back = S.read_ranking(spark, out).orderBy("position").collect()
    assert [(r["position"], r["page"], r["rank"]) for r in back] == rows


def test_dump_directory_codecs_and_line_endings(spark, tmp_path):
    dump = tmp_path / "dump"
    dump.mkdir()
    # Made-up dump files: plain LF, gzip with CRLF and a byte-order mark,
    # bzip2 with lone CRs, a marker file and a checksum file to be skipped.
    (dump / "part-0000000.txt").write_bytes(b"<title>A</title> [[B]]\n\n<title>B</title> [[A]]\n")
    with gzip.open(dump / "part-0000001.txt.gz", "wb") as f:
        f.write("\ufeff<title>C</title> [[A]]\r\n<title>D</title>\r\n".encode())
    with bz2.open(dump / "part-0000002.txt.bz2", "wb") as f:
        f.write(b"<title>E</title> [[C]]\r<title>A</title> [[E]]\r")
    (dump / "_SUCCESS").write_bytes(b"")
    (dump / ".part-0000000.txt.crc").write_bytes(b"junk")
    scanned = T.scan_corpus(spark, str(dump)).collect()
    by_file = {}
    for r in scanned:
        by_file.setdefault(os.path.basename(r["path"]), {})[r["line_index"]] = r["line"]
    assert by_file == {
        "part-0000000.txt": {0: "<title>A</title> [[B]]", 1: "", 2: "<title>B</title> [[A]]"},
        "part-0000001.txt.gz": {0: "<title>C</title> [[A]]", 1: "<title>D</title>"},
        "part-0000002.txt.bz2": {0: "<title>E</title> [[C]]", 1: "<title>A</title> [[E]]"},
    }
    ranked = {r["page"]: r["rank"] for r in J.rank_dump(spark, str(dump)).collect()}
    assert set(ranked) == {"A", "B", "C", "D", "E"}
    # The last A line (in the bzip2 file) wins: A links to E only.
    assert ranked["B"] == 0.15


def test_path_lists_keep_glob_braces():
    assert T.split_paths("a, b/{x,y}/*.gz ,c") == ["a", "b/{x,y}/*.gz", "c"]
    assert T.split_paths(["a,b", "c"]) == ["a", "b", "c"]


def test_selected_files_rank_only_their_lines(spark):
    rows = [
        (0, 1, "<title>A</title> [[B]]"),
        (1, 1, "<title>B</title> [[A]]"),
        (2, 2, "<title>A</title> [[C]]"),
        (3, 2, "<title>C</title>"),
    ]
    corpus = spark.createDataFrame(rows, "line_no long, file_id long, line string")
    files = spark.createDataFrame([(1, "dump/one.txt"), (2, "dump/two.txt")], "file_id long, path string")
    chosen = spark.createDataFrame([("dump/one.txt",)], "path string")
    got = {r["page"]: r["rank"] for r in J.rank_selected_files(corpus, files, chosen).collect()}
    assert set(got) == {"A", "B"}
    joined = J.rank_selected_files(corpus, files, chosen, broadcast_files=0).collect()
    assert {r["page"]: r["rank"] for r in joined} == got
    both = {r["page"] for r in J.rank_selected_files(corpus, files, "dump/one.txt, dump/two.txt").collect()}
    assert both == {"A", "B", "C"}


def test_resume_job_quarantines_and_publishes(spark):
    lines = _state(spark, STATE_LINES)
    out, quarantine = scratch_path(spark, "test-resume-out"), scratch_path(spark, "test-resume-q")
    ranking = J.resume_ranking(lines, out, quarantine, rounds=1)
    held = {(r["line_no"], r["line"], r["reason"]) for r in spark.read.json(quarantine).collect()}
    assert (10, "no tab at all", "no_tab") in held and (1, STATE_LINES[1], "superseded") in held
    assert len(held) == 9
    back = [(r["page"], r["rank"]) for r in S.read_ranking(spark, out).orderBy("position").collect()]
    assert back == [(r["page"], r["rank"]) for r in ranking.orderBy("position").collect()]
    assert {p for p, _ in back} == {"A", "B", "C", "I"}
    # A second run into the same folder fails before any work and deletes nothing.
    with pytest.raises(FileExistsError):
        J.resume_ranking(lines, out, rounds=1)
    assert S.read_ranking(spark, out).count() == len(back)


def test_command_line_job(spark, tmp_path):
    from linkrank.__main__ import main

    dump = tmp_path / "dump"
    dump.mkdir()
    (dump / "part-0.txt").write_text("<title>A</title> [[B]]\n<title>B</title> [[A]] [[C]]\n<title>C</title>\n")
    main([str(dump), str(tmp_path / "out"), "--single-file"])
    parts = sorted((tmp_path / "out" / "sorted").glob("part-*"))
    assert len(parts) == 1
    rows = [line.split("\t") for line in parts[0].read_text().splitlines()]
    assert [page for page, _ in rows] == ["B", "A", "C"]
    # Resume two more rounds from a saved state, one of whose lines is broken.
    state = tmp_path / "state"
    state.mkdir()
    (state / "part-r-00000").write_text("A\tB#####0.3\nB\tA@@@@@C#####0.2\nC\t#####0.1\nno tab\n")
    main([str(state), str(tmp_path / "resumed"), "--from-state", "--rounds", "2"])
    ranking = S.read_ranking(spark, str(tmp_path / "resumed" / "sorted")).collect()
    assert {r["page"] for r in ranking} == {"A", "B", "C"}
    held = spark.read.json(str(tmp_path / "resumed" / "quarantine")).collect()
    assert [(r["line"], r["reason"]) for r in held] == [("no tab", "no_tab")]


def test_unknown_paths_fail_before_any_work(spark, tmp_path):
    corpus = spark.createDataFrame([(0, 1, "<title>A</title>")], "line_no long, file_id long, line string")
    files = spark.createDataFrame([(1, "dump/one.txt")], "file_id long, path string")
    with pytest.raises(FileNotFoundError, match="dump/none.txt"):
        J.rank_selected_files(corpus, files, ["dump/one.txt", "dump/none.txt"])
    with pytest.raises(FileNotFoundError):
        T.read_dump(spark, f"{tmp_path}/missing,{tmp_path}")


def test_writers_refuse_an_existing_folder(spark, tmp_path):
    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("earlier output")
    ranking = spark.createDataFrame([(1, "A", 0.5)], "position long, page string, rank double")
    with pytest.raises(FileExistsError):
        S.write_ranking(ranking, str(out))
    graph = spark.createDataFrame([("A", ["B"], 0.5)], "page string, links array<string>, rank double")
    with pytest.raises(FileExistsError):
        S.write_link_graph(graph, str(out))
    assert (out / "keep.txt").read_text() == "earlier output"


def test_invalid_utf8_becomes_replacement_character(spark, tmp_path):
    dump = tmp_path / "bad"
    dump.mkdir()
    # Made-up bytes: a stray continuation byte and a truncated sequence.
    (dump / "part-0.txt").write_bytes(b"<title>Caf\xe9</title> [[A\x80]]\n<title>A\xe2\x82</title>\n")
    rows = sorted((r["line_index"], r["line"]) for r in T.scan_corpus(spark, str(dump)).collect())
    assert ["\ufffd" in line for _, line in rows] == [True, True]
    assert rows[0][1].startswith("<title>Caf\ufffd</title>")


def test_published_ranking_is_written_in_order_without_a_sort(spark):
    from linkrank.plans import ranking as P

    ranks = spark.createDataFrame(
        [(f"P{i:05d}", float((i * 7919) % 1000) / 7.0 + 0.15) for i in range(5000)], "page string, rank double"
    ).repartition(9)
    published = P.publish(ranks)
    assert published.rdd.getNumPartitions() > 1
    out = scratch_path(spark, "test-in-order")
    S.write_ranking(published, out, in_order=True)
    back = [(r["position"], r["page"], r["rank"]) for r in S.read_ranking(spark, out).orderBy("position").collect()]
    want = [(r["position"], r["page"], r["rank"]) for r in published.orderBy("position").collect()]
    assert back == want
    assert [r[0] for r in back] == list(range(1, 5001))


def test_reading_one_file_in_many_splits_keeps_line_order(spark):
    rows = [(i + 1, f"Page {i:04d}", 1.0 / (i + 1)) for i in range(2000)]
    ranking = spark.createDataFrame(rows, "position long, page string, rank double")
    out = scratch_path(spark, "test-splits")
    S.write_ranking(ranking, out, single_file=True)
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = S.read_ranking(spark, out)
        assert back.rdd.getNumPartitions() > 4
        got = [(r["position"], r["page"], r["rank"]) for r in back.orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    assert got == rows
