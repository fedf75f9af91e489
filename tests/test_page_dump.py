"""Page dumps, on small files made up for the tests."""

from __future__ import annotations

import bz2
import gzip
import re

import pytest

from linkrank.plans.jobs import rank_dump
from linkrank.sources.page_dump import import_pages, read_pages


def _model(text: str) -> list[str]:
    """Pages of one file; an opening tag starts a new page even inside another."""
    found = [part.partition("</page>") for part in text.split("<page>")[1:]]
    return [re.sub("[\r\n]", " ", inside) for inside, end, _ in found if end]


def _rows(pages):
    return {(r.path.rpartition("/")[2], r.page_index): r.line for r in pages.collect()}


@pytest.fixture
def small_splits(spark):
    """Cut files every few hundred bytes."""
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "40")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", saved[0])
    spark.conf.set("spark.sql.files.openCostInBytes", saved[1])


def test_pages_stay_whole_across_splits(spark, tmp_path, small_splits):
    long = "".join(f"<page>\n<title>T{i}</title>\r\n{'x' * (i * 7 % 400)}\n [[A{i}]]&amp;﻿</page>\n" for i in range(120))
    texts = {
        "a.xml": "</page> stray <siteinfo/>" + long,
        "b.xml": "<page></page><page>cut <page>é漢</page> between </page> <page>no end\n",
        "c.xml": "no pages\n",
        "d.xml": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "e.xml.gz").write_bytes(gzip.compress(long.encode()))
    (tmp_path / "f.xml.bz2").write_bytes(bz2.compress(long.encode()))
    texts |= {"e.xml.gz": long, "f.xml.bz2": long}
    pages = read_pages(spark, str(tmp_path))
    assert pages.rdd.getNumPartitions() > 50
    want = {(name, i): line for name, text in texts.items() for i, line in enumerate(_model(text))}
    assert _rows(pages) == want


def test_links_on_other_lines_count(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.xml").write_text(
        "<page><title>A</title>\n[[C]]</page><page><title>A</title>\n[[B]]</page><page><title>B</title></page><page><title>C</title></page>"
    )
    out = tmp_path / "out"
    assert import_pages(spark, str(tmp_path / "in"), str(out)).count() == 4
    ranks = {r.page: r["rank"] for r in rank_dump(spark, str(out)).collect()}
    assert ranks["B"] > ranks["C"] == 0.15  # the later page named A counts


def test_output_is_never_replaced(spark, tmp_path):
    (tmp_path / "x.xml").write_text("<page>a</page>")
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "kept").write_text("kept")
    with pytest.raises(FileExistsError):
        import_pages(spark, str(tmp_path / "x.xml"), str(tmp_path / "out"))
    assert (tmp_path / "out" / "kept").read_text() == "kept"
    with pytest.raises(FileNotFoundError):
        read_pages(spark, str(tmp_path / "missing"))


def test_dump_is_read_once(spark, tmp_path):
    (tmp_path / "x.xml").write_text("<page>a</page><page>b</page>")
    plan = read_pages(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan
    assert "FileScan text" not in plan


def test_output_keeps_the_order_of_the_dump(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("linkrank.sources.page_dump.SORTED_BYTES", 1000)
    (tmp_path / "in").mkdir()
    texts = {name: "".join(f"<page>{name}{i}</page>" for i in range(n)) for name, n in (("b", 70), ("a", 30), ("c", 1))}
    for name, text in texts.items():
        (tmp_path / "in" / name).write_text("</page>" * (name == "a") + text + "<page>cut")
    import_pages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert len(parts) > 1
    assert "".join(p.read_text() for p in parts).split() == [line for name in "abc" for line in _model(texts[name])]


def test_dump_without_pages(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.xml").write_text("<siteinfo/>")
    assert import_pages(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
    assert spark.read.text(str(tmp_path / "out")).count() == 0
