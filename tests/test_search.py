"""Related pages, the search index and reader-facing links, against plain models on made-up pages."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from corpora import corpus_of
from pyspark.sql import functions as F

from linkrank.operators import words as W
from linkrank.operators.iterate import index_graph
from linkrank.plans import ranking as P
from linkrank.storage import write_scratch_table


TEXTS = {
    "Old": "<title>Ann</title><text>old words only</text>",
    "Ann": "<title>Ann</title><text xml:space='preserve'>The [[Tür]] &amp; THE tür2\ncafé</text> after",
    "Two": "<title>Bob</title><title>The Tür</title><text>common",
    "None": "<title>Émile the_3rd</title> no text tag",
    "Blank": "<title>!?</title><text></text>",
}


@pytest.fixture(scope="module")
def index(spark):
    """Fifty more pages hold the word common, some twice."""
    lines = list(TEXTS.values()) + [None, ""] + [f"<title>N{i:02}</title><text>{'common ' * (1 + i % 2)}[[N00]]</text>" for i in range(50)]
    corpus = corpus_of(spark, lines)
    return W.word_index(corpus, P.rank_corpus(corpus), block_bits=3), [r.page for r in P.rank_corpus(corpus).orderBy("position").collect()]


def test_word_index(spark, index):
    got, order = index
    rows = got.collect()
    held = {}
    for r in sorted(rows, key=lambda r: r.position):
        held.setdefault(r.word, []).append((r.position, r.page, r.occurrences))
    common = [p for p in order if p[0] == "N" or p in ("Bob", "The Tür")]
    assert [p for _, p, _ in held["common"]] == common
    assert [i for i, _, _ in held["common"]] == list(range(1, 53))
    found = {r.word: r.occurrences for r in rows if r.page == "Ann"}
    assert found == {"ann": 1, "the": 2, "tür": 1, "amp": 1, "tür2": 1, "café": 1}
    assert {r.word for r in rows if r.page == "Émile the_3rd"} == {"émile", "the", "3rd"}
    assert not [r for r in rows if r.page == "!?"]


def test_index_rows_are_shuffled_once_after_counting(spark, index):
    plan = index[0]._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_one_word_is_read_from_one_folder(spark, index, tmp_path):
    out = str(tmp_path / "index")
    W.write_word_index(index[0], out)
    written = W.read_word_index(spark, out)
    one = W.pages_with(written, "Common")
    assert [r.position for r in one.collect()] == list(range(1, 53))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "EqualTo(word,common)" in plan
    files = one.select(F.input_file_name()).distinct().count()
    assert files < len(written.inputFiles()) / 2
    with pytest.raises(FileExistsError):
        W.write_word_index(index[0], out)


def test_search(spark, index):
    rows = [(1, "THE tür!"), (2, "tür the the"), (3, "common"), (4, None), (5, " ?"), (6, "common unknown"), (7, "Ann café"), (8, "n07 common")]
    got = W.search_pages(index[0], spark.createDataFrame(rows, "query_id long, query string")).collect()
    answers = {}
    for r in sorted(got, key=lambda r: r.position):
        answers.setdefault(r.query_id, []).append((r.position, r.page, r.matches))
    order = index[1]
    both = sorted(["Ann", "The Tür"], key=order.index)
    assert answers[1] == answers[2] == [(1, both[0], 2), (2, both[1], 2)]
    common = [p for p in order if p[0] == "N" or p in ("Bob", "The Tür")]
    assert answers[3] == [(i + 1, p, 52) for i, p in enumerate(common[:10])]
    assert answers[7] == [(1, "Ann", 1)] and answers[8] == [(1, "N07", 1)]
    assert set(answers) == {1, 2, 3, 7, 8}


def test_search_lists_no_more_than_the_first_matches(spark, index, monkeypatch):
    written = {}

    def write(df, name):
        written[name] = write_scratch_table(df, name)
        return written[name]

    monkeypatch.setattr(W, "write_scratch_table", write)
    rows = [(i, f"common n{i:02}" if i else "common") for i in range(9)]
    got = W.search_pages(index[0], spark.createDataFrame(rows, "query_id long, query string"), k=3)
    assert sorted((r.query_id, r.matches) for r in got.where("position = 1").collect()) == [(0, 52)] + [(i, 1) for i in range(1, 9)]
    assert written["matching-pages"].count() == 9


def test_links_follow_redirects(spark):
    def page(title, *links):
        return f"<title>{title}</title>" + "".join(f"[[{x}]]" for x in links)

    lines = [page("A", "B|label", " B #part", "short", "loop"), page("B", "A"), page("short", "A", "A"), page("C", "second#x|y", "gone")]
    redirects = [(1, "short", "C"), (2, "second", "short"), (3, "loop", "loop"), (4, "gone", "nowhere")]
    table = spark.createDataFrame(redirects, "redirect_id long, title string, target string")
    got = {r.page: r["rank"] for r in P.rank_following_redirects(corpus_of(spark, lines), table, rounds=10).collect()}
    links = {"A": ["B", "B", "C", None], "B": ["A"], "C": ["C", None]}
    ranks = dict.fromkeys(links, 0.25)
    for _ in range(10):
        sent = Counter()
        for p, targets in links.items():
            for t in targets:
                sent[t] += ranks[p] / len(targets)
        ranks = {p: 0.85 * sent[p] + 0.15 for p in links}
    assert got == pytest.approx(ranks)
    plain = corpus_of(spark, [page("A", "B", "x"), page("B", "A"), "", "text"])
    same = P.rank_following_redirects(plain, table.limit(0))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, P.rank_corpus(plain).collect()))
