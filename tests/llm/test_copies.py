"""Exact and near copies against brute force over all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from linkrank.llm.exact_copies import exact_copies, without_copies
from linkrank.llm.near_copies import near_copies, one_of_each


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = exact_copies(odd_docs).collect()
    assert len(rows) == 10
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["keep_id"] == by_id[2]["keep_id"] == 2 and not by_id[1]["kept"]
    assert {by_id[i]["keep_id"] for i in (3, 4, 5)} == {5} and by_id[4]["group_size"] == 3
    assert sum(r["kept"] for r in rows if r["doc_id"] == 8) == 1
    assert by_id[None]["kept"] and by_id[None]["keep_id"] is None
    assert without_copies(odd_docs).columns == odd_docs.columns and without_copies(odd_docs).count() == 6
    assert exact_copies(no_docs).collect() == []


def test_texts_that_share_a_digest_are_kept_apart(spark):
    docs = spark.createDataFrame([(i, f"{'ab'[i % 2]} {i % 3}") for i in range(12)], "doc_id long, text string")
    weak = lambda text: F.substring(text, 1, 1)
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_copies(docs, digest=weak).collect()}
    assert rows == {i: (i % 6, 2) for i in range(12)}


def _brute(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(4):
        text = [draw.choice(words) for _ in range(draw.choice([12, 60, 120]))]
        for k in range(12):
            copy = list(text)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[base * 12 + k] = " ".join(copy)
    texts |= {90: None, 91: "", 92: "Two words", 93: "two  WORDS", 94: "one"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for n, percent in ((3, 90), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in near_copies(docs, n, percent).collect()}
        assert got == _brute(texts, n, percent)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_copies(odd_docs, 3, 90).collect()
    assert len(rows) == 10 and {r["component_id"] for r in rows if r["doc_id"] in (1, 2)} == {1}
    assert one_of_each(odd_docs).columns == odd_docs.columns and one_of_each(odd_docs).count() == 9
    assert near_copies(no_docs).collect() == []
