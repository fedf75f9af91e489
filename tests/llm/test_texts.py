"""Tokens, scores, rules and mixing on odd rows, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

from linkrank.llm import byte_bpe, domain_scores, licence_scan, mixing, quality_rules, toxicity
from linkrank.llm.queries import ranks_path
from pyspark.sql import functions as F


def test_tokens_equal_the_library_and_decode_to_the_text(odd_docs, no_docs):
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(ranks_path()))}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks_path()), ranks_path())
    for r in coded.collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == library.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
    both = byte_bpe.encode(odd_docs.withColumn("decoded", F.lit(1)), ranks_path(), decoded="decoded")
    assert sorted(both.select(coded.columns).collect(), key=repr) == sorted(coded.collect(), key=repr)
    assert byte_bpe.encode(no_docs, ranks_path()).collect() == []


def test_toxicity_learns_terms_and_scores_odd_rows(spark, odd_docs, no_docs):
    rows = [(i, f"some plain words {i}" + (" you grumblehead" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, label int")
    machine = toxicity.train(docs, labels)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, machine).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    scored = toxicity.score(odd_docs, machine)
    assert all(0 <= r["score"] <= 1 for r in scored.collect()) and scored.count() == 10
    constant = toxicity.train(no_docs, labels.limit(0))
    assert toxicity.score(no_docs, constant).collect() == []


def test_toxicity_learns_pairs_whose_words_tell_nothing_alone(spark):
    """Either opinion of either group is as common in both labels; only their combination tells."""
    draw = np.random.default_rng(1)
    rows = []
    for i in range(2000):
        view, group = draw.integers(0, 2, 2)
        words = [f"word{chr(97 + a)}{chr(97 + b)}" for a, b in draw.integers(0, 17, (12, 2))]
        words[3], words[8] = ("grumbleheads", "splendid")[view], ("martians", "teapots")[group]
        rows.append((i, " ".join(words), int(view == group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    machine = toxicity.train(docs, docs.where("doc_id < 1600"))
    tested = toxicity.score(docs.where("doc_id >= 1600"), machine)
    assert tested.where((F.col("score") >= 0.5) == (F.col("label") == 1)).count() >= 390


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    """Each insult stands in few texts, so a machine that saw only some of the texts would miss insults."""
    insults = [f"grumble{a}{b}" for a in "bcdfghjklm" for b in "aeiou"]
    rows = [(i, f"some plain words {i} {insults[i // 2 % 50] if i % 2 else 'friend'}", i % 2) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    monkeypatch.setattr(toxicity, "BLOCK", 400)
    read = []
    fit = toxicity._fit_blocks
    monkeypatch.setattr(toxicity, "_fit_blocks", lambda blocks, *rest: read.extend(blocks.collect()) or fit(blocks, *rest))
    machine = toxicity.train(docs, docs)
    assert len(read) == 4 and sum(len(r["labels"]) for r in read) == 1500
    asked = spark.createDataFrame([(i, f"you {w}") for i, w in enumerate(insults)] + [(99, "you friend")], "doc_id long, text string")
    assert {r["doc_id"] for r in toxicity.score(asked, machine).collect() if r["score"] < 0.5} == {99}


def test_toxicity_averages_a_row_for_each_term(spark, monkeypatch):
    rows = [(i, f"some plain words {i}" + (" you grumblehead" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    mapped, plain = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *args: mapped.append(plain(*args)) or mapped[-1])
    machine = toxicity.train(docs, docs)
    fitted = {r[0]: r[1:] for r in mapped[-1].collect()}
    assert sorted(fitted) == list(range(1 + len(machine.slots)))
    assert math.isclose(fitted[0][0], machine.bias, abs_tol=1e-15)


def test_toxicity_joins_many_labels_once(spark, monkeypatch):
    rows = [(i % 290, f"some plain words {i}" + (" you grumblehead" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, "you", 1), (300, None, 0)], "doc_id long, text string, label int")
    small = toxicity.train(docs, docs)
    monkeypatch.setattr(toxicity, "BROADCAST_ROWS", 10)
    read, count = [], toxicity._common_terms
    monkeypatch.setattr(toxicity, "_common_terms", lambda labelled: read.append(labelled) or count(labelled))
    large = toxicity.train(docs, docs)
    assert "Join" not in read[0]._jdf.queryExecution().executedPlan().toString()
    assert large.slots.tolist() == small.slots.tolist()


def test_binomial_tail_is_exact(spark):
    rows = spark.createDataFrame([(0, 50), (3, 200), (9, 1000)], "k long, n long")
    for r in rows.withColumn("p", quality_rules.log_binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        want = sum(math.comb(r["n"], i) * 0.02**i * 0.98 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert math.isclose(math.exp(r["p"]), want, rel_tol=1e-9)


def test_rules_drop_junk_only_where_labels_suffice(spark, odd_docs, no_docs):
    good, junk = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}$$$" for i in range(60))
    rows = [(i, junk if i % 5 == 0 else good, "en" if i < 4000 else "de") for i in range(4050)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).alias("good"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(docs, labels).collect()}
    assert all(kept[i] == (i % 5 != 0 or i >= 4000) for i in kept)
    odd = quality_rules.apply_rules(odd_docs, labels.limit(0)).collect()
    assert len(odd) == 10 and all(r["base_failed"] and not r["kept"] for r in odd)
    assert quality_rules.apply_rules(no_docs, labels).collect() == []


def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([("a", "x", 80), ("a", "y", 10), ("b", "x", 5), ("b", "y", 5)], "source string, lang string, tokens long")
    halves = {m: spark.createDataFrame([(v, 0.5) for v in vs], f"{m} string, share double") for m, vs in (("source", "ab"), ("lang", "xy"))}
    rows = mixing.rake(cells, halves, sweeps=30, tolerance=1e-6).collect()
    for m, v in (("source", "a"), ("lang", "x")):
        assert math.isclose(sum(r["tokens"] * r["weight"] for r in rows if r[m] == v), 50, rel_tol=1e-3)


def test_each_step_of_the_weights_reads_the_cells_twice(spark, monkeypatch):
    plans, write = [], mixing.write_scratch_table

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().count("parquet"))
        return write(df, name)

    monkeypatch.setattr(mixing, "write_scratch_table", noted)
    cells = spark.createDataFrame([("a", "x", "t", 3), ("b", "x", "u", 5), ("b", "y", "t", 9)], "source string, lang string, topic string, tokens long")
    mixing.rake(cells, {m: mixing.tempered(cells, m, 0.5) for m in mixing.MARGINS}, sweeps=2)
    assert max(plans) == 2


def test_tokens_of_odd_texts_are_what_stands_between_white_space(odd_docs):
    counted = mixing.add_topics(odd_docs, np.zeros((512, 1))).select("text", "tokens").collect()
    assert [r["tokens"] for r in counted] == [len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in counted]


def test_mixing_meets_the_share_of_the_smallest_source(spark):
    sizes = {"big": 330, **{f"s{i}": 33 for i in range(20)}, "small": 1}
    rows = [(i, source, "en", "some words") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    mixed = mixing.mix_sources(docs, {"source": 0.8}).groupBy("source").agg(F.sum(F.col("probability") * F.col("mix_tokens")).alias("held"))
    held = {r["source"]: r["held"] for r in mixed.collect()}
    for source, size in sizes.items():
        want = size**0.8 / sum(n**0.8 for n in sizes.values())
        assert math.isclose(held[source] / sum(held.values()), want, rel_tol=0.01)


def test_topics_follow_the_words_and_not_the_file_layout(spark):
    fields = [[f"{field}{chr(97 + i)}" for i in range(20)] for field in ("garden", "engine", "harbour")]
    draw = np.random.default_rng(0)
    rows = [(i, "a", "en", " ".join(draw.choice(fields[i % 3], 30)), 0.5) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, probability double")
    kept = ("mix_topic", "probability", "drawn")
    first, second = (
        {r["doc_id"]: tuple(r[c] for c in kept) for r in mixing.mix_sources(d, {"topic": 0.5}, topics=12).collect()}
        for d in (docs.repartition(2), docs.repartition(7, "text"))
    )
    assert first == second and len(first) == 300
    topics = [{topic for i, (topic, *_) in first.items() if i % 3 == k} for k in range(3)]
    assert not (topics[0] & topics[1] or topics[1] & topics[2] or topics[0] & topics[2])


def test_topics_count_the_words_of_every_text(spark):
    common = [f"shared common{chr(97 + i)}" for i in range(26)]
    texts = spark.range(6000).select(F.element_at(F.array(*map(F.lit, common)), (F.col("id") % 26 + 1).cast("int")).alias("text"))
    counted = mixing._word_counts(texts.union(spark.createDataFrame([("rare words here",)] * 3, "text string")))
    assert counted.count() == 6003
    held = mixing._added_up(counted, lambda counts: np.count_nonzero(counts, axis=0), 1)[0]
    assert held.max() == 6000 and np.count_nonzero(held == 3) == 3


def test_mixing_and_domain_scores_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs, {"source": 0.5}).count() == 10
    assert mixing.mix_sources(no_docs, {}).collect() == []
    models = domain_scores.train(odd_docs.withColumn("target", F.col("doc_id") == 1))
    got = {r["doc_id"]: r for r in domain_scores.score(odd_docs, models).collect()}
    assert got[1]["score"] < got[6]["score"] and got[3]["score"] == 0


def test_domain_scores_count_every_word_and_pair(spark, monkeypatch):
    texts = [" ".join(f"w{i * 20 + j}" for j in range(20)) + " the end" for i in range(2000)] + ["w39990 w39991 the end w1"]
    docs = spark.createDataFrame([(i, t, i >= 1999) for i, t in enumerate(texts)], "doc_id long, text string, target boolean")
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, text in enumerate(texts):
        for m in range(1 + (i >= 1999)):
            words[m].update(text.split())
            pairs[m].update(pairwise(text.split()))

    def loss(text, m):
        size = sum(words[m].values()) + len(words[0]) + 1
        first, *_ = split = text.split()
        chances = [(words[m][first] + 1) / size]
        chances += [0.6 * pairs[m][a, b] / max(words[m][a], 1) + 0.4 * (words[m][b] + 1) / size for a, b in pairwise(split)]
        return -sum(map(math.log, chances)) / len(split)

    unseen = "the w5 w39990 never seen"
    asked = docs.select("doc_id", "text").union(spark.createDataFrame([(-1, unseen)], "doc_id long, text string"))
    models = domain_scores.train(docs)
    for local in (domain_scores.LOCAL, 100, 0):
        monkeypatch.setattr(domain_scores, "LOCAL", local)
        got = {r["doc_id"]: r for r in domain_scores.score(asked, models).collect()}
        assert len(got) == 2002
        for i in (-1, 0, 7, 1999, 2000):
            text = texts[i] if i >= 0 else unseen
            assert math.isclose(got[i]["general_loss"], loss(text, 0), rel_tol=1e-5)
            assert math.isclose(got[i]["target_loss"], loss(text, 1), rel_tol=1e-5)


def test_domain_models_of_many_words_are_joined_instead_of_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the w{i} and w{i % 7} end", i % 3 == 0) for i in range(50)], "doc_id long, text string, target boolean")
    hints = []
    broadcast = F.broadcast
    monkeypatch.setattr(domain_scores.F, "broadcast", lambda table: hints.append(table) or broadcast(table))
    entries = {}
    most = domain_scores.BROADCAST_ROWS
    for rows in (most, 52):
        monkeypatch.setattr(domain_scores, "BROADCAST_ROWS", rows)
        entries[rows] = sorted(domain_scores.train(docs).entries.collect())
        assert len(hints) == 2
    assert entries[52] == entries[most]


def test_licences_are_found_despite_their_dress(spark, odd_docs):
    text = "Copyright (c) 2020 A. Body\nRELEASED under the “MIT”  licence!"
    docs = spark.createDataFrame([(1, text), (2, "Released under the moon."), (3, None)], "doc_id long, text string")
    got = {(r["doc_id"], r["licence"], r["scope"]) for r in licence_scan.scan(docs, licence_scan.known_licences(spark)).collect()}
    assert got == {(1, "MIT", s) for s in ("document", "paragraph", "line")}
    assert licence_scan.scan(odd_docs, licence_scan.known_licences(spark)).collect() == []


def test_full_licences_headers_and_identifiers_are_found(spark):
    known = licence_scan.known_licences(spark)
    folder = Path(licence_scan.__file__).parent / "licence_texts"
    full = {file.stem: file.read_text("utf-8") for file in folder.iterdir()}
    mit = licence_scan._MIT.replace("\n", "\n\n")
    texts = {"MIT": f"Our tool\n\nCopyright 2020 A. Body\n\n{mit}\n\nThe end"}
    texts |= {name: f"Our tool\n\n{text}\n\nThe end" for name, text in full.items()}
    texts["part"] = "\n\n".join(mit.split("\n\n")[:2])
    texts["spdx"] = "// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)\nint x;"
    texts["header"] = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# More words"""
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {(r["doc_id"], r["licence"], r["scope"]): r["n_found"] for r in licence_scan.scan(docs, known).collect()}
    assert all(got.get((name, name, "paragraphs")) == 1 for name in ["MIT", *full])
    assert {k[1:] for k in got if k[0] == "spdx"} == {("MIT", "line"), ("GPL-2", "line")}
    assert {k[1:] for k in got if k[0] == "header"} == {("GPL-3", "paragraph")}
    assert not any(k[0] == "part" for k in got)
