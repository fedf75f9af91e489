"""Each pipeline stage on made-up rows, odd ones included; every row carries columns that stages use as names."""

from __future__ import annotations

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, probability double, drawn string"


@pytest.fixture(scope="module")
def docs(spark):
    story = " ".join(f"harbour{i} boats{i}" for i in range(40))
    rows = [(i, f"plain words about garden {i}" + " you grumblehead" * (i % 4 == 0), "en", "a") for i in range(100)]
    rows += [(200, story, "en", "b"), (201, story + "\n", "en", "b"), (202, story + " end", None, "b"), (203, None, "en", None), (204, "", "en", "a")]
    return spark.createDataFrame([(*r, 0.5, "kept") for r in rows], SCHEMA)


def ids(df):
    return {r["doc_id"] for r in df.collect()}


def test_toxic_documents_go_and_clean_ones_stay(spark, docs, tmp_path):
    labels = [(i, int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = P.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert ids(kept) == {i for i in range(100) if i % 4} | {200, 201, 202, 203, 204}


def test_one_of_each_group_of_copies_stays(spark, docs):
    exact = P.drop_exact_copies(spark, docs, "")
    assert exact.columns == docs.columns
    assert ids(docs) - ids(exact) == {200, 204}
    near = P.drop_near_copies(spark, docs.where("doc_id >= 200"), "")
    assert near.columns == docs.columns and ids(near) == {200, 203, 204}


def test_mix_keeps_whole_rows(spark, docs):
    mixed = P.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect()) and mixed.where("source = 'b'").count() == 3
    assert P.mix(spark, docs.limit(0), "").collect() == []


def test_tokens_decode_to_the_texts(spark, docs):
    coded = P.tokenize(spark, docs, "").collect()
    assert len(coded) == 105 and all(r["decodes"] for r in coded)
    assert {r["doc_id"] for r in coded if r["n_tokens"] == 0} == {203, 204}
