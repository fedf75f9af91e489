"""Sketches, ranked search and whitening against plain models, on made-up texts and vectors."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import lexical_search, scaled_sketches, whitening
from linkrank.llm.lexical_search import search
from linkrank.llm.scaled_sketches import containment, merge, sketch
from linkrank.llm.whitening import leading_eigenpairs, whiten

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(n))


def _ranked(docs, items, k):
    """The score's definition, term by term."""
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(TERM.findall((text or "").translate(LOWER)))
                if c[t]
            )
            if i is not None and score:
                scores.append((-score, i))
        yield from ((item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("cells", [1 << 22, 500])
def test_search_finds_what_scoring_every_document_finds(spark, odd_docs, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "BUCKET_CELLS", cells)
    words = _prose(1, 60).split()
    pick = random.Random(2)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    docs += [(100 + i, " ".join(pick.choices(words, k=pick.randint(1, 80)))) for i in range(300)]
    docs += [(500 + i, docs[40][1]) for i in range(30)]  # many equal scores
    items = [(1, "The QUICK fox, o'clock 漢字"), (2, None), (3, "!?"), (4, "unknownterm"), (5, " ".join(words[:9])), (6, docs[40][1])]
    made = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    got = search(made, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(_ranked(docs, items, 10))


def test_search_answers_large_batches_in_blocks(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 16)
    items = spark.createDataFrame([(i, "quick row fox") for i in range(9)], "item_id long, text string")
    assert search(odd_docs, items).groupBy("item_id").count().count() == 9
    assert search(no_docs, items).count() == 0
    assert search(odd_docs, items.limit(0)).count() == 0


def test_sketches_estimate_how_much_is_contained(spark, odd_docs):
    long, short = _prose(3, 6000), _prose(4, 40)
    rows = [(1, long, long[20_000:30_000]), (2, short, short[: len(short) // 2]), (3, long, short), (4, None, ""), (5, "", short), (6, short, short)]
    made = sketch(spark.createDataFrame(rows, "doc_id long, text string, part string"), "text", "part")
    got = {r[0]: r[1:] for r in made.select("doc_id", containment(F.col("part"), F.col("text")), containment(F.col("text"), F.col("part"))).collect()}
    assert got[1][0] > 0.98 and abs(got[1][1] - 10_000 / len(long)) < 0.08
    assert got[2][0] > 0.98 and abs(got[2][1] - 0.5) < 0.15
    assert got[3][0] < 0.1 and got[4] == (1.0, 1.0) and got[5] == (0.0, 0.0) and got[6] == (1.0, 1.0)
    odd = sketch(odd_docs, "text")
    assert odd.columns == odd_docs.columns and odd.count() == odd_docs.count()
    assert [len(r.text) for r in odd.where("doc_id in (3, 4)").collect()] == [0, 0]


def test_sketches_merge_and_do_not_depend_on_pieces(spark, monkeypatch):
    halves = [(_prose(i, n), _prose(i + 50, m)) for i, (n, m) in enumerate([(3, 4), (9, 900), (2000, 1500), (400, 0)])]
    table = spark.createDataFrame(halves, "a string, b string")
    merged = sketch(table, "a", "b").select(merge(F.col("a"), F.col("b"))).collect()
    hashes = [
        sorted(set().union(*(s.as_py() for s in scaled_sketches._sketches(_texts(pair))))) for pair in halves
    ]
    for (got,), every in zip(merged, hashes, strict=True):
        low = [h for h in every if h < scaled_sketches.LIMIT]
        assert got == (low if len(low) >= scaled_sketches.LEAST else every[: scaled_sketches.LEAST])
    whole = scaled_sketches._sketches(_texts([halves[2][0]])).to_pylist()
    monkeypatch.setattr(scaled_sketches, "_PIECE", 1000)
    scaled_sketches._powers.cache_clear()
    assert scaled_sketches._sketches(_texts([halves[2][0]])).to_pylist() == whole
    scaled_sketches._powers.cache_clear()


def test_sketches_sort_few_hashes_of_short_texts(monkeypatch):
    draw = np.random.default_rng(5)
    texts = ["".join(map(chr, draw.integers(97, 123, n))) for n in (0, 1, 30, 200, *[900] * 300, 4000, 90_000)]
    column = _texts([*texts, "ab" * 700, "", texts[4]])
    asked, distinct = [], scaled_sketches._distinct
    monkeypatch.setattr(scaled_sketches, "_distinct", lambda rows, hashes: asked.append(len(rows)) or distinct(rows, hashes))
    got = scaled_sketches._sketches(column).to_pylist()
    assert sum(asked) < sum(map(len, column.to_pylist())) / 4
    least = scaled_sketches.LEAST
    monkeypatch.setattr(scaled_sketches, "LEAST", 1 << 40)
    for some, every in zip(got, scaled_sketches._sketches(column).to_pylist(), strict=True):
        low = [h for h in every if h < scaled_sketches.LIMIT]
        assert some == (low if len(low) >= least else every[:least])


def _texts(texts):
    import pyarrow as pa

    return pa.array(list(texts), pa.large_string())


@pytest.mark.parametrize("seed", range(6))
def test_eigenpairs_of_awkward_matrices(seed):
    """Low rank, repeated and nearly equal eigenvalues."""
    rng = np.random.default_rng(seed)
    n = 12
    axes, _ = np.linalg.qr(rng.standard_normal((n, n)))
    values = np.sort(rng.choice([0.0, 1.0, 1.0 + 1e-9, 5.0, 1e-4], n))[::-1]
    matrix = (axes * values) @ axes.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, n)
    rank = int((values > 0).sum())
    assert np.allclose(found, values[:rank], atol=1e-12) and len(found) == rank
    assert np.allclose(vectors @ vectors.T, np.eye(rank), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    made = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)]
    rows += [(0, made[0].tolist(), "x"), (None, made[1].tolist(), None), (900, None, "x"), (901, [], "x"), (902, [1.0, 2.0], "x")]
    rows += [(903, [math.nan] * 6, "x"), (904, [math.inf] * 6, "x"), (905, [None] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3)
    got = whiten(table, k=4).collect()
    assert len(got) == 402 and {r.n for r in got} == {402}
    values = np.array([r.whitened for r in got])
    assert values.shape == (402, 4) and np.allclose(values.T @ values / 402, np.eye(4), atol=1e-9)
    assert got[0].identity_error < 1e-9
    used = np.vstack([made, made[:2]]).astype(np.float32).astype(np.float64)
    grid = np.floor(64 * used).astype(np.int64) + whitening.SHIFT
    spread = np.linalg.eigvalsh(np.cov(grid.T, bias=True))[::-1]
    assert np.allclose(got[0].explained, spread[:4] / spread.sum())
    deviation = {r.vec_id: r.deviation for r in got}
    assert deviation[7] == int(((402 * grid[7] - grid.sum(axis=0)) ** 2).sum())


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.whitened, r.explained, r.deviation) for r in whiten(same).collect()] == [([], [], 0)] * 2
    assert whiten(same.limit(0)).count() == 0
