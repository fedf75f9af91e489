"""Single-round ranking operators on title-keyed frames.

The recurrence is not the textbook PageRank: every page starts at ``1/N``,
where N counts non-empty corpus lines (not pages), and each round sets
``r'(p) = damping * S(p) + base`` with ``S(p)`` the sum of ``r(q) /
out_degree(q)`` over every link occurrence from ``q`` to ``p``. The base is
the literal 0.15, never ``1 - 0.85``; rank sent to targets that are not
pages is lost and nothing is renormalised; pages without links send
nothing but keep their row.

These operators expose the steps one by one. The iteration itself runs on
integer page ids in :mod:`linkrank.operators.iterate`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ordering import number_rows, rank_order, with_ties

DAMPING = 0.85
BASE = 0.15
ROUNDS = 10


def initial_ranks(graph: DataFrame, counts: DataFrame) -> DataFrame:
    """Every page at ``1/N``; ``counts`` is the one-row ``n_pages`` frame."""
    n = counts.select("n_pages").scalar()
    return graph.select("page", F.try_divide(F.lit(1.0), n).alias("rank"))


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Share sent along each edge: the sender's rank over its out-degree."""
    return edges.join(ranks, F.col("src") == F.col("page")).select(
        "src", "idx", "dst", (F.col("rank") / F.col("out_degree")).alias("share")
    )


def inbound_rank(contributions: DataFrame) -> DataFrame:
    """Total share reaching each target, page or not."""
    return contributions.groupBy(F.col("dst").alias("page")).agg(F.sum("share").alias("inbound"))


def rank_step(
    graph: DataFrame, inbound: DataFrame, damping: float = DAMPING, base: float = BASE
) -> DataFrame:
    """One damped round: ``damping * inbound + base`` for every page of ``graph``."""
    return graph.select("page").join(inbound, "page", "left").select(
        "page",
        (F.lit(damping) * F.coalesce(F.col("inbound"), F.lit(0.0)) + F.lit(base)).alias("rank"),
    )


def sort_ranking(ranks: DataFrame) -> DataFrame:
    """Positions 1..n by rank descending; ties (1e-12 relative) by page."""
    return number_rows(with_ties(ranks.select("page", "rank")), rank_order()).select("position", "page", "rank")
