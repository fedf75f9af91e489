"""The ranking loop, on integer page ids.

Layout, chosen so that a round moves as little data as possible:

* ``pages``: ``pid, page, out_degree``, hash partitioned by ``pid``.
* ``edges``: ``src, dst`` page ids of every link occurrence whose target
  is a page, hash partitioned by ``src`` into the same number of
  partitions. Unknown targets are dropped once, before the loop; the
  out-degree was taken before that.
* ranks: ``pid, rank, share`` (``share = rank / out_degree``), partitioned
  like ``pages``.

One round is then: join edges with ranks on ``src = pid`` (co-partitioned,
no shuffle; the per-partition ranks are the hash-join build side), sum the
shares per ``dst`` (partial aggregation, then the round's only shuffle, of
16-byte rows), and left-join the sums to ``pages`` (co-partitioned again).
Every round is checkpointed to the shared checkpoint folder, which keeps its
partitioning, cuts the lineage, and bounds the work lost to a failed
executor to one round. The checkpoint is planned statically with the
layout's partition count (:func:`linkrank.storage.static_plan`), so the
per-target sum comes out partitioned like ``pages`` whatever the session's
shuffle partition count is.

Building the layout is the one place where edges are shuffled by target:
the title-to-id lookup shuffles both sides, so adaptive execution can split
the partition of a very popular target such as a hub page.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import BASE, DAMPING
from linkrank.storage import materialize, table_bytes, write_scratch_table


@dataclass(frozen=True)
class IndexedGraph:
    """A graph laid out for iteration; see the module docstring."""

    pages: DataFrame
    edges: DataFrame
    partitions: int
    lists: DataFrame  # pid, page, links and kept columns, as written once


# Bytes of resolved edges (compressed Parquet, as written) per partition of
# the ranking state when no partition count is given.
EDGE_BYTES_PER_PARTITION = 64 * 2**20


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sized_partitions(df: DataFrame, edges: DataFrame) -> int:
    """Partitions for the ranking state: enough that each holds about
    ``EDGE_BYTES_PER_PARTITION`` of written edges, and at least the
    session's shuffle partition count."""
    return max(default_partitions(df), math.ceil(table_bytes(edges) / EDGE_BYTES_PER_PARTITION))


def index_graph(
    graph: DataFrame, partitions: int | None = None, keep: tuple[str, ...] = (), aliases: DataFrame | None = None
) -> IndexedGraph:
    """Give every page an id and lay out pages and resolved edges.

    ``graph`` holds ``page, links`` and any ``keep`` columns, which are carried
    into ``pages`` (for example a saved starting rank). Ids come from
    ``monotonically_increasing_id`` and are fixed by writing the graph once
    as a Parquet scratch table. Without ``partitions``, the state's partition
    count follows the size of the resolved edges (:func:`sized_partitions`).
    ``aliases`` (``alias, page``) are further names by which links reach a page.
    """
    numbered = write_scratch_table(
        graph.select("page", "links", *keep).withColumn("pid", F.monotonically_increasing_id()),
        "graph",
    )
    lookup = numbered.select(F.col("page").alias("_target"), F.col("pid").alias("dst"))
    if aliases is not None:
        named = aliases.join(lookup, F.col("page") == F.col("_target"))
        lookup = lookup.union(named.select(F.col("alias").alias("_target"), "dst"))
    occurrences = numbered.select(F.col("pid").alias("src"), F.explode("links").alias("_target"))
    resolved = write_scratch_table(occurrences.join(lookup, "_target").select("src", "dst"), "edges")
    n = partitions or sized_partitions(graph, resolved)
    pages = materialize(
        numbered.select(
            "pid", "page", F.size("links").cast("long").alias("out_degree"), *keep
        ).repartition(n, "pid"),
        n,
    )
    edges = materialize(resolved.repartition(n, "src"), n)
    return IndexedGraph(pages=pages, edges=edges, partitions=n, lists=numbered)


def start(ig: IndexedGraph, rank: Column) -> DataFrame:
    """Round-zero ranks from an expression over ``pages`` columns."""
    return materialize(_share_of(ig.pages.select("pid", "out_degree", rank.alias("rank"))), ig.partitions)


def _share_of(df: DataFrame) -> DataFrame:
    share = F.when(F.col("out_degree") > 0, F.col("rank") / F.col("out_degree"))
    return df.select("pid", "rank", share.alias("share"))


def next_ranks(ig: IndexedGraph, ranks: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """The plan of one synchronous round: ``pid, rank, share``, not yet materialized."""
    sent = ig.edges.join(ranks.select("pid", "share").hint("shuffle_hash"), F.col("src") == F.col("pid"))
    inbound = sent.groupBy("dst").agg(F.sum("share").alias("_in"))
    nxt = ig.pages.select("pid", "out_degree").join(
        inbound.hint("shuffle_hash"), F.col("pid") == F.col("dst"), "left"
    )
    rank = F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(base)
    return _share_of(nxt.select("pid", "out_degree", rank.alias("rank")))


def step(ig: IndexedGraph, ranks: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One synchronous round; returns the checkpointed new ranks."""
    return materialize(next_ranks(ig, ranks, damping, base), ig.partitions)


def iterate(
    ig: IndexedGraph,
    ranks: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    base: float = BASE,
) -> list[DataFrame]:
    """Run ``rounds`` rounds; returns the ranks after rounds 0..rounds."""
    history = [ranks]
    for _ in range(rounds):
        history.append(step(ig, history[-1], damping, base))
    return history


def max_change(new: DataFrame, old: DataFrame) -> float | None:
    """Largest absolute rank change between two co-partitioned rounds."""
    row = (
        new.select("pid", F.col("rank").alias("_new"))
        .join(old.select("pid", F.col("rank").alias("_old")), "pid")
        .agg(F.max(F.abs(F.col("_new") - F.col("_old"))).alias("d"))
        .first()
    )
    return None if row is None else row["d"]


def iterate_until_stable(
    ig: IndexedGraph,
    ranks: DataFrame,
    eps: float,
    max_rounds: int,
    damping: float = DAMPING,
    base: float = BASE,
) -> tuple[DataFrame, int]:
    """Run rounds until no page moves by more than ``eps``, or ``max_rounds``.

    Each round adds one small aggregate job (the largest change), whose
    scalar result drives the loop.
    """
    current = ranks
    for k in range(1, max_rounds + 1):
        nxt = step(ig, current, damping, base)
        delta = max_change(nxt, current)
        current = nxt
        if delta is None or delta <= eps:
            return current, k
    return current, max_rounds


def named(ig: IndexedGraph, ranks: DataFrame) -> DataFrame:
    """``page, rank`` for id-keyed ranks (co-partitioned join, no shuffle)."""
    return ranks.join(ig.pages, "pid").select("page", "rank")
