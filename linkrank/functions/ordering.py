"""Ordering helpers that stay distributed.

* ``with_ties`` marks ranks that count as equal, so that ``ORDER BY tie
  DESC, page ASC`` sorts ties by page. Only distinct ranks are compared.
* ``number_rows`` gives 1-based positions after a global sort. It never
  uses an unpartitioned window: the sort is range partitioned, rows are
  numbered inside each partition, and the per-partition offsets (one row
  per partition) are joined back.
* ``block_of`` cuts an ordered BIGINT key into bounded blocks, so that
  "the next line" or "the earliest later arrival" can be computed with
  windows over blocks of at most ``2**bits`` keys plus one small pass
  over the per-block summaries, instead of one window over the whole
  corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.storage import materialize, table_bytes, write_scratch_table

#: Ranks this close to the next greater one, relative to it, are tied with it.
RELATIVE_TIE = 1e-12
#: Tied ranks are sent to every executor up to this many bytes, joined beyond.
BROADCAST_BYTES = 16 << 20


def with_ties(ranked: DataFrame, partitions: int | None = None, within: str | None = None) -> DataFrame:
    """Add ``tie``: the greatest rank that a row's ``rank`` is tied with, often its own.

    A rank is tied with the next greater one when they differ by at most
    1e-12 relative, and with all that one is tied with. Only ranks with equal
    values of the column ``within`` are compared, if it is given. ``partitions`` is the
    number of partitions that ranks are sorted into, the session's if not given.
    """
    ranked = write_scratch_table(ranked, "ranked")
    group = F.col(within) if within else F.lit(0)
    near = _near_ties(ranked.select(group.alias("_group"), F.col("rank").alias("_rank")), partitions)
    near = write_scratch_table(near, "near-ties")
    if table_bytes(near) <= BROADCAST_BYTES:
        near = F.broadcast(near)
    tied = ranked.join(near, (F.col("rank") == F.col("_rank")) & (group == F.col("_group")), "left")
    return tied.withColumn("tie", F.coalesce("_tie", "rank")).drop("_group", "_rank", "_tie")


def _near_ties(ranks: DataFrame, partitions: int | None) -> DataFrame:
    """Distinct ranks of each group that are tied with a greater one: ``_group, _rank`` and the greatest, ``_tie``.

    Ranks are compared inside the partitions of a global sort; the last rank
    and the last tie of earlier partitions come from one row per partition and group.
    """
    sorted_ranks = ranks.where("_rank is not null").distinct().orderBy("_group", F.desc("_rank"))
    ordered = materialize(sorted_ranks.withColumn("_part", F.spark_partition_id()), partitions)
    place = ["_part", "_group"]
    inside = Window.partitionBy(*place).orderBy(F.desc("_rank"))
    parts = Window.partitionBy("_group").orderBy("_part")
    last = ordered.groupBy(*place).agg(F.min("_rank").alias("_last"))
    last = last.select(*place, F.lag("_last").over(parts).alias("_last"))
    greater = F.coalesce(F.lag("_rank").over(inside), F.col("_last"))
    apart = greater.isNull() | (F.col("_rank") < greater - F.abs(greater) * RELATIVE_TIE)
    marked = ordered.join(F.broadcast(last), place).withColumn("_head", F.when(apart, F.col("_rank")))
    heads = marked.groupBy(*place).agg(F.min("_head").alias("_earlier"))
    earlier = F.min("_earlier").over(parts.rowsBetween(Window.unboundedPreceding, -1))
    return (
        marked.join(F.broadcast(heads.select(*place, earlier.alias("_earlier"))), place)
        .withColumn("_tie", F.coalesce(F.min("_head").over(inside), F.col("_earlier")))
        .where("_tie <> _rank")
        .select("_group", "_rank", "_tie")
    )


def rank_order() -> list[Column]:
    """Sort order of a published ranking, after :func:`with_ties`: rank descending, ties by page."""
    return [F.desc_nulls_last("tie"), F.asc("page")]


def number_rows(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Sort ``df`` globally and add 1-based positions, partition by partition.

    The sorted, tagged rows are checkpointed so the per-partition counts and
    the numbered rows come from the same materialized partitions. The offsets
    table has one row per partition, so its broadcast is bounded by the
    partition count, not by the data. Rows are sorted into ``partitions``
    partitions, the session's shuffle partition count if not given.
    """
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        partitions,
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_first", "_before")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long")
    )
    return numbered.drop("_part", "_row", "_first", "_before")


def block_of(key: Column, bits: int) -> Column:
    """Block number of an ordered BIGINT key: blocks hold at most 2**bits keys."""
    return F.shiftright(key, bits)
