"""Connected components of an edge table, by alternating large and small stars.

Each pass only groups and joins edges, so neither links nor components ever
reach the driver; every pass is written to the shared scratch folder, which
keeps the lineage short and lets lost executors recover from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.storage import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``edges`` has two columns of one orderable type, in any order and with
    repeats. Returns ``node`` and ``component``; the smallest node of a
    component has no row of its own, and no edges give no rows.
    """
    a, b = edges.columns
    current = write_scratch_table(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where("node > component")
        .distinct(),
        "components",
    )
    state = _state(current)
    while state[0]:
        current = write_scratch_table(_small_star(_large_star(current)), "components")
        before, state = state, _state(current)
        if state == before:
            break
    return current


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum, equal for equal edge sets."""
    return tuple(
        edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    both = edges.union(edges.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (
        both.where("component > node")
        .join(least, "node")
        .select(F.col("component").alias("node"), F.least("least", "node").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where("component > least").select(F.col("component").alias("node"), "least")
    return moved.union(least.select("node", "least")).distinct().withColumnRenamed("least", "component")
