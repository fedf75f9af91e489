"""Structured Streaming jobs over the dump feed.

Lines arrive as a stream in arrival order, in batches of any size; copies of
a line may arrive in different batches and some lines arrive late. Each job
below is a streaming query whose micro-batches are committed into a sink
folder by ``foreachBatch``, plus a view that reads the committed state:

* ``count_pages_stream``: N kept current. Seen line numbers live in the
  streaming state store (``dropDuplicates``, no watermark, so late rows are
  never dropped and a copy arriving any number of batches later still
  counts once); each batch commits how many new non-empty lines it saw.
  The state grows with the number of lines, so large feeds want the
  RocksDB state store provider.
* ``link_graph_upsert_stream``: the link graph as a table keyed by page. Each
  batch appends its own winners as a delta; once the deltas are as large as
  the last snapshot, all are folded into a new one. Reading the table merges the
  latest snapshot with the later deltas, the greatest line number winning.
* ``missing_targets_view``: wanted pages over the current graph version, so
  replaced link lists and newly arrived titles are accounted for.
* ``arrivals_stream``: every arriving row's line number and arrival time,
  from which the per-day report is computed.

Sinks are idempotent: a batch replayed after a restart finds its folder
committed and writes nothing, and a half-written folder from a crash is
ignored rather than deleted. Together with the query checkpoint this gives
exactly-once results across restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.graph import link_edges, missing_link_targets
from linkrank.operators.lines import as_corpus, late_lines
from linkrank.plans.jobs import graph_state, latest_lists
from linkrank.sources.tables import SCHEMAS
from linkrank.storage import folder_bytes, is_complete, list_folders, path_exists


def line_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream line-table Parquet files arriving in ``folder``, with the fixed schema.

    ``file_pattern`` (a glob on file names) picks the line files when the
    folder holds other tables too. A batch takes ``files_per_batch`` files, or
    files of about ``bytes_per_batch`` bytes, which suits feeds of many small files.
    """
    reader = spark.readStream.schema(SCHEMAS["wiki_lines"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to folder, for every committed batch folder under ``root``."""
    done: dict[int, str] = {}
    for name in list_folders(spark, root):
        if name.startswith("batch="):
            batch = int(name.split("=")[1].split("-")[0])
            path = f"{root}/{name}"
            if batch not in done and is_complete(spark, path):
                done[batch] = path
    return done


def commit_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
    folder = f"{root}/batch={batch_id:010d}-"
    if path_exists(df.sparkSession, f"{folder}*/_SUCCESS"):
        return False
    df.write.parquet(f"{folder}{uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of all committed batches (empty with ``schema`` when there are none)."""
    paths = [p for _, p in sorted(committed_batches(spark, root).items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Line count


def count_pages_stream(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep N current: each batch commits its count of never-seen non-empty lines."""
    fresh = (
        stream.where(F.coalesce(F.col("line"), F.lit("")) != "")
        .select("line_no")
        .dropDuplicates(["line_no"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.agg(F.count(F.lit(1)).cast("long").alias("new_lines"))
        if not commit_batch(new, sink, batch_id):
            # A replayed batch must still run, or its line numbers never reach the state store.
            new.write.format("noop").mode("overwrite").save()

    return _start(fresh, handle, checkpoint, available_now)


def count_pages_view(spark: SparkSession, sink: str) -> DataFrame:
    """One row ``n_pages``: N over everything committed so far."""
    return read_batches(spark, sink, "new_lines bigint").agg(
        F.coalesce(F.sum("new_lines"), F.lit(0)).cast("long").alias("n_pages")
    )


# Link graph table

_GRAPH_SCHEMA = "page string, links array<string>, line_no bigint"


def graph_as_of(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The graph after batch ``upto`` (default: the latest committed batch).

    The latest snapshot at or before ``upto`` is merged with the deltas of the
    batches after it, in one aggregation.
    """
    snapshot, deltas = _parts_as_of(spark, table, upto)
    if not snapshot + deltas:
        return spark.createDataFrame([], _GRAPH_SCHEMA)
    return latest_lists(spark.read.schema(_GRAPH_SCHEMA).parquet(*snapshot, *deltas))


def _parts_as_of(spark: SparkSession, table: str, upto: int | None) -> tuple[list[str], list[str]]:
    """Folders of the latest snapshot at or before batch ``upto``, if any, and of the deltas after it."""
    snapshots = committed_batches(spark, f"{table}/snapshots")
    deltas = committed_batches(spark, f"{table}/deltas")
    done = [b for b in snapshots if upto is None or b <= upto]
    since = max(done, default=-1)
    later = [p for b, p in sorted(deltas.items()) if b > since and (upto is None or b <= upto)]
    return [snapshots[since]] if done else [], later


def link_graph_upsert_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    compact_every: int = 8,
) -> StreamingQuery:
    """Upsert each batch's titled lines into the graph table keyed by page.

    A batch writes only its own winners (one row per title it carries) as a
    delta, so its cost follows the batch, not the graph. Every
    ``compact_every`` batches the deltas are folded into a new snapshot if they
    have grown as large as the last one, so all snapshots together cost no more
    than a few times the deltas. A
    page's row changes only for a line with a greater line number, so late
    lines with smaller numbers and redelivered copies change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit_batch(graph_state(as_corpus(batch)), f"{table}/deltas", batch_id)
        if (batch_id + 1) % compact_every == 0:
            snapshot, deltas = _parts_as_of(spark, table, batch_id)
            folded, added = (sum(folder_bytes(spark, path) for path in part) for part in (snapshot, deltas))
            if deltas and added >= folded:
                commit_batch(graph_as_of(spark, table, batch_id), f"{table}/snapshots", batch_id)

    return _start(stream, handle, checkpoint, available_now)


def link_graph_view(spark: SparkSession, table: str) -> DataFrame:
    """The current graph table: ``page, links, line_no``."""
    return graph_as_of(spark, table)


def missing_targets_view(spark: SparkSession, table: str) -> DataFrame:
    """Wanted pages over the current graph version."""
    graph = link_graph_view(spark, table).select("page", "links")
    return missing_link_targets(link_edges(graph), graph)


# Arrivals

_ARRIVAL_SCHEMA = "line_no bigint, fetched_at timestamp_ntz"


def arrivals_stream(
    stream: DataFrame, log: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Commit every arriving row's line number and arrival time, copies included."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.select("line_no", "fetched_at"), log, batch_id)

    return _start(stream, handle, checkpoint, available_now)


def daily_arrivals_view(spark: SparkSession, log: str) -> DataFrame:
    """Per UTC day: rows, distinct lines and late lines among them."""
    rows = read_batches(spark, log, _ARRIVAL_SCHEMA)
    late = late_lines(rows).select("line_no", F.lit(True).alias("_late"))
    lines = rows.dropDuplicates(["line_no"]).join(late, "line_no", "left")
    per_day_lines = lines.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("_late"), 1)).cast("long").alias("late_lines"),
    )
    per_day_rows = rows.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    return per_day_rows.join(per_day_lines, "day").select("day", "rows", "lines", "late_lines")
