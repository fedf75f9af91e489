"""Operational variants of the ranking job.

* ``rank_selected_files``: rank only the lines of listed dump files.
* ``rank_dump``: the whole job on delivered dump files.
* ``rank_resumable``: the ranking with its state saved after every round in a
  state folder, so a stopped or failed run continues from the latest
  complete round instead of starting again.
* ``resume_ranking``: continue from saved state lines, with unusable lines
  quarantined, and publish the ranking as text.
* ``write_round_states``: the saved-state text after every round, one
  folder per round, for audit or to resume from any round.
* ``graph_state``, ``refresh_state`` and ``rank_state``: keep the link graph and the line count
  as a saved state, merge newly arrived lines into it, and rank from the
  merged state without re-reading the old lines.

State folders hold Parquet tables written by Spark; a table counts only
once its write committed (``_SUCCESS``). Every attempt writes to a fresh
sub-folder, so a crashed write is never overwritten or deleted; the reader
simply skips it. The only folders removed are rounds a run wrote itself and
has since superseded with a complete newer round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import iterate
from linkrank.operators.lines import titled_lines
from linkrank.operators.rank import BASE, DAMPING, ROUNDS
from linkrank.plans import ranking as P
from linkrank.sources import state as S
from linkrank.sources.state import write_link_graph
from linkrank.sources.text import dump_corpus, split_paths
from linkrank.storage import (
    is_complete,
    list_folders,
    materialize,
    remove_own_folder,
    require_absent,
    write_scratch_table,
)


#: Ids of chosen files are sent to every executor up to this many (some 100 MB), joined beyond.
BROADCAST_FILES = 1 << 22


def rank_selected_files(
    lines: DataFrame,
    files: DataFrame,
    paths: DataFrame | list[str] | str,
    partitions: int | None = None,
    unique_lines: bool = False,
    broadcast_files: int = BROADCAST_FILES,
    **options,
) -> DataFrame:
    """Rank the lines of the listed files only; a path not in the manifest is an error.

    ``paths`` is a comma-separated string or a list of manifest paths, or a
    one-column DataFrame of them.
    The check runs before any ranking work, as one anti-join count. The
    selection is a semi-join on ``file_id`` that never shuffles text: up to
    ``broadcast_files`` chosen files filter the lines as they are read; with
    more, all lines are parsed first and only what was found in them is joined.
    """
    spark = lines.sparkSession
    if isinstance(paths, str):
        paths = split_paths(paths)
    if isinstance(paths, list):
        paths = spark.createDataFrame([(p,) for p in paths], "path string")
    wanted = paths.select(F.col(paths.columns[0]).alias("path")).distinct()
    unknown = wanted.join(files.select("path"), "path", "left_anti")
    missing = unknown.limit(5).collect()
    if missing:
        raise FileNotFoundError(f"paths not in the dump manifest: {[r.path for r in missing]}")
    chosen = write_scratch_table(files.join(wanted, "path", "left_semi").select("file_id").distinct(), "chosen-files")
    if chosen.count() <= broadcast_files:
        prepared = P.prepare(lines.join(F.broadcast(chosen), "file_id", "left_semi"), partitions, unique_lines)
    else:
        parsed = write_scratch_table(P.parse_corpus(lines, "file_id"), "parsed")
        prepared = P.prepare_parsed(parsed.join(chosen, "file_id", "left_semi"), partitions, unique_lines)
    return P.publish(P.pagerank_rounds(prepared, **options), prepared.graph.partitions)


def rank_dump(spark: SparkSession, paths: str | list[str], **options) -> DataFrame:
    """The whole ranking job on dump files: a comma list of paths, folders or globs."""
    return P.rank_corpus(dump_corpus(spark, paths), unique_lines=True, **options)


# Resumable ranking


def _complete(spark: SparkSession, folder: str, name: str) -> bool:
    return is_complete(spark, f"{folder}/{name}")


def _latest_graph(spark: SparkSession, state_dir: str) -> str | None:
    """The complete saved graph whose rounds got furthest, if any."""
    best, best_round = None, -2
    for name in list_folders(spark, state_dir):
        folder = f"{state_dir}/{name}"
        if name.startswith("graph-") and all(
            _complete(spark, folder, part) for part in ("pages", "edges", "count")
        ):
            latest = _latest_round(spark, folder)
            k = latest[0] if latest else -1
            if k > best_round:
                best, best_round = folder, k
    return best


class StateMismatchError(ValueError):
    """The state folder belongs to a ranking with other input or parameters."""


def claim_state(corpus: DataFrame, state_dir: str, damping: float, base: float) -> None:
    """Record what the state under ``state_dir`` is computed from, or check that it matches.

    The input is told by its line count and an order-free checksum of its
    numbered lines, which one scan without a shuffle gives.
    """
    spark = corpus.sparkSession
    checksum = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).cast("string")
    mine = corpus.agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(checksum, F.lit("0")).alias("checksum")
    ).withColumns({"damping": F.lit(float(damping)), "base": F.lit(float(base))})
    path = f"{state_dir}/run"
    if not is_complete(spark, path):
        if any(name.startswith("graph-") for name in list_folders(spark, state_dir)):
            raise StateMismatchError(f"{state_dir} holds states that do not say what they were computed from")
        mine.write.parquet(path)
        return
    held, wanted = spark.read.parquet(path).first().asDict(), mine.first().asDict()
    if differ := [f"{k}: {held[k]} saved, {v} asked for" for k, v in wanted.items() if held[k] != v]:
        raise StateMismatchError(f"{state_dir} belongs to another run ({'; '.join(differ)})")


def rank_into(corpus: DataFrame, state_dir: str, out: str, rounds: int = ROUNDS, **options) -> int:
    """Rank with shared saved state and write the ranking to ``out`` as Parquet.

    Returns the saved round that the run continued from, 0 if there was none.
    Raises before any ranking work if ``out`` exists or the state is not its own.
    """
    spark = corpus.sparkSession
    require_absent(spark, out)
    claim_state(corpus, state_dir, options.get("damping", DAMPING), options.get("base", BASE))
    graph = _latest_graph(spark, state_dir)
    saved = _latest_round(spark, graph, rounds) if graph else None
    rank_resumable(corpus, state_dir, rounds, **options).write.parquet(out)
    return saved[0] if saved else 0


def _latest_round(spark: SparkSession, graph_dir: str, upto: int | None = None) -> tuple[int, str] | None:
    """The last complete round, not above ``upto`` if given."""
    done = []
    for name in list_folders(spark, f"{graph_dir}/rounds"):
        path = f"{graph_dir}/rounds/{name}"
        if is_complete(spark, path) and (upto is None or int(name.split("-")[0]) <= upto):
            done.append((int(name.split("-")[0]), path))
    return max(done) if done else None


def _save_graph(corpus: DataFrame, state_dir: str, partitions: int | None, unique_lines: bool) -> str:
    prepared = P.prepare(corpus, partitions, unique_lines)
    folder = f"{state_dir}/graph-{uuid.uuid4().hex}"
    ig = prepared.graph
    ig.lists.sparkSession.range(1).select(prepared.n_pages.alias("n_pages")).write.parquet(f"{folder}/count")
    ig.pages.select("pid", "page", "out_degree").write.parquet(f"{folder}/pages")
    ig.edges.write.parquet(f"{folder}/edges")
    return folder


def _round_path(graph_dir: str, k: int) -> str:
    return f"{graph_dir}/rounds/{k:04d}-{uuid.uuid4().hex}"


def rank_resumable(
    corpus: DataFrame,
    state_dir: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    base: float = BASE,
    partitions: int | None = None,
    unique_lines: bool = False,
    stop_after: int | None = None,
    keep_rounds: bool = False,
) -> DataFrame | None:
    """Rank ``corpus`` with every completed round saved under ``state_dir``.

    Started again on the same input with the same damping and base, the job
    reuses the saved graph and line count and continues after the latest
    complete round that is not above ``rounds``. State of another input or of
    other parameters raises :class:`StateMismatchError`. ``stop_after`` ends the run once that
    round is saved (returns ``None``), which is how an interruption is
    rehearsed. A failed round raises. Unless ``keep_rounds``, a round this
    run wrote is removed once the next round is complete, so the state holds
    at most two rounds of this run; rounds of earlier runs are kept.
    """
    spark = corpus.sparkSession
    claim_state(corpus, state_dir, damping, base)
    graph_dir = _latest_graph(spark, state_dir) or _save_graph(corpus, state_dir, partitions, unique_lines)
    saved_edges = spark.read.parquet(f"{graph_dir}/edges")
    n = partitions or iterate.sized_partitions(corpus, saved_edges)
    pages = materialize(spark.read.parquet(f"{graph_dir}/pages").repartition(n, "pid"), n)
    edges = materialize(saved_edges.repartition(n, "src"), n)
    ig = iterate.IndexedGraph(pages=pages, edges=edges, partitions=n, lists=pages)
    latest = _latest_round(spark, graph_dir, rounds)
    written: str | None = None
    if latest is None:
        n_pages = spark.read.parquet(f"{graph_dir}/count").select("n_pages").scalar()
        first = iterate.start(ig, F.try_divide(F.lit(1.0), n_pages))
        written = _round_path(graph_dir, 0)
        first.select("pid", "rank").write.parquet(written)
        latest = _latest_round(spark, graph_dir, rounds)
    k, path = latest
    saved = spark.read.parquet(path).repartition(n, "pid")
    ranks = materialize(
        saved.join(pages.select("pid", "out_degree"), "pid").select(
            "pid",
            "rank",
            F.when(F.col("out_degree") > 0, F.col("rank") / F.col("out_degree")).alias("share"),
        ),
        n,
    )
    while k < rounds:
        if stop_after is not None and k >= stop_after:
            return None
        ranks = iterate.step(ig, ranks, damping, base)
        k += 1
        path = _round_path(graph_dir, k)
        ranks.select("pid", "rank").write.parquet(path)
        if written is not None and not keep_rounds:
            remove_own_folder(spark, written)
        written = path
    if stop_after is not None and k < stop_after:
        return None
    return P.publish(iterate.named(ig, ranks), ig.partitions)


def resume_ranking(
    lines: DataFrame,
    out: str,
    quarantine: str | None = None,
    rounds: int = ROUNDS - 4,
    damping: float = DAMPING,
    base: float = BASE,
    partitions: int | None = None,
) -> DataFrame:
    """Continue ranking from saved state lines and publish the result.

    ``lines`` holds ``line_no, part_file, line``. Lines the reader does not
    use are written unchanged beside their reason as JSON to
    ``quarantine`` (when given); the ranks of the remaining state are run
    for ``rounds`` more rounds (six after a state saved at round four) and
    written to ``out`` as ``page<TAB>rank`` text. Both folders must not
    exist. Returns the published ranking.
    """
    spark = lines.sparkSession
    require_absent(spark, out)
    if quarantine:
        require_absent(spark, quarantine)
        S.validate_state_lines(lines).write.json(quarantine)
    state = S.read_link_graph(lines)
    ranking = P.publish(P.resume_from_state(state, rounds, damping, base, partitions), partitions)
    S.write_ranking(ranking, out, in_order=True)
    return ranking


def write_round_states(
    prepared: P.Prepared,
    folder: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    base: float = BASE,
) -> list[str]:
    """Write the saved state after rounds 0..rounds as ``<folder>/round-NNNN`` text, compressed with gzip.

    Each folder holds ``page<TAB>links#####rank`` lines that
    :func:`linkrank.sources.state.read_link_graph` reads back. The link
    lists are laid out by page id once, so each round's state is a join
    without a shuffle. Returns the round folders in order.
    """
    ig = prepared.graph
    lists = materialize(ig.lists.select("pid", "page", "links").repartition(ig.partitions, "pid"), ig.partitions)
    history = iterate.iterate(ig, prepared.start(), rounds, damping, base)
    paths = []
    for k, ranks in enumerate(history):
        path = f"{folder.rstrip('/')}/round-{k:04d}"
        state = ranks.select("pid", "rank").join(lists, "pid").select("page", "links", "rank")
        write_link_graph(state, path, compression="gzip")
        paths.append(path)
    return paths


# Incremental refresh


def latest_lists(rows: DataFrame) -> DataFrame:
    """``page, links, line_no``: for each page, the row with the greatest ``line_no``."""
    return rows.groupBy("page").agg(
        F.max_by(F.struct("links", "line_no"), "line_no").alias("_w")
    ).select("page", F.col("_w.links").alias("links"), F.col("_w.line_no").alias("line_no"))


def graph_state(corpus: DataFrame) -> DataFrame:
    """``page, links, line_no``: each title's winning list and the line it came from."""
    return latest_lists(titled_lines(corpus))


def merge_graph_state(saved: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge two graph states; for each page the greater ``line_no`` wins."""
    cols = ["page", "links", "line_no"]
    return latest_lists(saved.select(*cols).unionByName(arrived.select(*cols)))


def line_count(corpus: DataFrame) -> DataFrame:
    """One row ``n_pages``: distinct non-empty lines of the corpus."""
    return corpus.where(F.col("line") != "").agg(F.count_distinct("line_no").cast("long").alias("n_pages"))


def save_state(graph: DataFrame, count: DataFrame, folder: str) -> None:
    """Write a graph state and its line count under ``folder``."""
    graph.write.parquet(f"{folder}/graph")
    count.write.parquet(f"{folder}/count")


def refresh_state(spark: SparkSession, saved_folder: str, arrived: DataFrame, folder: str) -> None:
    """Merge newly arrived lines into a saved state and save the result.

    The line count adds the new lines' count: a line number never spans the
    old and the new lines, because copies of a line are delivered together
    with the same arrival time.
    """
    saved_graph = spark.read.parquet(f"{saved_folder}/graph")
    saved_count = spark.read.parquet(f"{saved_folder}/count")
    merged = merge_graph_state(saved_graph, graph_state(arrived))
    total = saved_count.select("n_pages").scalar() + line_count(arrived).select("n_pages").scalar()
    save_state(merged, spark.range(1).select(total.cast("long").alias("n_pages")), folder)


def rank_state(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Ten rounds from a saved state, published as ``position, page, rank``."""
    graph = spark.read.parquet(f"{folder}/graph").select("page", "links")
    n_pages = spark.read.parquet(f"{folder}/count").select("n_pages").scalar()
    prepared = P.prepare_graph(graph, n_pages, partitions)
    return P.publish(P.pagerank_rounds(prepared), prepared.graph.partitions)
