"""Where intermediate results live.

Ranking is iterative, so its lineage is cut with reliable checkpoints, and
jobs that need a scratch table write it under the same shared folder. That
folder is the session's ``spark.checkpoint.dir``. It is read from the
session and set only when it is unset: on a local master a private
temporary folder is taken, while on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on the "
                "shared file system so ranking state survives executor loss"
            )
        configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def static_plan(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Plan without adaptive execution, with ``partitions`` shuffle partitions if given.

    An adaptive plan reports its output partitioning as unknown, so a
    checkpoint of it would lose the hash partitioning that later joins rely
    on; and a shuffle planned with the session's partition count would not
    line up with state laid out in ``partitions`` partitions.
    """
    wanted = {"spark.sql.adaptive.enabled": "false"}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    saved = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Reliable checkpoint that keeps the plan's hash partitioning and ordering.

    Used for the small, partitioned state of the ranking loop, where the
    co-partitioning of ranks, pages and edges is what saves a shuffle of the
    edges every round. The checkpoint job is planned statically (see
    :func:`static_plan`); work that needs adaptive skew handling is done
    before, into a scratch table.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with static_plan(spark, partitions):
        return df.select("*").checkpoint(eager=True)


def write_scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet under the checkpoint root and read it back.

    Used for large intermediates that are read in full but need no
    partitioning, such as the de-duplicated link graph: columnar and
    compressed, unlike an RDD checkpoint.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def table_bytes(df: DataFrame) -> int:
    """Bytes on storage of the files a file-based DataFrame reads."""
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return 0
    return sum(folder_bytes(spark, folder) for folder in {f.rsplit("/", 1)[0] for f in files})


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes on storage of all files under a folder."""
    hpath, fs = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path or glob matches anything, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(hpath)
    return matches is not None and len(matches) > 0


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise before any work when an output folder already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself earlier in the same run.

    Only for folders the library created under a fresh, unique name; never
    for a path that came from an argument, a setting or the data.
    """
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into ``path`` committed (it holds ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
