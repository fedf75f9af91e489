"""Exact duplicate removal with streaming state that never expires.

Every text leaves a small fingerprint: the digest of its normalised form, its
stable identifier and a locator of its content (file and row). A Structured
Streaming aggregation keeps one entry per digest in RocksDB, on disk and
without a watermark, so a copy is recognised however late it arrives. Texts
are moved only where digests meet: those are read again by their locator and
compared in full. Only DataFrame operations run, no Python per row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.storage import scratch_path, write_scratch_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_STATE_STORE = "spark.sql.streaming.stateStore"
#: State on disk; stores close after each batch and do not reserve space ahead.
_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE}.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def in_files(docs: DataFrame) -> DataFrame:
    """The rows as read from files, so that each has a locator; others are written first."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return write_scratch_table(docs, "texts")


def locator() -> Column:
    """File and row number that a row was read from."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def update_index(
    spark: SparkSession, fingerprints: str, index: str, state: str, files_per_batch: int | None = None
) -> None:
    """Fold all fingerprint files not yet seen into the index, then stop.

    ``state`` holds the stream's checkpoint; run again with the same folders
    after more files arrived, or after a crash, it continues where it ended.
    Each batch writes the entries that it changed under ``index``.
    """
    session = spark.newSession()
    for name, value in _ON_DISK.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    stream = session.readStream.schema(spark.read.parquet(fingerprints).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    entries = (
        stream.parquet(fingerprints)
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.max(F.struct("length", (-F.col("doc_id")).alias("order"), "locator")).alias("best"),
        )
    )

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{index}/batch={number}")

    query = (
        entries.writeStream.outputMode("update")
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
    )
    query.awaitTermination()


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The newest entry of every digest: ``digest, group_size, best``."""
    schema = (
        "digest string, group_size long, "
        "best struct<length: int, order: long, locator: struct<file_path: string, row_index: long>>, batch int"
    )
    entries = spark.read.schema(schema).parquet(index)
    return entries.groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max("best").alias("best"))


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest=sha256_of) -> DataFrame:
    """Group equal texts and pick the row that stays.

    Texts are equal when they match after deleting ASCII white space; a null
    text is an empty one. Of equal texts the row with the longest original
    text stays, then the one with the smallest identifier, a null identifier
    last; of rows that repeat in every way one stays. Returns a row for every
    input row: ``doc_id, keep_id, group_size, kept, text_sha256, locator``.
    An empty table gives an empty result.

    ``digest`` maps a normalised text to its state key. Should texts that
    differ ever share one, the full comparison finds and separates them.
    """
    spark = docs.sparkSession
    texts = in_files(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), locator().alias("locator"))
    folder = scratch_path(spark, "fingerprints")
    plain = normalised(F.col("text"))
    texts.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
        sha256_of(plain).alias("text_sha256"),
        digest(plain).alias("digest"),
        "locator",
    ).write.parquet(folder)
    prints = spark.read.parquet(folder)
    index = scratch_path(spark, "digests")
    update_index(spark, folder, index, scratch_path(spark, "digest-state"))
    entries = read_index(spark, index) if not prints.isEmpty() else None
    if entries is None:
        return _result(prints.withColumns({"group_size": F.lit(0).cast("long"), "best": F.lit(None)}), empty=True)

    hits = prints.join(entries.where("group_size > 1").select("digest"), "digest", "left_semi")
    contents = (
        texts.join(hits.select("digest", "locator", "doc_id", "length").withColumnRenamed("doc_id", "id"), "locator")
        .select("digest", normalised(F.col("text")).alias("content"), "locator", "id", "length")
    )
    variants = contents.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n"))
    clashes = variants.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    clashes = write_scratch_table(clashes, "digest-clashes")
    whole = prints.join(entries, "digest")
    if clashes.isEmpty():
        return _result(whole)
    apart = contents.join(clashes, "digest", "left_semi")
    best = apart.groupBy("digest", "content").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("length", (-F.col("id")).alias("order"), "locator")).alias("best"),
    )
    apart = apart.join(best, ["digest", "content"]).select("locator", "group_size", "best")
    rest = whole.join(clashes, "digest", "left_anti")
    return _result(rest).union(_result(prints.join(apart, "locator")))


def _result(rows: DataFrame, empty: bool = False) -> DataFrame:
    keep = F.lit(None).cast("long") if empty else -F.col("best.order")
    kept = F.lit(False) if empty else F.col("best.locator") == F.col("locator")
    return rows.select(
        "doc_id", keep.alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256", "locator"
    )


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows that stay, with all their columns."""
    docs = in_files(docs)
    kept = exact_copies(docs, doc_id, text).where("kept").select(F.col("locator").alias("_kept_at"))
    return docs.withColumn("_at", locator()).join(kept, F.col("_at") == F.col("_kept_at"), "left_semi").drop("_at")
