"""The operators bound to a folder of tables: documents, labels, pages, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    byte_bpe,
    domain_scores,
    exact_copies,
    lexical_search,
    licence_scan,
    main_text,
    mixing,
    near_copies,
    quality_rules,
    toxicity,
    warc_bundles,
    whitening,
)

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it, so that repeated texts train once."""
    return exact_copies.exact_copies(_table(spark, folder, "documents")).drop("locator")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 90% of their three-word sequences."""
    return near_copies.near_copies(_table(spark, folder, "documents"), n=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to enter a corpus in which small sources weigh more."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), {"source": 0.8, "lang": 0.9})
    return mixed.select(
        "doc_id",
        F.col("mix_source").alias("source"),
        F.col("mix_lang").alias("lang"),
        F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("n_tokens"),
        "probability",
        "drawn",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text they spell."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, ranks_path(), decoded="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice found in a document, to honour its terms."""
    return licence_scan.scan(_table(spark, folder, "documents"), licence_scan.known_licences(spark))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return quality_rules.apply_rules(_table(spark, folder, "documents"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.main_text(_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page after a round trip through WARC bundles, equal payloads stored once."""
    index = warc_bundles.write_bundles(_table(spark, folder, "pages"), warc_bundles.shared_folder(spark))
    return warc_bundles.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def domain_fit(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to the texts labelled good than to the whole corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    marked = docs.join(good, "doc_id", "left")
    return domain_scores.score(docs, domain_scores.train(marked))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find test material in the corpus."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's 32 strongest uncorrelated components, a row each, to compare texts by them."""
    whitened = whitening.whiten(_table(spark, folder, "embeddings"), k=32)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return whitened.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"),
        "identity_error",
    )
