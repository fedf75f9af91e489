"""Clean, de-duplicate, mix and tokenize a text corpus in five stages.

Every stage reads all that the one before it kept, as a Parquet table under
the session's shared checkpoint folder, so a run that loses executors resumes
from whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import byte_bpe, exact_copies, mixing, near_copies, toxicity
from linkrank.llm.queries import ranks_path
from linkrank.storage import write_scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs, labels), name="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80% of its five-word sequences."""
    return near_copies.one_of_each(docs, n=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that large sources no longer dominate the corpus; columns of any name stay as they are."""
    whole = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("_row"))
    return mixing.mix_sources(whole, {"source": 0.8}).where("drawn").select("_row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and check that its ids decode to the same bytes."""
    coded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks_path(), decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n = (F.octet_length("token_ids") / 4).cast("long")
    return coded.select("doc_id", "lang", "source", n.alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the folder's documents; returns the tokenized corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
