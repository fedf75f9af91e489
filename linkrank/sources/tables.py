"""Line tables, read with fixed schemas.

``wiki_lines`` holds one row per delivered line, ``rank_state_lines`` one
row per line of a saved graph state, ``corpus_files`` the manifest of the dump
directory, ``wiki_redirects`` the titles that lead on to another one and
``search_queries`` what readers searched for. Tables are Parquet files named ``<name>.parquet`` under
a folder given by the caller; the schema is always stated, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.lines import as_corpus

SCHEMAS = {
    "wiki_lines": "line_no BIGINT, file_id BIGINT, line STRING, fetched_at TIMESTAMP_NTZ",
    "rank_state_lines": "line_no BIGINT, part_file STRING, line STRING",
    "corpus_files": (
        "file_id BIGINT, path STRING, codec STRING, line_ending STRING, "
        "has_bom BOOLEAN, delivered_at TIMESTAMP_NTZ"
    ),
    "wiki_redirects": "redirect_id BIGINT, title STRING, target STRING",
    "search_queries": "query_id BIGINT, query STRING, asked_at TIMESTAMP_NTZ",
    "part": "p_partkey BIGINT, p_name STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def wiki_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The line table as a corpus: NULL lines read as empty strings."""
    return as_corpus(read_table(spark, folder, "wiki_lines"))
