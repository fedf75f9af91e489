"""Rows that all operators must cope with; every text is made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and a clashing column."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog.", "en", "a", "x"),
        (2, "The quick  brown fox jumps over the lazy dog.\n", "en", "a", "x"),
        (3, None, "en", "a", "x"),
        (4, "", None, "b", None),
        (5, " \t\n", "de", None, "x"),
        (6, "wort " * 200_000 + "ende", "de", "b", "x"),
        (7, "it's 12 o'clock, we'll 漢字 😀 see\r\n\r\n  you", "en", "b", "x"),
        (8, "same row", "en", "b", "x"),
        (8, "same row", "en", "b", "x"),
        (None, "no identifier here", None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
