"""Column expressions that read wiki markup.

A title is ``<title>`` followed by the shortest non-empty run that is
followed by ``</title>``; a link is every shortest ``[[...]]`` span, left to
right and not overlapping. Neither crosses a line terminator (CR, LF,
U+0085, U+2028, U+2029), which is exactly what ``.`` means in Java regular
expressions. Cleaning removes every ``[[`` and then every ``]]`` from a span
and drops empty results; nothing else is touched, so labels, sections, case
and spacing stay part of the target.

The patterns are passed as literals so that no SQL string parsing can eat
their backslashes. All of this runs in the JVM; no row enters Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title tag, case-sensitive, shortest non-empty content, group 1 is the title.
TITLE_PATTERN = "<title>(.+?)</title>"
# Shortest double-bracket span, brackets included.
LINK_PATTERN = r"\[\[.*?\]\]"
# Separators of the saved graph-state text format.
LINK_SEPARATOR = "@@@@@"
RANK_SEPARATOR = "#####"


def titles(line: Column) -> Column:
    """Every title on a line, in order of appearance."""
    return F.regexp_extract_all(line, F.lit(TITLE_PATTERN), F.lit(1))


def raw_links(line: Column) -> Column:
    """Every raw ``[[...]]`` span on a line, in order, brackets kept."""
    return F.regexp_extract_all(line, F.lit(LINK_PATTERN), F.lit(0))


def strip_brackets(span: Column) -> Column:
    """Remove every ``[[`` and then every ``]]`` from one span."""
    return F.replace(F.replace(span, F.lit("[["), F.lit("")), F.lit("]]"), F.lit(""))


def clean_links(spans: Column) -> Column:
    """Link targets of an array of raw spans: stripped, empty ones dropped."""
    return F.filter(F.transform(spans, strip_brackets), lambda s: s != F.lit(""))


def links(line: Column) -> Column:
    """The cleaned link list of a line, repeats kept, empty array when none."""
    return clean_links(raw_links(line))


def namespace_of(title: Column) -> Column:
    """Text before the first ':' of a title (``Category``, ``File``...), or '' when it has none."""
    return F.when(F.instr(title, ":") > 0, F.substring_index(title, ":", 1)).otherwise(F.lit(""))
