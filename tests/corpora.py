"""Small corpora that tests build from lines."""


def corpus_of(spark, lines):
    """A corpus from a list of lines (``None`` allowed), numbered from 0."""
    from linkrank.operators.lines import as_corpus

    rows = [(i, line) for i, line in enumerate(lines)]
    return as_corpus(spark.createDataFrame(rows, "line_no long, line string"))
