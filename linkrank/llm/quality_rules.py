"""Quality rules whose cutoffs come with a guarantee on wrongly dropped texts.

A rule drops a text when one of its signals, a share between 0 and 1, reaches
a cutoff. Cutoffs stand on a fixed grid. For each language, labelled texts
tell how many good ones every cutoff would drop, and an exact binomial test
decides whether its true rate of false rejections is below the limit. The
error of all tests together is bounded by dividing it among them (Bonferroni),
so with the stated confidence no chosen cutoff breaks the limit in any
language. Languages with too few labels for that keep their texts.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.storage import write_scratch_table

_SPACES = r"[\x20\x09-\x0D]+"
SIGNALS = ("symbols", "capitals", "repeats", "lines")
#: Cutoffs are multiples of 1/GRID up to 1/2.
GRID = 50
MIN_WORDS = 50


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES), "")


def _windows(words: Column) -> Column:
    """A hash for every three words in a row."""
    return F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<long>"))


def _covered(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once."""

    def again(order: Column) -> Column:
        equal = lambda x, i: (x["h"] == F.get(order, i - 1)["h"]) | (x["h"] == F.get(order, i + 1)["h"])
        return F.array_sort(F.transform(F.filter(order, lambda x, i: F.coalesce(equal(x, i), F.lit(False))), lambda x: x["i"]))

    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(order, again)
    total = let(
        starts,
        lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0),
            lambda a, b: a + b,
        ),
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(F.lit(0))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules rest on, over whole texts; null counts as empty.

    Adds ``n_words``, ``word_chars`` (their code points), ``n_symbols``,
    ``n_capitals``, ``n_lines`` and ``n_dup_lines`` (lines with a word, and
    those equal to an earlier one) and ``n_repeat_words`` (words in three-word
    windows that the text holds more than once).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        _words(whole),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(_windows(w), _covered).cast("long").alias("n_repeat_words"),
        ),
    )
    per_line = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return (
        docs.withColumns({"_words": counts, "_lines": per_line})
        .withColumns(
            {
                **{c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")},
                **{c: F.col(f"_lines.{c}") for c in ("n_lines", "n_dup_lines")},
                "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )


def signal_shares() -> dict[str, Column]:
    share = lambda part, of: F.coalesce(F.col(part) / F.nullif(of, F.lit(0)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "repeats": share("n_repeat_words", "n_words"),
        "lines": share("n_dup_lines", "n_lines"),
    }


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Natural logarithm of the chance of at most ``k`` successes in ``n`` tries."""
    first = F.struct((n * F.log1p(F.lit(-p))).alias("term"), (n * F.log1p(F.lit(-p))).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * F.lit(p / (1 - p)))
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, first, add, lambda acc: acc["total"])


def safe_cutoffs(labelled: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """The best certified cutoff of each signal and stratum: ``stratum, signal, cutoff``.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the signals. ``limit``
    bounds the share of good texts that all rules together drop in a stratum,
    ``error`` the chance that any of them breaks its part of it. Of certified
    cutoffs the one that best separates bad texts from good ones wins, then
    the highest. Signals without a useful certified cutoff have no row.
    """
    each = labelled.select(
        "stratum", "good", F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in SIGNALS])).alias("x")
    ).select("stratum", "good", "x.*")
    bins = each.groupBy(
        "stratum", "signal", F.least(F.floor(F.col("value") * GRID), F.lit(GRID // 2)).alias("bin")
    ).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    steps = bins.select(
        "stratum", "signal", "good", "bad", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bin"))).alias("step")
    )
    above = steps.groupBy("stratum", "signal", "step").agg(F.sum("good").alias("lost"), F.sum("bad").alias("caught"))
    totals = above.where("step = 0").select("stratum", "signal", F.col("lost").alias("n_good"), F.col("caught").alias("n_bad"))
    strata = labelled.agg(F.count_distinct("stratum").alias("strata"))
    part = limit / len(SIGNALS)
    tested = (
        above.where("step > 0 and caught > 0")
        .join(totals, ["stratum", "signal"])
        .crossJoin(F.broadcast(strata))
        .where(F.col("lost") < F.col("n_good") * part)
        .where(
            log_binomial_tail(F.col("lost"), F.col("n_good"), part)
            <= F.log(F.lit(error / len(SIGNALS) / (GRID // 2)) / F.col("strata"))
        )
    )
    gain = F.col("caught") / F.col("n_bad") - F.col("lost") / F.col("n_good")
    best = F.max(F.struct(gain.alias("gain"), (F.col("step") / GRID).alias("cutoff"))).alias("best")
    return tested.groupBy("stratum", "signal").agg(best).where("best.gain > 0").select("stratum", "signal", "best.cutoff")


def apply_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge every document by the base rules and by the certified cutoffs of its language.

    ``docs`` has ``doc_id, text, lang``; ``labels`` has ``doc_id`` and ``good``
    (boolean, null ignored). The base rules fail a text of fewer than
    :data:`MIN_WORDS` words or with more than half its words in repeated
    windows; they need no labels. Returns a row for each document with its
    counts, ``base_failed`` and ``kept``. A null language is a stratum of its own.
    """
    counted = text_counts(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = write_scratch_table(counted.withColumns({"base_failed": failed} | signal_shares()), "text-counts")
    marks = labels.where("good is not null and doc_id is not null").select("doc_id", "good")
    cutoffs = safe_cutoffs(counted.where("not base_failed").join(marks, "doc_id"), limit, error)
    rules = cutoffs.groupBy("stratum").agg(
        *[F.max(F.when(F.col("signal") == s, F.col("cutoff"))).alias(f"{s}_cutoff") for s in SIGNALS]
    )
    reached = F.lit(False)
    for s in SIGNALS:
        reached = reached | F.coalesce(F.col(s) >= F.col(f"{s}_cutoff"), F.lit(False))
    judged = counted.join(write_scratch_table(rules, "cutoffs"), "stratum", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~reached)
