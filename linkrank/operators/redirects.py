"""Where redirects finally lead, found by following them in doubled steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.storage import write_scratch_table


def _double(steps: DataFrame) -> DataFrame:
    """Follow every step that ends at a redirect by that redirect's own step."""
    then = steps.select(F.col("title").alias("at"), F.col("next").alias("then"), F.col("hops").alias("more"), F.col("least").alias("other"))
    joined = steps.join(then, F.col("next") == F.col("at"), "left")
    return write_scratch_table(
        joined.select(
            "title",
            F.coalesce("then", "next").alias("next"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.least("least", "other").alias("least"),
            F.col("at").isNotNull().alias("open"),
        ),
        "redirects",
    )


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """``title, final_target, hops, loop`` for every title of ``redirect_id, title, target``.

    Of several redirects of a title, the greatest ``redirect_id`` counts. Each
    round doubles the distance that a title has been followed, so a chain of n
    redirects takes about log2(n) rounds. While finite chains are left, each
    round ends some; what remains afterwards runs in a loop. Such titles have no
    final target and no hops, but the loop's first title in code-point order.
    """
    last = redirects.groupBy("title").agg(F.max_by("target", "redirect_id").alias("next"))
    steps = write_scratch_table(last.select("title", "next", F.lit(1).cast("long").alias("hops"), F.col("title").alias("least")), "redirects")
    before = None
    while True:
        steps = _double(steps)
        still = steps.where("open").count()
        if still in (0, before):
            break
        before = still
    ended = steps.where("not open").select("title", F.col("next").alias("final_target"), "hops", F.lit(None).cast("string").alias("loop"))
    if not still:
        return ended
    # Once as many steps are taken as titles are left, every title stands in its loop and has seen all of the loop beyond.
    looping = steps.where("open").withColumn("hops", F.lit(0).cast("long"))
    taken = 1
    while taken < still:
        looping, taken = _double(looping), 2 * taken
    seen = looping.select(F.col("title").alias("at"), F.col("least").alias("loop"))
    loops = looping.join(seen, F.col("next") == F.col("at")).select(
        "title", F.lit(None).cast("string").alias("final_target"), F.lit(None).cast("long").alias("hops"), "loop"
    )
    return ended.union(loops)
