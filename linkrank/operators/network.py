"""How pages lie in the link network: distance, communities, core and triangles.

All operators take an :class:`~linkrank.operators.iterate.IndexedGraph`. Where
direction does not matter, two different pages are neighbours if a link leads
from either to the other. Iterative operators write each round's result, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.ordering import number_rows
from linkrank.operators.iterate import IndexedGraph
from linkrank.storage import materialize, scratch_path, write_scratch_table


def clicks_from(ig: IndexedGraph, start: str) -> DataFrame:
    """``page, clicks``: the fewest links to follow from page ``start``, NULL where none lead.

    A breadth-first search: each round follows the links of the pages found in
    the round before, and adds what they newly reach to a growing table.
    """
    spark = ig.pages.sparkSession
    root = scratch_path(spark, "clicks")
    newest = ig.pages.where(F.col("page") == start).select("pid")
    for clicks in count():
        newest.write.parquet(f"{root}/clicks={clicks}")
        newest = spark.read.schema("pid long").parquet(f"{root}/clicks={clicks}")
        reached = spark.read.schema("pid long, clicks int").parquet(root)
        if newest.isEmpty():
            return ig.pages.join(reached, "pid", "left").select("page", "clicks")
        linked = ig.edges.join(newest, F.col("src") == F.col("pid"), "left_semi")
        linked = write_scratch_table(linked.select(F.col("dst").alias("pid")).distinct(), "linked")
        # The linked pages are the smaller side, so the table of reached pages is only scanned.
        seen = reached.join(linked, "pid", "left_semi").select("pid")
        newest = linked.join(seen, "pid", "left_anti")


def neighbours(ig: IndexedGraph) -> DataFrame:
    """Every pair of neighbours in both orders, once: ``src, dst``, partitioned by ``src``."""
    links = ig.edges.where("src <> dst")
    both = links.select("src", "dst").union(links.select("dst", "src")).distinct()
    return materialize(both.repartition(ig.partitions, "src"), ig.partitions)


def link_communities(ig: IndexedGraph, rounds: int = 10) -> DataFrame:
    """``page, community, pages``: groups of pages that link mostly among themselves.

    Pages start with their own title as label. In every round all take the
    label that most of their neighbours had; of equally frequent ones they keep
    their own, or else take the first title in code-point order.
    """
    n = ig.partitions
    titles = write_scratch_table(number_rows(ig.pages.select("pid", "page"), [F.asc("page")], "label"), "titles")
    near = neighbours(ig)
    labels = materialize(titles.select("pid", "label").repartition(n, "pid"), n)
    for _ in range(rounds):
        sent = near.join(labels.hint("shuffle_hash"), F.col("src") == F.col("pid"))
        votes = sent.groupBy("dst", F.col("label").alias("given")).agg(F.count(F.lit(1)).alias("n"))
        # Labels number the titles in order, so the greatest negative one is the first title.
        compared = votes.join(labels.hint("shuffle_hash"), F.col("dst") == F.col("pid"))
        best = compared.groupBy("dst").agg(F.max(F.struct("n", F.col("given") == F.col("label"), (-F.col("given")).alias("first"))).alias("best"))
        best = best.select("dst", (-F.col("best")["first"]).alias("chosen"))
        taken = labels.join(best, F.col("pid") == F.col("dst"), "left")
        labels = materialize(taken.select("pid", F.coalesce("chosen", "label").alias("label")), n)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("pages"))
    named = sizes.join(titles.select("label", F.col("page").alias("community")), "label")
    return labels.join(named, "label").join(ig.pages.select("pid", "page"), "pid").select("page", "community", "pages")


def page_core_depth(ig: IndexedGraph) -> DataFrame:
    """``page, neighbours, core``: the densest part of the network that a page belongs to.

    A page has core k if it belongs to a set of pages that each have k
    neighbours in the set. Cores start at the number of neighbours. In each
    round, a page's core falls to the greatest k for which k neighbours have at
    least k; what no longer falls is the answer. Neighbours' values are counted
    before they are put in order, so a hub is no long list.
    """
    n = ig.partitions
    near = neighbours(ig)
    degrees = near.groupBy("src").agg(F.count(F.lit(1)).alias("neighbours"))
    start = ig.pages.select("pid").join(degrees, F.col("pid") == F.col("src"), "left")
    start = start.select("pid", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"))
    cores = materialize(start.select("*", F.col("neighbours").alias("core"), F.lit(True).alias("fell")), n)
    falling = Window.partitionBy("dst").orderBy(F.desc("value")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    while not cores.where("fell").isEmpty():
        sent = near.join(cores.hint("shuffle_hash"), F.col("src") == F.col("pid"))
        counts = sent.groupBy("dst", F.col("core").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        held = counts.select("dst", F.least("value", F.sum("n").over(falling)).alias("held")).groupBy("dst").agg(F.max("held").alias("held"))
        lower = F.least("core", F.coalesce("held", F.lit(0)))
        changed = cores.join(held.hint("shuffle_hash"), F.col("pid") == F.col("dst"), "left")
        cores = materialize(changed.select("pid", "neighbours", lower.alias("core"), (lower < F.col("core")).alias("fell")), n)
    return cores.join(ig.pages.select("pid", "page"), "pid").select("page", "neighbours", F.col("core").cast("int").alias("core"))


def page_triangles(ig: IndexedGraph) -> DataFrame:
    """``page, neighbours, triangles, clustering``: how many pairs of a page's neighbours are neighbours.

    Every pair of neighbours is kept at the page with fewer neighbours only.
    That page then has at most about the square root of all pairs, so pairing
    them up stays small even around a hub.
    """
    near = neighbours(ig)
    degrees = materialize(near.groupBy("src").agg(F.count(F.lit(1)).alias("n")), ig.partitions)
    first, second = (degrees.select(F.col("src").alias(end), F.struct("n", F.col("src").alias("id")).alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    rising = near.join(first, "src").join(second, "dst").where("a < b").select("a", "b")
    rising = write_scratch_table(rising, "rising-pairs")
    wedges = rising.join(rising.select("a", F.col("b").alias("c")), "a").where("b < c")
    closed = wedges.join(rising.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    corners = closed.select(F.explode(F.array("a.id", "b.id", "c.id")).alias("pid")).groupBy("pid").agg(F.count(F.lit(1)).alias("triangles"))
    counted = ig.pages.select("pid", "page").join(degrees.select(F.col("src").alias("pid"), "n"), "pid", "left").join(corners, "pid", "left")
    n, triangles = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "triangles"))
    share = F.when(n > 1, 2.0 * triangles / F.greatest(n * (n - 1), F.lit(1)))
    return counted.select("page", n.alias("neighbours"), triangles.alias("triangles"), share.alias("clustering"))


def _spread(ig: IndexedGraph, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Pass labels along ``edges`` until every page has the least one that reaches it.

    ``labels`` has ``pid, label, fresh``; a NULL label is greater than any.
    Only labels that changed are passed on.
    """
    while not labels.where("fresh").isEmpty():
        sent = edges.join(labels.where("fresh").hint("shuffle_hash"), F.col("src") == F.col("pid"))
        got = sent.groupBy("dst").agg(F.min("label").alias("got"))
        met = labels.join(got.hint("shuffle_hash"), F.col("pid") == F.col("dst"), "left")
        better = F.col("got").isNotNull() & (F.col("label").isNull() | (F.col("got") < F.col("label")))
        label = F.when(better, F.col("got")).otherwise(F.col("label"))
        labels = materialize(met.select("pid", label.alias("label"), better.alias("fresh")), ig.partitions)
    return labels


def strongly_connected(ig: IndexedGraph) -> DataFrame:
    """``page, component, pages``: groups of pages that can all reach each other; the first title names a group.

    Every page takes the first label among the pages that lead to it. Pages of
    one group always share a label, so links between labels are dropped. Those
    that lead back to their label's page form its group; the others go on with
    new labels. The first labels follow the number of links, which finds the
    core of the network at once; later ones are random, which cuts long chains
    into pieces. Pages without links in or out are groups of their own.
    """
    n = ig.partitions
    edges = materialize(ig.edges.where("src <> dst").distinct(), n)
    found = []
    for turn in count():
        ends = edges.select(F.col("src").alias("pid")).intersect(edges.select(F.col("dst").alias("pid")))
        left = materialize(ends.repartition(n, "pid"), n)
        if left.isEmpty():
            break
        inner = edges.join(left, F.col("src") == F.col("pid"), "left_semi").join(left, F.col("dst") == F.col("pid"), "left_semi")
        edges = materialize(inner.repartition(n, "src"), n)
        if turn:
            order = F.xxhash64("pid", F.lit(turn))
            ranked = left.select("pid", order.alias("order"))
        else:
            links = edges.groupBy("src").agg((-F.count(F.lit(1))).alias("order"))
            ranked = left.join(links, F.col("pid") == F.col("src"), "left").select("pid", F.coalesce("order", F.lit(0)).alias("order"))
        colours = _spread(ig, edges, materialize(ranked.select("pid", F.struct("order", "pid").alias("label"), F.lit(True).alias("fresh")), n))
        ends = colours.select("pid", F.col("label.pid").alias("colour"))
        inside = edges.join(ends.select(F.col("pid").alias("src"), "colour"), "src").join(
            ends.select(F.col("pid").alias("dst"), F.col("colour").alias("other")), "dst"
        ).where("colour = other").select("src", "dst")
        edges = materialize(inside.repartition(n, "src"), n)
        back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        own = F.col("pid") == F.col("colour")
        roots = materialize(ends.select("pid", F.when(own, F.col("colour")).alias("label"), own.alias("fresh")), n)
        groups = _spread(ig, materialize(back.repartition(n, "src"), n), roots).where("label is not null").select("pid", "label")
        found.append(groups)
        for end in ("src", "dst"):
            edges = edges.join(groups.select("pid"), F.col(end) == F.col("pid"), "left_anti")
        edges = materialize(edges.repartition(n, "src"), n)
    titles = ig.pages.select("pid", "page")
    grouped = titles.withColumn("label", F.col("pid"))
    if found:
        every = found[0]
        for groups in found[1:]:
            every = every.union(groups)
        grouped = titles.join(every, "pid", "left").withColumn("label", F.coalesce("label", "pid"))
    grouped = write_scratch_table(grouped, "components")
    named = grouped.groupBy("label").agg(F.min("page").alias("component"), F.count(F.lit(1)).alias("pages"))
    return grouped.join(named, "label").select("page", "component", "pages")
