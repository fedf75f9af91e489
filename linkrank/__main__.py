"""Command-line ranking job: ``linkrank/__main__.py <inputs> <out>`` under spark-submit.

``inputs`` is a comma-separated list of dump files, folders or globs (plain,
``.gz`` or ``.bz2``). The sorted ranking is written to ``<out>/sorted`` as
``page<TAB>rank`` lines whose part files, read in name order, run from the
highest rank down. With ``--page-dump``, the inputs hold ``<page>`` elements that may
span many lines; they are first written to ``<out>/pages``, a page per line, so
that all of a page's links count. With ``--state``, every completed round is saved under
that folder and a rerun with the same arguments continues after the last
saved round. With ``--from-state``, the inputs are saved graph-state text
files (``page<TAB>links#####rank``): their ranks are run for ``--rounds``
more rounds, unreadable lines go to ``<out>/quarantine`` with their reason,
and the ranking to ``<out>/sorted``. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkrank.operators.rank import BASE, DAMPING, ROUNDS
from linkrank.plans import jobs as J
from linkrank.sources.page_dump import import_pages
from linkrank.sources.state import read_state_files, write_ranking
from linkrank.sources.text import dump_corpus, split_paths
from linkrank.storage import require_absent


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="comma-separated dump files, folders or globs")
    parser.add_argument("out", help="output folder; the ranking goes to <out>/sorted")
    parser.add_argument("--rounds", type=int, default=ROUNDS)
    parser.add_argument("--damping", type=float, default=DAMPING)
    parser.add_argument("--base", type=float, default=BASE)
    parser.add_argument("--partitions", type=int, default=None, help="partitions of the ranking state")
    parser.add_argument("--state", default=None, help="folder for resumable round state")
    parser.add_argument("--keep-rounds", action="store_true", help="with --state, keep every saved round")
    parser.add_argument("--single-file", action="store_true", help="one output file, for small rankings")
    parser.add_argument("--page-dump", action="store_true", help="inputs hold <page> elements over many lines")
    parser.add_argument("--from-state", action="store_true", help="inputs are saved graph-state text files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    options = dict(rounds=args.rounds, damping=args.damping, base=args.base, partitions=args.partitions)
    out = args.out.rstrip("/")
    require_absent(spark, f"{out}/sorted")
    if args.from_state:
        lines = read_state_files(spark, split_paths(args.inputs))
        J.resume_ranking(lines, f"{out}/sorted", f"{out}/quarantine", **options)
        return
    inputs = args.inputs
    if args.page_dump:
        import_pages(spark, inputs, f"{out}/pages")
        inputs = f"{out}/pages"
    if args.state:
        ranking = J.rank_resumable(
            dump_corpus(spark, inputs), args.state, unique_lines=True, keep_rounds=args.keep_rounds, **options
        )
    else:
        ranking = J.rank_dump(spark, inputs, **options)
    write_ranking(ranking, f"{out}/sorted", single_file=args.single_file, in_order=True)


if __name__ == "__main__":
    main()
