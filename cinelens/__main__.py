"""Run one ranked report from the command line.

    python -m cinelens ROOT SCOPE ANALYSIS [N] [ORDER] [--format tsv]
    python -m cinelens /data/catalogue m c 10 d

SCOPE is a (all), f (series), e (episodes), m (movies) or s (shorts); ANALYSIS is w (title
words), c (actors), p (producers), d (directors) or r (ratings); N is the number of rows
(default 30 for words, 10 otherwise; below 1 means the default); ORDER is a for ascending,
anything else descending. With ``--format tsv`` ROOT holds the tab-separated source files. Unknown codes and a non-integer N are errors. Values are shown
whole, not shortened.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cinelens.functions.scopes import ANALYSIS_CODES, SCOPE_CODES
from cinelens.plans.reports import default_n, ranked_report
from cinelens.sources.catalog import load_catalog


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cinelens", description="Show one ranked catalogue report.")
    parser.add_argument("root", help="folder holding the titles, people, credits and ratings tables")
    parser.add_argument("scope", choices=sorted(SCOPE_CODES), help="a, f, e, m or s")
    parser.add_argument("analysis", choices=sorted(ANALYSIS_CODES), help="w, c, p, d or r")
    parser.add_argument("n", nargs="?", type=int, default=None, help="rows to show")
    parser.add_argument("order", nargs="?", default="d", help="a for ascending, else descending")
    parser.add_argument("--format", choices=["parquet", "tsv"], default="parquet", help="how the tables are stored")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    scope, analysis = SCOPE_CODES[args.scope], ANALYSIS_CODES[args.analysis]
    direction = "asc" if args.order == "a" else "desc"
    n = default_n(analysis, args.n)
    spark = SparkSession.builder.appName("cinelens-report").getOrCreate()
    report = ranked_report(load_catalog(spark, args.root, args.format), scope, analysis, direction, n)
    report.show(n, truncate=False)


if __name__ == "__main__":
    main()
