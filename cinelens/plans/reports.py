"""Ranked reports: any scope x analysis x direction, cut to n rows.

A report orders the rows of one analysis by its measure (descending by default: NaN
first, nulls last; ascending: nulls first, NaN last), breaks remaining ties by votes and
then by the label, ascending with nulls first, and keeps the first n rows numbered from 1.
The default n is 30 for words and 10 for the other analyses; an n below 1 means the
default. Report rows are (place, measure as double, votes, label); votes is null except
for ratings.

``report_matrix`` and ``run_report_requests`` produce many reports in one job: the base
rows of every scope and analysis are built together, tagged with each requested
direction, and cut per group with a window whose row limit Spark applies on each
partition before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.functions.scopes import (
    ANALYSES, ANALYSIS_CODES, ROLE_OF_ANALYSIS, SCOPE_CODES, SCOPES, check_analysis, check_scope,
)
from cinelens.operators.ranking import group_limit_threshold, measure_order, number_sorted, tie_order, \
    top_n, top_n_per_group
from cinelens.plans import analyses as A
from cinelens.sources.catalog import Catalog

# Valid requests up to this number are broadcast to the ranked rows; more use a shuffle join.
MAX_BROADCAST_REQUESTS = 100_000
# Rows of one request written by one task at most.
WRITE_CHUNK_ROWS = 1_000_000

DEFAULT_N = {"words": 30, "actors": 10, "producers": 10, "directors": 10, "ratings": 10}
DIRECTIONS = ("desc", "asc")
REPORT_COLUMNS = ["place", "measure", "votes", "label"]


def default_n(analysis: str, n: int | None) -> int:
    """The row count of a report: ``n``, or the analysis default when absent or below 1."""
    return DEFAULT_N[check_analysis(analysis)] if n is None or n < 1 else int(n)


def check_direction(direction: str) -> bool:
    """True for ascending; raises on anything but 'asc' or 'desc'."""
    if direction not in DIRECTIONS:
        raise ValueError(f"unknown direction {direction!r}; expected 'desc' or 'asc'")
    return direction == "asc"


def report_rows(catalog: Catalog, scope: str, analysis: str) -> DataFrame:
    """Unranked report rows (measure, votes, label) of one scope and analysis."""
    check_scope(scope)
    check_analysis(analysis)
    if analysis == "words":
        base = A.word_frequency(catalog.titles, scope)
        return base.select(F.col("frequency").cast("double").alias("measure"),
                           F.lit(None).cast("int").alias("votes"), F.col("word").alias("label"))
    if analysis == "ratings":
        base = A.title_ratings(catalog.titles, catalog.ratings, scope)
        return base.select(F.col("rating").cast("double").alias("measure"), "votes",
                           F.col("title").alias("label"))
    base = A.credit_counts(catalog.titles, catalog.credits, catalog.people, ROLE_OF_ANALYSIS[analysis], scope)
    return base.select(F.col("credit_count").cast("double").alias("measure"),
                       F.lit(None).cast("int").alias("votes"), F.col("person_name").alias("label"))


def report_order(ascending: bool) -> list[Column]:
    return [measure_order("measure", ascending), *tie_order(["votes", "label"])]


def ranked_report(catalog: Catalog, scope: str, analysis: str, direction: str = "desc",
                  n: int | None = None) -> DataFrame:
    """One ranked report: (place, measure, votes, label), at most n rows."""
    ascending = check_direction(direction)
    rows = report_rows(catalog, scope, analysis)
    return top_n(rows, report_order(ascending), default_n(analysis, n)).select(*REPORT_COLUMNS)


def all_report_rows(catalog: Catalog) -> DataFrame:
    """(scope, analysis, measure, votes, label) for every scope and analysis, from one scan per table."""
    words = A.word_frequency_by_scope(catalog.titles).select(
        "scope", F.lit("words").alias("analysis"), F.col("frequency").cast("double").alias("measure"),
        F.lit(None).cast("int").alias("votes"), F.col("word").alias("label"))
    analysis_of_role = F.create_map(*[x for a, r in ROLE_OF_ANALYSIS.items() for x in (F.lit(r), F.lit(a))])
    people = A.credit_counts_by_role_and_scope(catalog.titles, catalog.credits, catalog.people).select(
        "scope", analysis_of_role[F.col("role")].alias("analysis"),
        F.col("credit_count").cast("double").alias("measure"),
        F.lit(None).cast("int").alias("votes"), F.col("person_name").alias("label"))
    ratings = A.title_ratings_by_scope(catalog.titles, catalog.ratings).select(
        "scope", F.lit("ratings").alias("analysis"), F.col("rating").cast("double").alias("measure"),
        "votes", F.col("title").alias("label"))
    return words.unionByName(people).unionByName(ratings)


def directed_order() -> list[Column]:
    """One sort order serving both directions, chosen per row by its ``direction`` column.

    Descending: NaN, then numbers from the largest, then nulls. Ascending: nulls, then
    numbers from the smallest, then NaN. Ties: votes, then label, ascending, nulls first.
    """
    m = F.col("measure")
    asc = F.col("direction") == "asc"
    klass = (F.when(m.isNull(), F.when(asc, 0).otherwise(2))
              .when(F.isnan(m), F.when(asc, 2).otherwise(0))
              .otherwise(1))
    signed = F.when(asc, m).otherwise(-m)
    return [klass.asc(), signed.asc_nulls_first(), *tie_order(["votes", "label"])]


def rank_reports(rows: DataFrame, groups: list[str], cut: Column, max_n: int) -> DataFrame:
    """Number report rows within ``groups`` (which include ``direction``) and keep ``place <= cut``."""
    ranked = top_n_per_group(rows, groups, directed_order(), max_n)
    return ranked.where(F.col("place") <= cut)


def report_matrix(catalog: Catalog) -> DataFrame:
    """All fifty reports (5 scopes x 5 analyses x 2 directions) at their default sizes."""
    rows = all_report_rows(catalog).withColumn("direction", F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])))
    cut = F.when(F.col("analysis") == "words", DEFAULT_N["words"]).otherwise(DEFAULT_N["ratings"])
    ranked = rank_reports(rows, ["scope", "analysis", "direction"], cut, max(DEFAULT_N.values()))
    return ranked.select("scope", "analysis", "direction", *REPORT_COLUMNS)


def write_report_matrix(catalog: Catalog, path: str) -> DataFrame:
    """Write the fifty reports to one new table (partitioned by scope and analysis) and return it."""
    report_matrix(catalog).write.mode("errorifexists").partitionBy("scope", "analysis").parquet(path)
    out = catalog.spark.read.parquet(path)
    return out.select("scope", "analysis", "direction", *REPORT_COLUMNS)


_INT32 = "^-?[0-9]+\\z"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate stored requests: (request_id, scope, analysis, direction, n, reason).

    Codes compare exactly. ``reason`` is null for a valid request, else 'scope',
    'analysis' or 'show_num' (not an optional minus and digits fitting 32 bits).
    """
    scope_map = F.create_map(*[x for k, v in SCOPE_CODES.items() for x in (F.lit(k), F.lit(v))])
    analysis_map = F.create_map(*[x for k, v in ANALYSIS_CODES.items() for x in (F.lit(k), F.lit(v))])
    scope = F.when(F.col("scope").isNotNull(), scope_map[F.col("scope")])
    analysis = F.when(F.col("analysis").isNotNull(), analysis_map[F.col("analysis")])
    num = F.col("show_num")
    parsed_n = F.when(num.rlike(_INT32), F.expr("try_cast(show_num AS INT)"))
    bad_n = num.isNotNull() & parsed_n.isNull()
    reason = (F.when(scope.isNull(), "scope").when(analysis.isNull(), "analysis")
               .when(bad_n, "show_num"))
    default = F.when(analysis == "words", DEFAULT_N["words"]).otherwise(DEFAULT_N["ratings"])
    n = F.when(parsed_n.isNull() | (parsed_n < 1), default).otherwise(parsed_n)
    direction = F.when(F.col("order_flag").eqNullSafe("a"), "asc").otherwise("desc")
    return requests.select("request_id", scope.alias("scope"), analysis.alias("analysis"),
                           direction.alias("direction"), n.cast("int").alias("n"), reason.alias("reason"),
                           F.col("scope").alias("scope_code"), F.col("analysis").alias("analysis_code"),
                           "show_num", "order_flag")


def _group_in(groups: list[str], values: list[tuple]) -> Column:
    """Rows whose group columns equal one of ``values`` (at most 50 report groups)."""
    cond = F.lit(False)
    for v in values:
        match = F.lit(True)
        for g, x in zip(groups, v):
            match = match & (F.col(g) == x)
        cond = cond | match
    return cond


def request_reports(catalog: Catalog, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reports, rejected) for stored requests, every valid one served by the same job.

    The largest cut per report group (at most 50 rows) is brought to the driver to choose the
    ranking method: groups with usual cuts use the per-group top-k window, and only groups
    where some request wants more rows than that are numbered after a full sort.
    """
    parsed = parse_requests(requests)
    valid = parsed.where(F.col("reason").isNull()).select("request_id", "scope", "analysis", "direction", "n")
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "request_id", F.col("scope_code").alias("scope"), F.col("analysis_code").alias("analysis"),
        "show_num", "order_flag", "reason")
    groups = ["scope", "analysis", "direction"]
    # Per group, the largest cut any request asks for; only this small table reaches the driver.
    cuts = valid.groupBy(*groups).agg(F.max("n").alias("cut"), F.count(F.lit(1)).alias("requests")).collect()
    limit = group_limit_threshold(catalog.spark)
    small = [(r.scope, r.analysis, r.direction) for r in cuts if r.cut <= limit]
    large = [(r.scope, r.analysis, r.direction) for r in cuts if r.cut > limit]
    max_small = max([r.cut for r in cuts if r.cut <= limit], default=0)
    rows = (all_report_rows(catalog)
            .withColumn("direction", F.explode(F.array(*[F.lit(d) for d in DIRECTIONS]))))
    ranked = None
    if small:
        part = top_n_per_group(rows.where(_group_in(groups, small)), groups, directed_order(), max_small)
        ranked = part
    if large:
        part = number_sorted(rows.where(_group_in(groups, large)), groups, directed_order())
        ranked = part if ranked is None else ranked.unionByName(part)
    if ranked is None:
        empty = valid.select("request_id", F.lit(1).alias("place"), F.lit(0.0).alias("measure"),
                             F.lit(None).cast("int").alias("votes"), F.lit(None).cast("string").alias("label"))
        return empty.where(F.lit(False)), rejected
    keyed = valid.select("request_id", "n", *[F.col(g).alias(f"_{g}") for g in groups])
    # Requests are usually few; broadcast them only when their number is checked small.
    if sum(r.requests for r in cuts) <= MAX_BROADCAST_REQUESTS:
        keyed = F.broadcast(keyed)
    cond = [F.col(g) == F.col(f"_{g}") for g in groups]
    reports = (ranked.join(keyed, cond)
               .where(F.col("place") <= F.col("n"))
               .select("request_id", "place", "measure", "votes", "label"))
    return reports, rejected


def run_report_requests(catalog: Catalog, requests: DataFrame, out_dir: str) -> DataFrame:
    """Serve all stored requests in one run; reports go under their request id, rejects aside.

    Writes ``out_dir/reports`` (partitioned by request_id) and ``out_dir/rejected``, which
    must not exist yet, and returns the written reports.
    """
    reports, rejected = request_reports(catalog, requests)
    reports_path = os.path.join(out_dir, "reports")
    # Chunks of a million places keep each request's rows in few files, while a very long
    # report still spreads over several tasks.
    chunk = F.floor((F.col("place") - 1) / WRITE_CHUNK_ROWS)
    (reports.repartition("request_id", chunk)
     .write.mode("errorifexists").partitionBy("request_id").parquet(reports_path))
    rejected.write.mode("errorifexists").parquet(os.path.join(out_dir, "rejected"))
    out = catalog.spark.read.parquet(reports_path)
    return out.select(F.col("request_id").cast("long"), "place", "measure", "votes", "label")


# The catalogue's documented reports, with their own column names.

def top_words(titles: DataFrame, scope: str = "all", n: int = 30) -> DataFrame:
    """(place, frequency, word): the n most frequent title words, ties by word."""
    base = A.word_frequency(titles, scope)
    return top_n(base, [F.col("frequency").desc(), F.col("word").asc_nulls_first()], n) \
        .select("place", "frequency", "word")


def top_people(catalog: Catalog, role: str, scope: str, n: int = 10) -> DataFrame:
    """(place, credit_count, person_name): the n people with most credits of a role in scope."""
    base = A.credit_counts(catalog.titles, catalog.credits, catalog.people, role, scope, with_id=True)
    order = [F.col("credit_count").desc(), F.col("person_name").asc_nulls_first(), F.col("person_id").asc()]
    return top_n(base, order, n).select("place", "credit_count", "person_name")


def rated_titles(titles: DataFrame, ratings: DataFrame, scope: str = "all", n: int = 10,
                 ascending: bool = False) -> DataFrame:
    """(place, rating, votes, title): the top or bottom n of the rating report."""
    base = A.title_ratings(titles, ratings, scope)
    order = [measure_order("rating", ascending), *tie_order(["votes", "title"])]
    return top_n(base, order, n).select("place", "rating", "votes", "title")


__all__ = [
    "SCOPES", "ANALYSES", "DIRECTIONS", "ranked_report", "report_matrix", "write_report_matrix",
    "parse_requests", "request_reports", "run_report_requests", "top_words", "top_people",
    "rated_titles", "report_rows", "all_report_rows",
]
