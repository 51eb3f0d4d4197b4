"""Report jobs compared with their DuckDB statements on the sample catalogue."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelens import expected_sql as S
from cinelens import queries as Q
from cinelens.operators import ranking
from cinelens.plans.reports import ranked_report
from cinelens.sources.catalog import Catalog
from tests.compare import assert_same

CASES = [
    (Q.word_frequency, S.WORD_FREQUENCY_IN_MOVIES, None),
    (Q.actor_credit_counts, S.ACTOR_CREDITS_ALL_TITLES, None),
    (Q.producer_credit_counts, S.PRODUCER_CREDITS_ALL_TITLES, None),
    (Q.director_credit_counts, S.DIRECTOR_CREDITS_ALL_TITLES, None),
    (Q.title_ratings, S.RATED_MOVIES, None),
    (Q.ranked_report, S.BOTTOM_15_SHORTS_BY_RATING, "place"),
    (Q.top_words_all_titles, S.TOP_30_WORDS_ALL_TITLES, "place"),
    (Q.top_actors_series, S.TOP_10_ACTORS_SERIES, "place"),
    (Q.top_actors_episodes, S.TOP_10_ACTORS_EPISODES, "place"),
    (Q.top_actors_movies, S.TOP_10_ACTORS_MOVIES, "place"),
    (Q.top_producers_all_titles, S.TOP_10_PRODUCERS_ALL_TITLES, "place"),
    (Q.top_directors_movies, S.TOP_10_DIRECTORS_MOVIES, "place"),
    (Q.top_rated_movies, S.TOP_10_RATED_MOVIES, "place"),
    (Q.lowest_rated_titles, S.BOTTOM_10_RATED_TITLES, "place"),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_root, job, sql, ordered):
    assert_same(job(spark, small_root), small_root, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_job_matches_sql_on_odd_rows(spark, odd_root, job, sql, ordered):
    assert_same(job(spark, odd_root), odd_root, sql, ordered)


def test_report_matrix_matches_sql(spark, small_root):
    assert_same(Q.report_matrix(spark, small_root), small_root, S.ALL_FIFTY_REPORTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_requests_match_sql(spark, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(Q.run_report_requests(spark, root), root, S.STORED_REQUEST_REPORTS)


def test_long_report_arrives_in_order_and_is_lazy(spark):
    rows = [(f"t{i:06}", "movie", f"word{i} shared{i % 7}") for i in range(20_000)]
    catalog = Catalog.from_frames(spark, titles=spark.createDataFrame(rows, "title_id string, title_type string, title string"))
    spark.sparkContext.setJobGroup("long-report", "building it")
    report = ranked_report(catalog, "movies", "words", "asc", 20_000)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("long-report")
    places = [r.place for r in report.collect()]
    assert places == list(range(1, 20_001))


@pytest.mark.parametrize("limit", [5, 10_000])
def test_cut_arrives_in_order_by_either_method(spark, monkeypatch, limit):
    monkeypatch.setattr(ranking, "TOP_K_LIMIT", limit)
    numbers = spark.range(5_000).select((F.col("id") * 7919 % 5_003).alias("x"))
    got = [tuple(r) for r in ranking.top_n(numbers, [F.desc("x")], 3_000).select("place", "x").collect()]
    values = sorted((i * 7919 % 5_003 for i in range(5_000)), reverse=True)
    assert got == list(enumerate(values[:3_000], 1))
