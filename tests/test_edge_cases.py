"""Ranked reports on a small hand-made catalogue with odd rows.

The rows are made up for the test: namesakes, a person id with two names, a repeated
title row, credits for an unknown person and an unknown title, a null title, a null
type, an off-list type spelling, tied ratings and a null rating.
"""

from __future__ import annotations

import pytest

from cinelens.plans.reports import ranked_report
from cinelens.sources.catalog import Catalog
from cinelens.sources.schemas import CREDITS, PEOPLE, RATINGS, TITLES


@pytest.fixture(scope="module")
def catalog(spark):
    titles = [("t1", "movie", "The Red  Door"), ("t2", "movie", "the door, the key "), ("t3", "tvSeries", "Red"),
              ("t4", "tvEpisode", "Pilot"), ("t5", "short", None), ("t6", None, "Key"), ("t7", "Movie", "Twin"),
              ("t7", "Movie", "Twin")]
    people = [("n1", "Ash"), ("n2", "Ash"), ("n3", "Bo"), ("n4", "Cyd"), ("n4", "Cy"), ("n5", "Dee")]
    credits = [("t1", 1, "n1", "actor", None, None), ("t1", 2, "n1", "actor", None, None),
               ("t2", 1, "n1", "actor", None, None), ("t2", 2, "n2", "actor", None, None),
               ("t1", 3, "n3", "actress", None, None), ("t1", 4, "n9", "actor", None, None),
               ("t9", 1, "n1", "actor", None, None), ("t3", 1, "n2", "actor", None, None),
               ("t4", 1, "n4", "director", None, None), ("t7", 1, "n3", "producer", None, None),
               ("t5", 1, "n3", None, None, None)]
    ratings = [("t1", 8.5, 100), ("t2", 8.5, 5), ("t3", None, 7), ("t4", 6.0, 40), ("t9", 10.0, 1)]
    return Catalog.from_frames(
        spark,
        titles=spark.createDataFrame(titles, TITLES), people=spark.createDataFrame(people, PEOPLE),
        credits=spark.createDataFrame(credits, CREDITS), ratings=spark.createDataFrame(ratings, RATINGS))


CASES = [
    ("movies", "words", "desc", 30, [(3.0, None, "the"), (1.0, None, ""), (1.0, None, "door"),
                                     (1.0, None, "door,"), (1.0, None, "key"), (1.0, None, "red")]),
    ("shorts", "words", "desc", 30, []),
    ("movies", "actors", "desc", 10, [(3.0, None, "Ash"), (1.0, None, "Ash")]),
    ("series", "actors", "desc", 10, [(1.0, None, "Ash")]),
    ("episodes", "actors", "desc", 10, []),
    ("episodes", "directors", "desc", 10, [(2.0, None, "Cy")]),
    ("all", "producers", "desc", 10, [(2.0, None, "Bo")]),
    ("movies", "ratings", "desc", 1, [(8.5, 5, "the door, the key ")]),
    ("all", "ratings", "asc", 2, [(None, 7, "Red"), (6.0, 40, "Pilot")]),
]


@pytest.mark.parametrize("scope,analysis,direction,n,expected", CASES,
                         ids=[f"{c[0]}-{c[1]}-{c[2]}-{c[3]}" for c in CASES])
def test_report_rows(catalog, scope, analysis, direction, n, expected):
    rows = ranked_report(catalog, scope, analysis, direction, n).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(1, len(expected) + 1))
    assert [(r.measure, r.votes, r.label) for r in rows] == expected


def test_default_row_counts(catalog):
    assert ranked_report(catalog, "all", "words", "desc", None).count() == 8
    assert ranked_report(catalog, "all", "words", "desc", 0).count() == 8
    assert ranked_report(catalog, "all", "ratings", "desc", -5).count() == 4


@pytest.mark.parametrize("scope,analysis,direction", [("film", "words", "desc"), ("all", "cast", "desc"),
                                                      ("all", "words", "up")])
def test_unknown_parameters_are_errors(catalog, scope, analysis, direction):
    with pytest.raises(ValueError):
        ranked_report(catalog, scope, analysis, direction)
