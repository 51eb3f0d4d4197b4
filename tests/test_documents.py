"""Nested title documents against a plain statement of their content."""

import json
import math
from collections import defaultdict

import pytest

from cinelens.plans.documents import title_documents, write_title_documents
from cinelens.sources.catalog import Catalog, load_catalog
from tests.conftest import data_root


def strings(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, list) and all(isinstance(v, str) for v in value) else None


def low(value):
    """Nulls before everything, NaN after every number."""
    return (0,) if value is None else (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def stated(catalog):
    types, names, people, best, credits = defaultdict(set), defaultdict(set), defaultdict(set), {}, defaultdict(set)
    for r in catalog.titles.collect():
        types[r.title_id].add(r.title_type)
        names[r.title_id].add(r.title)
    for r in catalog.people.collect():
        people[r.person_id].add(r.person_name)
    for r in catalog.ratings.collect():
        best[r.title_id] = max(best.get(r.title_id, (None, None)), (r.votes, r.rating), key=lambda v: (low(v[0]), low(v[1])))
    for r in catalog.credits.select("title_id", "ordering", "person_id", "category", "job", "characters").collect():
        credits[r.title_id].add(tuple(r)[1:])
    smallest = lambda values: min((v for v in values if v is not None), default=None)
    for i in types:
        votes, rating = best.get(i, (None, None))
        yield (i, smallest(types[i]), smallest(names[i]), repr(rating), votes, [
            (n, p, smallest(people.get(p, ())), c, None if job == "\\N" else job, strings(roles))
            for n, p, c, job, roles in sorted(credits[i], key=lambda r: [low(v) for v in r])])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_documents_hold_titles_whole(spark, scale, tmp_path):
    catalog = load_catalog(spark, data_root(scale))
    got = write_title_documents(catalog, str(tmp_path / "documents")).collect()
    plain = sorted((r.title_id, r.title_type, r.title, repr(r.rating), r.votes, [tuple(c) for c in r.credits]) for r in got)
    assert plain == sorted(stated(catalog))


def test_only_lists_of_strings_are_characters(spark):
    texts = ['["a", "b\\u00e9\\n"]', "[]", '["a", 1]', "[null]", '["a", null]', '{"a": 1}', '"a"', "\\N", '["a"', '["a"] x', "", None, "[[]]", "[ ]", '["\\""]', "[1]", "[true]",
             '["a"]]', '["a"]}', '["a"], 1', '["a"], "k": 1', '["a"]}, {"v": ["b"]', ' ["a"] ', '["\\x"]', "['a']"]
    credits = spark.createDataFrame([("t", i, f"p{i}", "actor", None, t) for i, t in enumerate(texts)],
                                    "title_id string, ordering int, person_id string, category string, job string, characters string")
    empty = {"titles": "title_id string, title_type string, title string", "people": "person_id string, person_name string",
             "ratings": "title_id string, rating float, votes int"}
    tables = {t: spark.createDataFrame([("t", None, "T")] if t == "titles" else [], s) for t, s in empty.items()}
    row = title_documents(Catalog.from_frames(spark, credits=credits, **tables)).first()
    assert [c.characters for c in row.credits] == [strings(t) for t in texts]
    assert row.rating is None


def test_title_with_a_very_large_cast(spark):
    credits = spark.range(200_000).selectExpr("'t' AS title_id", "int(id) AS ordering", "concat('p', id % 1000) AS person_id",
                                              "'actor' AS category", "'\\\\N' AS job", "'[\"Guest\"]' AS characters")
    catalog = Catalog.from_frames(
        spark, credits=credits, titles=spark.sql("SELECT 't' AS title_id, 'movie' AS title_type, 'All of us' AS title"),
        people=spark.range(1000).selectExpr("concat('p', id) AS person_id", "concat('Person ', id) AS person_name"),
        ratings=spark.createDataFrame([], "title_id string, rating float, votes int"))
    row = title_documents(catalog).first()
    assert [c.ordering for c in row.credits] == list(range(200_000)) and row.credits[-1].person_name == "Person 999"
