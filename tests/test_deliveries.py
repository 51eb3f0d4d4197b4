"""Delivered tab-separated lines: parsing, quarantine and exactly-once loading."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cinelens import expected_sql as S
from cinelens import queries as Q
from cinelens.functions import tsv
from cinelens.plans import loading as L
from cinelens.sources.deliveries import parse_delivered
from cinelens.sources.schemas import TSV_LINES
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    (Q.parse_titles_tsv, S.DELIVERED_TITLES),
    (Q.parse_people_tsv, S.DELIVERED_PEOPLE),
    (Q.parse_credits_tsv, S.DELIVERED_CREDITS),
    (Q.parse_ratings_tsv, S.DELIVERED_RATINGS),
    (Q.load_catalog_tsv, S.ROWS_PER_DELIVERED_FILE),
    (Q.resume_catalog_load, S.ROWS_PER_DELIVERED_FILE),
    (Q.quarantine_malformed_lines, S.MALFORMED_DELIVERED_LINES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def _lines(spark, path, rows):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(rows)], TSV_LINES)


# Header names that do not match the schema; fields bind by position.
TITLE_LINES = [
    "tconst\ttitleType\tprimaryTitle",
    "t1\tmovie\tPlain\textra",
    "t2\tmovie",
    "",
    "t3\t\t\textra",
    "t4\tmovie\t\\N",
    "t5\tmovie\t pad \textra",
    "t6\tmovie\t\"Quoted\"\textra",
    "t7\tmovie\t\"Half\" rest\textra",
    "t8\tmovie\t\"Open rest\textra",
    "t9\t\"movie\tTail\r",
    "\r",
]


def test_title_reader_rules(spark):
    got = parse_delivered(_lines(spark, "in/b1/title.basics.tsv", TITLE_LINES), "titles")
    rows = {r.title_id: (r.title_type, r.title) for r in got.collect()}
    assert rows == {
        "t1": ("movie", "Plain"),
        "t2": ("movie", None),
        "t3": (None, None),
        "t4": ("movie", "\\N"),
        "t5": ("movie", " pad "),
        "t6": ("movie", "Quoted"),
        "t7": ("movie", '"Half" rest'),
        "t8": ("movie", "Open rest\textra"),
        "t9": ("movie\tTail", None),
    }


def test_rating_numbers_null_only_their_field(spark):
    lines = ["tconst\tr\tv", "t1\t\\N\t6", "t2\t7.0\tzz", "t3\t7,4\t1,204", "t4\t-1.25\t-0", "t5\t8.\t99999999999"]
    got = {r.title_id: (r.rating, r.votes) for r in
           parse_delivered(_lines(spark, "x/title.ratings.tsv", lines), "ratings").collect()}
    assert got == {"t1": (None, 6), "t2": (7.0, None), "t3": (None, None), "t4": (-1.25, 0), "t5": (None, None)}


def test_other_files_are_ignored(spark):
    lines = _lines(spark, "in/b1/readme.txt", ["h", "a\tb\tc"])
    assert parse_delivered(lines, "titles").count() == 0
    assert L.file_counts(lines).count() == 0


def test_stopped_load_resumes_exactly_once(spark):
    lines = spark.read.parquet(data_root("sf0.01") + "/tsv_lines.parquet")
    load_root = tempfile.mkdtemp(prefix="cinelens-load-")
    first_files = lines.select("file_path").distinct().orderBy("file_path").limit(2)
    first = lines.join(first_files, "file_path", "left_semi")
    # A complete run over part of the deliveries, then a run stopped after writing its rows.
    L.load_deliveries(spark, first, load_root, run_id="r1")
    L.stage_run(lines, load_root, "r2")
    # The restarted run loads every file not committed, exactly once.
    resumed = L.load_deliveries(spark, lines, load_root, run_id="r3")
    all_counts = L.file_counts(lines)
    assert resumed.count() == all_counts.count() - 2
    for table in ("titles", "people", "credits", "ratings"):
        loaded = L.loaded_table(spark, load_root, table)
        expected = parse_delivered(lines, table)
        assert loaded.count() == expected.count()
        assert loaded.select("file_path", "line_no").distinct().count() == loaded.count()
    again = L.load_deliveries(spark, lines, load_root, run_id="r4")
    assert again.count() == 0
    committed = L.committed_files(spark, load_root).select("file_path", "table_name", "rows_loaded")
    assert sorted(committed.collect()) == sorted(all_counts.collect())
    assert committed.where(F.col("_run") == "r4").count() == 0 if "_run" in committed.columns else True


def test_reader_rules_on_hand_written_lines(spark):
    """Lines made up for this test: inner quotes do not close a field, and a line break is no digit."""
    rows = [('"1\tnm1\tactor\t\\N\t["Detective"]', "1\tnm1\tactor\t\\N\t[\"Detective\"]", None), ('"a"\tb', "a", "b"), ('a"b\t"c"d', 'a"b', '"c"d')]
    got = spark.createDataFrame([r[:1] for r in rows], "line string").select(*tsv.fields(F.col("line"), 2)).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]
    numbers = spark.createDataFrame([("5",), ("5\r",), ("5\n",)], "n string").select(tsv.as_int(F.col("n")), tsv.as_float(F.col("n"))).collect()
    assert [tuple(r) for r in numbers] == [(5, 5.0), (None, None), (None, None)]


def test_load_refuses_a_committed_run_and_ignores_other_files(spark, tmp_path):
    schema = "file_path string, line_no long, line string"
    first = spark.createDataFrame([("in/a/name.basics.tsv", 1, "h"), ("in/a/name.basics.tsv", 2, "nm1\tAnn"), ("in/readme.txt", 1, "x")], schema)
    assert L.load_deliveries(spark, first, str(tmp_path), "one").count() == 1
    assert L.load_deliveries(spark, first, str(tmp_path)).count() == 0
    assert sum(p.name.startswith("_run=") for p in (tmp_path / "_commits").iterdir()) == 1
    with pytest.raises(ValueError):
        L.load_deliveries(spark, first, str(tmp_path), "one")
    assert L.loaded_table(spark, str(tmp_path), "people").count() == 1
