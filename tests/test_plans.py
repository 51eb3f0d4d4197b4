"""Physical plans of the core reports: pushed filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

import pytest

from cinelens import queries as Q
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_report_pushes_filters_and_prunes_columns(spark):
    df = Q.top_actors_movies(spark, data_root("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "EqualNullSafe(category,actor)" in plan
    assert "EqualNullSafe(title_type,movie)" in plan
    credits_schema = [line for line in plan.splitlines() if "credits.parquet" in line][0]
    assert "job" not in credits_schema and "characters" not in credits_schema and "ordering" not in credits_schema
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    Q.top_words_all_titles, Q.top_actors_series, Q.word_frequency, Q.title_ratings,
    Q.credit_counts_by_role_and_scope, Q.word_frequency_by_scope, Q.tokenize_titles,
    Q.parse_credits_tsv, Q.orphan_credits, Q.rating_stats_by_type,
], ids=lambda f: f.__name__)
def test_core_jobs_run_without_python_udfs(spark, job):
    plan = plan_text(job(spark, data_root("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_credit_counts_keep_names_out_of_the_credits_shuffle(spark):
    df = Q.actor_credit_counts(spark, data_root("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Names are joined to one row per person after credits are counted.
    aggregate_lines = [line for line in plan.splitlines() if "Aggregate [person_id" in line and "sum(" in line]
    assert aggregate_lines and all("person_name" not in line for line in aggregate_lines)


def test_word_report_uses_native_tokenizer(spark):
    plan = plan_text(Q.top_words_all_titles(spark, data_root("sf0.01")))
    assert "split(" in plan and "lower(" in plan
    assert "PythonUDF" not in plan


@pytest.mark.parametrize("job,tables", [
    (Q.credit_counts_by_role_and_scope, ("titles", "people", "credits")),
    (Q.word_frequency_by_scope, ("titles",)),
], ids=lambda v: getattr(v, "__name__", "tables"))
def test_all_scopes_scan_each_table_once(spark, job, tables):
    plan = job(spark, data_root("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    for table in tables:
        assert plan.count(f"{table}.parquet") == 1, table
