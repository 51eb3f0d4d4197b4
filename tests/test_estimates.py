"""Approximate jobs checked against exact answers and their error bounds."""

from __future__ import annotations

import pytest

from cinelens import expected_sql as S
from cinelens import queries as Q
from tests.compare import duck_rows
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_words_within_five_percent(spark, scale):
    root = data_root(scale)
    _, exact = duck_rows(root, f"SELECT scope, count(*) FROM ({S.WORD_FREQUENCY_ALL_SCOPES}) GROUP BY scope")
    got = {r.scope: r.distinct_words_estimate for r in Q.approx_distinct_words_by_scope(spark, root).collect()}
    assert set(got) == {s for s, _ in exact}
    for scope, n in exact:
        assert abs(got[scope] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_people_within_five_percent(spark, scale):
    root = data_root(scale)
    _, exact = duck_rows(root, "SELECT category, count(*), count(DISTINCT person_id) FROM credits GROUP BY 1")
    got = {r.category: (r.n_rows, r.distinct_people_estimate)
           for r in Q.approx_distinct_people_per_role(spark, root).collect()}
    assert len(got) == len(exact)
    for cat, n_rows, n_people in exact:
        assert got[cat][0] == n_rows
        assert abs(got[cat][1] - n_people) <= 0.05 * n_people


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_quartiles_within_rank_error(spark, scale):
    root = data_root(scale)
    _, values = duck_rows(root, """
        SELECT t.title_type, r.rating FROM ratings r JOIN titles t ON r.title_id = t.title_id
        WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)""")
    groups: dict = {}
    for t, v in values:
        groups.setdefault(t, []).append(v)
    got = {r.title_type: r for r in Q.approx_rating_quantiles_by_type(spark, root).collect()}
    assert set(got) == set(groups)
    for t, vals in groups.items():
        n = len(vals)
        assert got[t].n_scored == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = getattr(got[t], name)
            assert v in vals
            assert sum(x <= v for x in vals) >= (p - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - p - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitter_words(spark, scale):
    root = data_root(scale)
    _, exact = duck_rows(root, f"WITH {S.TOKENS_CTE.strip()} SELECT word, count(*) FROM words GROUP BY word")
    total = sum(n for _, n in exact)
    freq = dict(exact)
    got = {r.word: r.frequency_estimate for r in Q.approx_top_words(spark, root).collect()}
    for w, n in exact:
        if n >= 0.005 * total:
            assert w in got
        if n < 0.004 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - freq[w]) <= 0.1 * freq[w]
