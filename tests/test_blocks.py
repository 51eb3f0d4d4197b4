"""Building blocks of the reports compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from cinelens import expected_sql as S
from cinelens import queries as Q
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    (Q.scope_all, S.SCOPE_ALL, None),
    (Q.scope_series, S.SCOPE_SERIES, None),
    (Q.scope_episodes, S.SCOPE_EPISODES, None),
    (Q.scope_movies, S.SCOPE_MOVIES, None),
    (Q.scope_shorts, S.SCOPE_SHORTS, None),
    (Q.filter_credits_by_role, S.ACTOR_CREDITS, None),
    (Q.project_columns, S.NAMED_ACTORS_ON_MOVIES, None),
    (Q.drop_columns, S.RATING_VOTES_TITLE, None),
    (Q.rename_measure, S.RATINGS_WITH_SCORE, None),
    (Q.join_credits_people, S.ACTOR_CREDITS_WITH_NAMES, None),
    (Q.join_credits_titles, S.NAMED_ACTOR_CREDITS_ON_MOVIES, None),
    (Q.join_counts_names, S.CREDITED_ROWS_PER_PERSON, None),
    (Q.join_ratings_titles, S.RATED_MOVIES_WITH_TYPE, None),
    (Q.count_by_key, S.CREDIT_ROWS_PER_CATEGORY, None),
    (Q.count_array_elements, S.WORD_FREQUENCY_ALL_TITLES_BY_WORD, None),
    (Q.dedupe_by_key, S.NAME_PER_CREDITED_PERSON, None),
    (Q.tokenize_text, S.TITLE_TOKENS_JOINED, None),
    (Q.explode_tokens, S.TITLE_WORDS, None),
    (Q.sort_descending, S.FIRST_100_RATINGS_DESCENDING, "place"),
    (Q.sort_ascending, S.FIRST_100_RATINGS_ASCENDING, "place"),
    (Q.top_n, S.TOP_10_RATED_TITLES, "place"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_block_matches_sql(spark, scale, job, sql, ordered):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql, ordered)
