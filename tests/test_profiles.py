"""Profile, data-quality and feed jobs compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from cinelens import expected_sql as S
from cinelens import queries as Q
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    (Q.tokenize_titles, S.TITLE_TOKENS),
    (Q.dedupe_people, S.SMALLEST_NAME_PER_PERSON),
    (Q.category_counts, S.CREDIT_ROWS_PER_CATEGORY),
    (Q.title_type_counts, S.ROWS_AND_IDS_PER_TITLE_TYPE),
    (Q.word_frequency_by_scope, S.WORD_FREQUENCY_ALL_SCOPES),
    (Q.top_words_per_scope, S.TOP_30_WORDS_PER_SCOPE),
    (Q.credit_counts_by_role_and_scope, S.CREDIT_COUNTS_ALL_ROLES_AND_SCOPES),
    (Q.top_people_per_role_and_scope, S.TOP_10_PEOPLE_PER_ROLE_AND_SCOPE),
    (Q.person_role_profile, S.CREDITS_PER_ROLE_PER_PERSON),
    (Q.distinct_title_counts_per_person, S.ACTOR_ROWS_AND_DISTINCT_TITLES),
    (Q.title_cast_summary, S.CAST_AND_CREW_PER_TITLE),
    (Q.person_average_rating, S.MEAN_RATING_OF_ACTOR_TITLES),
    (Q.rating_stats_by_type, S.RATING_STATS_PER_TYPE),
    (Q.rating_histogram, S.RATING_BUCKETS_PER_TYPE),
    (Q.most_credited_titles, S.TOP_10_TITLES_BY_CREDITS),
    (Q.word_title_frequency, S.WORD_OCCURRENCES_AND_TITLE_ROWS),
    (Q.unrated_titles, S.TITLES_WITHOUT_RATING),
    (Q.orphan_ratings, S.RATINGS_OF_UNKNOWN_TITLES),
    (Q.orphan_credits, S.CREDITS_WITH_UNKNOWN_IDS),
    (Q.duplicate_keys_report, S.REPEATED_KEYS),
    (Q.namesakes, S.SHARED_NAMES),
    (Q.ratings_as_of, S.RATINGS_AS_OF_APRIL_2026),
    (Q.upsert_ratings, S.UPSERTED_RATINGS),
    (Q.rating_change_log, S.RATING_CHANGES),
    (Q.daily_update_counts, S.REFRESHES_PER_DAY),
    (Q.late_update_report, S.LATE_REFRESHES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_large_per_group_cut_is_numbered_exactly(spark):
    from cinelens.plans.profiles import top_words_per_scope
    from cinelens.sources.catalog import load_catalog
    root = data_root("sf0.01")
    got = top_words_per_scope(load_catalog(spark, root).titles, 2000)
    assert_same(got, root, S.TOP_30_WORDS_PER_SCOPE.replace("place <= 30", "place <= 2000"))
