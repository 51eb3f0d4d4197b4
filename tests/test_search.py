"""Title term weights compared with their DuckDB statement."""

import pytest

from cinelens import expected_sql as S
from cinelens import queries as Q
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tfidf_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same(Q.tfidf_title_vectors(spark, root), root, S.TITLE_TERM_WEIGHTS)
