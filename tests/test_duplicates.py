"""Near-duplicate titles against an all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from cinelens import expected_sql as S
from cinelens import queries as Q
from cinelens.operators.similarity import similar_sets
from tests.compare import duck_rows
from tests.conftest import data_root

ALL_PAIRS = f"""
WITH {S.TOKENS_CTE.strip()},
one AS (SELECT title_id, min(title) AS title FROM titles WHERE title IS NOT NULL GROUP BY title_id),
ws AS (SELECT o.title_id, list_distinct(list_filter(t.tokens, lambda w: w <> '')) AS words
       FROM one o JOIN (SELECT DISTINCT title, tokens FROM tok) t ON o.title = t.title),
big AS (SELECT * FROM ws WHERE len(words) >= 5)
SELECT a.title_id, b.title_id,
       len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS j
FROM big a JOIN big b ON a.title_id < b.title_id AND len(list_intersect(a.words, b.words)) > 0
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_against_all_pairs(spark, scale):
    root = data_root(scale)
    _, pairs = duck_rows(root, ALL_PAIRS)
    exact = {(a, b): j for a, b, j in pairs}
    got = {(r.title_a, r.title_b): r.jaccard for r in Q.near_duplicate_titles(spark, root).collect()}
    for key, j in got.items():
        assert j >= 0.8
        assert abs(exact[key] - j) < 1e-9
    must = [k for k, j in exact.items() if j >= 0.9]
    assert sum(k in got for k in must) >= 0.95 * len(must)


def test_similar_sets_on_generated_sets(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(300):
        base = rng.sample(vocab, rng.randint(5, 30))
        rows.append((f"a{i:04d}", sorted(set(base))))
        if i % 3 == 0:
            near = list(base)
            if len(near) > 10:
                near[0] = "zz-extra"
            rows.append((f"b{i:04d}", sorted(set(near))))
        if i % 50 == 0:
            rows.append((f"c{i:04d}", sorted(set(base))))
    df = spark.createDataFrame(rows, "id string, words array<string>")
    got = {(r.id_a, r.id_b): r.jaccard for r in similar_sets(df, "id", "words", 0.8).collect()}
    expected = {}
    for x in range(len(rows)):
        for y in range(x + 1, len(rows)):
            (ia, wa), (ib, wb) = rows[x], rows[y]
            j = len(set(wa) & set(wb)) / len(set(wa) | set(wb))
            if j >= 0.8:
                expected[(min(ia, ib), max(ia, ib))] = j
    assert set(got) <= set(expected)
    strong = [k for k, j in expected.items() if j >= 0.9]
    assert sum(k in got for k in strong) >= 0.95 * len(strong)
    for k, j in got.items():
        assert abs(expected[k] - j) < 1e-9
