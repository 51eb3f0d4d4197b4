"""Collaboration network jobs against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelens import expected_sql as S
from cinelens import queries as Q
from cinelens.operators import graph
from cinelens.operators.graph import bfs_distances, co_membership_pairs, memberships, network_components, weighted_pagerank
from cinelens.plans import collaboration as C
from cinelens.sources.catalog import load_catalog
from cinelens.workspace import Staging
from tests.compare import assert_same, duck_rows
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pairs_match_self_join(spark, scale):
    root = data_root(scale)
    assert_same(Q.co_credit_pairs(spark, root), root, S.PEOPLE_SHARING_TWO_TITLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_label_walk(spark, scale):
    root = data_root(scale)
    assert_same(Q.collaboration_components(spark, root), root, S.COLLABORATION_COMPONENTS)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distances_match_breadth_first_walk(spark, scale):
    root = data_root(scale)
    assert_same(Q.degrees_of_separation(spark, root), root, S.DISTANCES_FROM_HUB_PERSON)


def test_unknown_source_has_no_rows(spark):
    credits = spark.createDataFrame([("t1", 1, "a", "actor", None, None)],
                                    "title_id string, ordering int, person_id string, category string, "
                                    "job string, characters string")
    assert C.degrees_of_separation(credits, "zz").count() == 0


def test_distances_leave_only_levels_and_titles(spark, monkeypatch):
    """Along a chain, each person and title is stored for one level only, not again at every later one."""
    edges = spark.createDataFrame([(f"t{i}", f"p{p}") for i in range(6) for p in (i, i + 1)], "title_id string, person_id string")
    stored, write = [], Staging.write
    monkeypatch.setattr(Staging, "write", lambda self, df: stored.append(write(self, df)) or stored[-1])
    assert {tuple(r) for r in bfs_distances(edges, "p0").collect()} == {(f"p{i}", i) for i in range(7)}
    assert sum(t.count() for t in stored) == 12 + 7 + 6


def _parts(rows) -> int:
    return rows.select(F.spark_partition_id()).distinct().count()


def test_memberships_and_pairs_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(graph, "ROWS_PER_TASK", 100)
    credits = spark.range(3000).selectExpr("concat('t', id % 1500) AS title_id", "concat('p', id % 1000) AS person_id")
    edges = memberships(credits)
    assert _parts(edges) > 20
    pairs = spark.range(8000).selectExpr("concat('t', id DIV 2) AS title_id", "concat('p', 2 * (id DIV 4) + id % 2) AS person_id")
    shared = co_membership_pairs(pairs)
    assert shared.count() == 2000 and _parts(shared) > 20


def _dense_pagerank(root: str, d: float = 0.85):
    _, rows = duck_rows(root, "SELECT DISTINCT title_id, person_id FROM credits")
    people = sorted({p for _, p in rows})
    index = {p: i for i, p in enumerate(people)}
    by_title: dict = {}
    for t, p in rows:
        by_title.setdefault(t, []).append(index[p])
    n = len(people)
    w = np.zeros((n, n))
    for members in by_title.values():
        idx = np.array(members)
        w[np.ix_(idx, idx)] += 1
    np.fill_diagonal(w, 0)
    total = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has = total > 0
        flow += (r[has] / total[has]) @ w[has]
        new = (1 - d) / n + d * flow + d * r[~has].sum() / n
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(people, r))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_pagerank_matches_dense_solution(spark, scale):
    root = data_root(scale)
    exact = _dense_pagerank(root)
    got = {r.person_id: r.rank for r in Q.person_pagerank(spark, root).collect()}
    assert set(got) == set(exact)
    assert abs(sum(got.values()) - 1) < 1e-6
    for p, v in exact.items():
        assert abs(got[p] - v) <= 1e-3 * v


def test_pagerank_settles_in_few_steps(spark):
    """Each step moves a number for every membership, so their count decides how much disk a run takes."""
    credits = load_catalog(spark, data_root("sf0.001")).credits
    assert weighted_pagerank(memberships(credits), max_iter=25).count() == credits.select("person_id").distinct().count()


def test_long_path_is_one_network(spark):
    """A chain of 300 people with its two smallest ids at the ends."""
    order = [0, *range(2, 300), 1]
    edges = spark.createDataFrame([(f"t{i}", f"nm{p:04}") for i in range(299) for p in order[i:i + 2]], "title_id string, person_id string")
    assert {tuple(r) for r in network_components(edges).collect()} == {(f"nm{p:04}", "nm0000") for p in range(300)}
