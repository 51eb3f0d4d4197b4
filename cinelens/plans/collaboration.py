"""Collaboration network of the catalogue: people linked by the titles they share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelens.operators import graph as G


def co_credit_pairs(credits: DataFrame, min_titles: int = 2) -> DataFrame:
    """(person_a, person_b, n_titles): pairs sharing at least ``min_titles`` distinct titles."""
    return G.co_membership_pairs(G.memberships(credits), min_titles)


def collaboration_components(credits: DataFrame) -> DataFrame:
    """(person_id, component_id): each credited person's network, named by its smallest id."""
    return G.network_components(G.memberships(credits))


def degrees_of_separation(credits: DataFrame, source: str) -> DataFrame:
    """(person_id, distance): shared-title hops from ``source`` to everyone reachable."""
    return G.bfs_distances(G.memberships(credits), source)


def person_pagerank(credits: DataFrame, damping: float = 0.85) -> DataFrame:
    """(person_id, rank): PageRank over shared-title weights; ranks sum to 1."""
    return G.weighted_pagerank(G.memberships(credits), damping)
