"""Scopes of titles and roles of credits.

A scope picks titles by their recorded type, compared exactly: ``Movie`` or ``movie ``
(trailing space) are not movies and a null type matches no scope but ``all``, which keeps
every row. A role picks credits by their exact category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scope name -> title_type it keeps (None keeps every title).
SCOPE_TYPES = {
    "all": None,
    "series": "tvSeries",
    "episodes": "tvEpisode",
    "movies": "movie",
    "shorts": "short",
}
SCOPES = tuple(SCOPE_TYPES)

# Report analyses: title words, credit counts for three roles, and ratings.
ROLE_OF_ANALYSIS = {"actors": "actor", "producers": "producer", "directors": "director"}
ANALYSES = ("words", "actors", "producers", "directors", "ratings")
ROLES = tuple(ROLE_OF_ANALYSIS.values())

# Command codes of stored report requests: scope code -> scope, analysis code -> analysis.
SCOPE_CODES = {"a": "all", "f": "series", "e": "episodes", "m": "movies", "s": "shorts"}
ANALYSIS_CODES = {"w": "words", "c": "actors", "p": "producers", "d": "directors", "r": "ratings"}


def check_scope(scope: str) -> str:
    if scope not in SCOPE_TYPES:
        raise ValueError(f"unknown scope {scope!r}; expected one of {', '.join(SCOPES)}")
    return scope


def check_analysis(analysis: str) -> str:
    if analysis not in ANALYSES:
        raise ValueError(f"unknown analysis {analysis!r}; expected one of {', '.join(ANALYSES)}")
    return analysis


def in_scope(titles: DataFrame, scope: str) -> DataFrame:
    """Titles rows in a scope; the filter is a plain equality, pushed down to the scan."""
    title_type = SCOPE_TYPES[check_scope(scope)]
    if title_type is None:
        return titles
    return titles.where(F.col("title_type").eqNullSafe(title_type))


def with_role(credits: DataFrame, role: str) -> DataFrame:
    """Credits rows whose category is exactly ``role``."""
    return credits.where(F.col("category").eqNullSafe(role))


def type_scope(title_type: Column | str = "title_type") -> Column:
    """The narrow scope a title type belongs to (series, episodes, movies, shorts) or null."""
    c = F.col(title_type) if isinstance(title_type, str) else title_type
    expr = F.lit(None).cast("string")
    for scope, t in SCOPE_TYPES.items():
        if t is not None:
            expr = F.when(c == t, F.lit(scope)).otherwise(expr)
    return expr


def scopes_of(title_type: Column | str = "title_type") -> Column:
    """Every scope a title belongs to: always ``all``, plus its narrow scope if it has one."""
    narrow = type_scope(title_type)
    return F.when(narrow.isNull(), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), narrow))
