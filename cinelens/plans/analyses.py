"""The five analyses of the catalogue, over any scope of titles.

- words: how often each word occurs in the titles in scope;
- actors, producers, directors: credit rows per person on titles in scope;
- ratings: rating, votes and title of every rated title in scope.

Results are whole and unsorted; ranking is a separate step (``cinelens.plans.reports``).
Joins are inner equi-joins with bag semantics: a repeated id on either side multiplies
the matches, as the catalogue's reports always have.

Credit counts are planned so that the large credits table is shuffled once, on title id,
and names never travel through that shuffle: credits are matched to title-id
multiplicities, counted per person (map-side combined, so a person holding a large share
of all credits is summed inside each task), and only then joined to one row per person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.scopes import ROLES, SCOPES, check_scope, in_scope, scopes_of, with_role
from cinelens.functions.text import tokenize
from cinelens.operators.frequency import count_elements


def word_frequency(titles: DataFrame, scope: str = "all") -> DataFrame:
    """(frequency, word) for every token of the titles in scope; each occurrence counts."""
    tokens = in_scope(titles, scope).select(tokenize("title").alias("tokens"))
    return count_elements(tokens, "tokens", element="word", name="frequency")


def word_frequency_by_scope(titles: DataFrame) -> DataFrame:
    """(scope, word, frequency) for all five scopes from one scan and one aggregation."""
    words = titles.select(F.explode(tokenize("title")).alias("word"), scopes_of("title_type").alias("scopes"))
    tagged = words.select(F.explode("scopes").alias("scope"), "word")
    return tagged.groupBy("scope", "word").agg(F.count(F.lit(1)).alias("frequency"))


def person_names(people: DataFrame) -> DataFrame:
    """One row per person id: the smallest non-null name and how many people rows share the id."""
    return people.groupBy("person_id").agg(
        F.min("person_name").alias("person_name"),
        F.count(F.lit(1)).alias("people_rows"),
    )


def title_multiplicity(titles: DataFrame, scope: str = "all") -> DataFrame:
    """(title_id, title_rows): how many titles rows in scope carry each id."""
    return in_scope(titles, scope).groupBy("title_id").agg(F.count(F.lit(1)).alias("title_rows"))


def credit_counts(titles: DataFrame, credits: DataFrame, people: DataFrame,
                  role: str = "actor", scope: str = "all", with_id: bool = False) -> DataFrame:
    """(credit_count, person_name) per person with credits of ``role`` on titles in scope.

    A match is a credits row of the role, an in-scope titles row and a people row with the
    same ids; the count is the number of matches. The name is the person's smallest name.
    """
    check_scope(scope)
    matched = (with_role(credits, role).select("title_id", "person_id")
               .join(title_multiplicity(titles, scope), "title_id")
               .groupBy("person_id").agg(F.sum("title_rows").alias("matches")))
    named = matched.join(person_names(people), "person_id")
    count = (F.col("matches") * F.col("people_rows")).cast("long").alias("credit_count")
    cols = [count, "person_name"]
    if with_id:
        cols = ["person_id", *cols]
    return named.select(*cols)


def credit_counts_by_role_and_scope(titles: DataFrame, credits: DataFrame, people: DataFrame,
                                    roles: Sequence[str] = ROLES) -> DataFrame:
    """(role, scope, person_id, person_name, credit_count) for every role and scope in one job."""
    scoped_titles = (titles.select("title_id", F.explode(scopes_of("title_type")).alias("scope"))
                     .groupBy("title_id", "scope").agg(F.count(F.lit(1)).alias("title_rows")))
    matched = (credits.where(F.col("category").isin(*roles))
               .select("title_id", "person_id", F.col("category").alias("role"))
               .join(scoped_titles, "title_id")
               .groupBy("role", "scope", "person_id").agg(F.sum("title_rows").alias("matches")))
    named = matched.join(person_names(people), "person_id")
    return named.select(
        "role", "scope", "person_id", "person_name",
        (F.col("matches") * F.col("people_rows")).cast("long").alias("credit_count"),
    )


def title_ratings(titles: DataFrame, ratings: DataFrame, scope: str = "all") -> DataFrame:
    """(rating, votes, title) for every pair of a ratings row and an in-scope titles row."""
    scoped = in_scope(titles, scope).select("title_id", "title")
    return ratings.join(scoped, "title_id").select("rating", "votes", "title")


def title_ratings_by_scope(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(scope, rating, votes, title) for all five scopes; each pair appears in all and its own scope."""
    scoped = titles.select("title_id", "title", scopes_of("title_type").alias("scopes"))
    pairs = ratings.join(scoped, "title_id")
    return pairs.select(F.explode("scopes").alias("scope"), "rating", "votes", "title")


__all__ = [
    "SCOPES", "word_frequency", "word_frequency_by_scope", "person_names", "title_multiplicity",
    "credit_counts", "credit_counts_by_role_and_scope", "title_ratings", "title_ratings_by_scope",
]
