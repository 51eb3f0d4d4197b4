"""The building blocks of the reports, each usable on its own.

The reports compose these steps: pick a scope of titles, pick credits of one role, put
names on credits, restrict them to titles in scope, pair ratings with titles, count per
key or per array element, keep one row per key, tokenize and explode titles, and sort
and cut. ``cinelens.plans.analyses`` fuses them into cheaper plans (counting before names
are joined); here they are the plain steps, for callers who need the intermediate tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.scopes import in_scope, with_role
from cinelens.functions.text import tokenize
from cinelens.operators.frequency import count_by, count_elements, one_per_key
from cinelens.operators.ranking import measure_order, tie_order, top_n


def credits_with_names(credits: DataFrame, people: DataFrame, role: str | None = None) -> DataFrame:
    """(title_id, person_id, person_name) for credits (of one role) with a known person."""
    c = with_role(credits, role) if role else credits
    return c.join(people, "person_id").select("title_id", "person_id", "person_name")


def named_credits_in_scope(titles: DataFrame, credits: DataFrame, people: DataFrame,
                           role: str | None = None, scope: str = "all") -> DataFrame:
    """(title_id, title, title_type, person_id, person_name): named credits on titles in scope."""
    named = credits_with_names(credits, people, role)
    return named.join(in_scope(titles, scope), "title_id").select(
        "title_id", "title", "title_type", "person_id", "person_name")


def ratings_with_titles(titles: DataFrame, ratings: DataFrame, scope: str = "all") -> DataFrame:
    """(title_id, rating, votes, title_type, title): ratings paired with titles in scope."""
    return ratings.join(in_scope(titles, scope), "title_id").select(
        "title_id", "rating", "votes", "title_type", "title")


def counts_with_names(titles: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """(person_id, credit_count, person_name): named credits of any role, counted per person."""
    named = named_credits_in_scope(titles, credits, people)
    return named.groupBy("person_id").agg(F.count("*").alias("credit_count"), F.min("person_name").alias("person_name"))


def names_of_credited(titles: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """(person_id, person_name): one name per person with a named credit on a known title."""
    named = named_credits_in_scope(titles, credits, people)
    return one_per_key(named.select("person_id", "person_name"), "person_id", "person_name")


def title_tokens_joined(titles: DataFrame, separator: str = "/") -> DataFrame:
    """(title_id, n_tokens, joined): tokens of each titles row joined by ``separator``."""
    tokens = tokenize("title")
    return titles.select("title_id", F.size(tokens).cast("int").alias("n_tokens"),
                         F.array_join(tokens, separator).alias("joined")) \
        .withColumn("n_tokens", F.when(F.col("joined").isNull(), None).otherwise(F.col("n_tokens")))


def title_words(titles: DataFrame) -> DataFrame:
    """(title_id, word): one row per token of every titles row."""
    return titles.select("title_id", F.explode(tokenize("title")).alias("word"))


def words_counted(titles: DataFrame) -> DataFrame:
    """(frequency, word) over every titles row."""
    return count_elements(titles.select(tokenize("title").alias("tokens")), "tokens")


def ratings_sorted(ratings: DataFrame, ascending: bool, n: int = 100) -> DataFrame:
    """(place, rating, title_id): the first n ratings in one direction, ties by title id."""
    order = [measure_order("rating", ascending), F.col("title_id").asc()]
    return top_n(ratings.select("rating", "title_id"), order, n).select("place", "rating", "title_id")


def rated_titles_top(titles: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """(place, rating, votes, title): the first n rated titles, rating descending."""
    rated = ratings.join(titles, "title_id").select("rating", "votes", "title")
    return top_n(rated, [measure_order("rating", False), *tie_order(["votes", "title"])], n) \
        .select("place", "rating", "votes", "title")
