"""Profiles of the catalogue: tokens, counts per value, per-person and per-title summaries.

These jobs answer the questions around the reports: how roles and types are spread, how
much of a scope a report sees, and how people, titles and ratings relate. All are
aggregations with map-side partial steps; joins go on ids after each side is reduced to
one row per id, so no name or text column rides through a large shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.text import tokenize
from cinelens.operators.ranking import top_n, top_n_per_group
from cinelens.plans.analyses import credit_counts_by_role_and_scope, person_names, word_frequency_by_scope


def tokenize_titles(titles: DataFrame) -> DataFrame:
    """(title_id, n_tokens, tokens) for every titles row; null title gives null tokens."""
    tokens = tokenize("title")
    return titles.select("title_id", F.size(tokens).cast("int").alias("n_tokens"), tokens.alias("tokens")) \
        .withColumn("n_tokens", F.when(F.col("tokens").isNull(), None).otherwise(F.col("n_tokens")))


def dedupe_people(people: DataFrame) -> DataFrame:
    """(person_id, person_name): one row per id with its smallest non-null name."""
    return people.groupBy("person_id").agg(F.min("person_name").alias("person_name"))


def category_counts(credits: DataFrame) -> DataFrame:
    """(category, frequency): credit rows per recorded category; null is one group."""
    return credits.groupBy("category").agg(F.count(F.lit(1)).alias("frequency"))


def title_type_counts(titles: DataFrame) -> DataFrame:
    """(title_type, n_rows, n_ids): rows and distinct ids per recorded title type."""
    return titles.groupBy("title_type").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.countDistinct("title_id").alias("n_ids"))


def top_words_per_scope(titles: DataFrame, n: int = 30) -> DataFrame:
    """(scope, place, word, frequency): the n most frequent words of each scope."""
    counts = word_frequency_by_scope(titles)
    ranked = top_n_per_group(counts, ["scope"], [F.col("frequency").desc(), F.col("word").asc_nulls_first()], n)
    return ranked.select("scope", "place", "word", "frequency")


def top_people_per_role_and_scope(titles: DataFrame, credits: DataFrame, people: DataFrame,
                                  n: int = 10) -> DataFrame:
    """(role, scope, place, person_id, person_name, credit_count): top n of each role and scope."""
    counts = credit_counts_by_role_and_scope(titles, credits, people)
    order = [F.col("credit_count").desc(), F.col("person_name").asc_nulls_first(), F.col("person_id").asc()]
    ranked = top_n_per_group(counts, ["role", "scope"], order, n)
    return ranked.select("role", "scope", "place", "person_id", "person_name", "credit_count")


# Categories with their own column in a person's role profile; everything else is "other".
PROFILE_ROLES = ("actor", "actress", "self", "director", "producer", "writer")


def person_role_profile(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Per credited person: credit rows in each role, n_other, n_total and the display name."""
    counts = [F.count(F.when(F.col("category") == r, 1)).alias(f"n_{r}") for r in PROFILE_ROLES]
    other = F.count(F.when(~F.col("category").isin(*PROFILE_ROLES) | F.col("category").isNull(), 1))
    per_person = credits.groupBy("person_id").agg(*counts, other.alias("n_other"),
                                                  F.count(F.lit(1)).alias("n_total"))
    names = people.groupBy("person_id").agg(F.min("person_name").alias("person_name"))
    out = per_person.join(names, "person_id", "left")
    return out.select("person_id", "person_name", *[f"n_{r}" for r in PROFILE_ROLES], "n_other", "n_total")


def distinct_title_counts_per_person(titles: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """(person_id, credit_rows, distinct_titles) over actor credits with known title and person."""
    known = (credits.where(F.col("category") == "actor").select("title_id", "person_id")
             .join(titles.select("title_id"), "title_id", "left_semi"))
    # Count per (person, title) first so the distinct count needs no second pass over raw rows.
    per_pair = known.groupBy("person_id", "title_id").agg(F.count(F.lit(1)).alias("rows"))
    # People come last: by then a person with very many credits is one row.
    per_person = per_pair.groupBy("person_id").agg(F.sum("rows").cast("long").alias("credit_rows"),
                                                   F.count(F.lit(1)).alias("distinct_titles"))
    return per_person.join(people.select("person_id"), "person_id", "left_semi")


def title_cast_summary(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """(title_id, n_credits, n_people, n_cast, n_directors) for every title id, zeros if uncredited."""
    cast = F.col("category").isin("actor", "actress", "self")
    per_pair = credits.groupBy("title_id", "person_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(cast, 1)).alias("cast_rows"),
        F.count(F.when(F.col("category") == "director", 1)).alias("director_rows"))
    per_title = per_pair.groupBy("title_id").agg(
        F.sum("rows").alias("n_credits"), F.count(F.lit(1)).alias("n_people"),
        F.sum("cast_rows").alias("n_cast"), F.sum("director_rows").alias("n_directors"))
    ids = titles.select("title_id").distinct()
    out = ids.join(per_title, "title_id", "left")
    return out.select("title_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("n_credits", "n_people", "n_cast", "n_directors")])


def valid_rating(c: str = "rating"):
    """A rating that is neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def title_mean_ratings(ratings: DataFrame) -> DataFrame:
    """(title_id, title_rating): mean of each title's valid ratings, in double precision."""
    return (ratings.where(valid_rating())
            .groupBy("title_id").agg(F.avg(F.col("rating").cast("double")).alias("title_rating")))


def person_average_rating(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """(person_id, n_rated_titles, avg_rating) over the distinct rated titles of each actor."""
    pairs = credits.where(F.col("category") == "actor").select("person_id", "title_id").distinct()
    rated = pairs.join(title_mean_ratings(ratings), "title_id")
    return rated.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_rated_titles"),
                                          F.avg("title_rating").alias("avg_rating"))


def _rated_pairs(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    return ratings.join(titles.select("title_id", "title_type"), "title_id")


def rating_stats_by_type(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type: pairs, scored pairs, mean/min/max valid rating and total votes."""
    scored = F.when(valid_rating(), F.col("rating"))
    return _rated_pairs(titles, ratings).groupBy("title_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(scored).alias("n_scored"),
        F.avg(scored.cast("double")).alias("avg_rating"),
        F.min(scored).alias("min_rating"),
        F.max(scored).alias("max_rating"),
        F.sum(F.col("votes").cast("long")).alias("total_votes"))


def rating_histogram(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title_type, bucket, n_titles): valid rated pairs per whole-point bucket and type."""
    pairs = _rated_pairs(titles, ratings).where(valid_rating())
    return pairs.groupBy("title_type", F.floor("rating").cast("int").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("n_titles"))


def most_credited_titles(titles: DataFrame, credits: DataFrame, n: int = 10) -> DataFrame:
    """(place, title_id, title, n_credits): the n titles with most credit rows."""
    per_title = credits.groupBy("title_id").agg(F.count(F.lit(1)).alias("n_credits"))
    named = titles.groupBy("title_id").agg(F.min("title").alias("title"))
    joined = named.join(per_title, "title_id", "left").select(
        "title_id", "title", F.coalesce("n_credits", F.lit(0)).alias("n_credits"))
    return top_n(joined, [F.col("n_credits").desc(), F.col("title_id").asc()], n) \
        .select("place", "title_id", "title", "n_credits")


def word_title_frequency(titles: DataFrame) -> DataFrame:
    """(word, frequency, title_rows): occurrences of each word and the rows that use it.

    Both counts come from one aggregation: every occurrence adds to the frequency and
    every distinct word of a row adds one title row.
    """
    tokens = tokenize("title")
    marks = F.concat(
        F.transform(tokens, lambda w: F.struct(w.alias("word"), F.lit(1).alias("f"), F.lit(0).alias("r"))),
        F.transform(F.array_distinct(tokens),
                    lambda w: F.struct(w.alias("word"), F.lit(0).alias("f"), F.lit(1).alias("r"))))
    exploded = titles.select(F.explode(marks).alias("m")).select("m.*")
    return exploded.groupBy("word").agg(
        F.sum("f").cast("long").alias("frequency"), F.sum("r").cast("long").alias("title_rows"))

__all__ = [
    "tokenize_titles", "dedupe_people", "category_counts", "title_type_counts", "top_words_per_scope",
    "top_people_per_role_and_scope", "person_role_profile", "distinct_title_counts_per_person",
    "title_cast_summary", "person_average_rating", "rating_stats_by_type", "rating_histogram",
    "most_credited_titles", "word_title_frequency", "person_names",
]
