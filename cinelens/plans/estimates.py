"""Approximate answers in bounded memory for questions whose exact form is costly at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.scopes import scopes_of
from cinelens.functions.text import tokenize
from cinelens.operators.sketches import heavy_hitters
from cinelens.plans.profiles import valid_rating

# Relative standard deviation asked of the distinct-count sketches (error bound about 3x this).
DISTINCT_RSD = 0.01


def approx_distinct_words_by_scope(titles: DataFrame) -> DataFrame:
    """(scope, distinct_words_estimate) for each scope that has tokens."""
    words = titles.select(F.explode(tokenize("title")).alias("word"), scopes_of("title_type").alias("scopes"))
    tagged = words.select(F.explode("scopes").alias("scope"), "word")
    return tagged.groupBy("scope").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("distinct_words_estimate"))


def approx_distinct_people_per_role(credits: DataFrame) -> DataFrame:
    """(category, n_rows, distinct_people_estimate) per recorded category."""
    return credits.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("person_id", DISTINCT_RSD).cast("double").alias("distinct_people_estimate"))


def approx_rating_quantiles_by_type(titles: DataFrame, ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(title_type, n_scored, q25, q50, q75) over valid ratings of rated titles, per type."""
    pairs = ratings.where(valid_rating()).join(titles.select("title_id", "title_type"), "title_id")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    out = pairs.groupBy("title_type").agg(F.count(F.lit(1)).alias("n_scored"), q.alias("q"))
    return out.select("title_type", "n_scored", *[F.col("q")[i].cast("float").alias(name)
                                                  for i, name in enumerate(["q25", "q50", "q75"])])


def approx_top_words(titles: DataFrame, min_share: float = 0.0045, k: int = 5000) -> DataFrame:
    """(word, frequency_estimate): title words making up about ``min_share`` of all tokens or more.

    With the default k, words at 0.5% of all tokens or more are always reported and words
    under 0.4% never are; estimates are low by at most 0.02% of all tokens.
    """
    words = titles.select(F.explode(tokenize("title")).alias("word"))
    hits = heavy_hitters(words, "word", min_share, k)
    return hits.select(F.col("item").alias("word"), F.col("count_estimate").cast("double").alias("frequency_estimate"))
