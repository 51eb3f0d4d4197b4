"""Catalogue entries that are probably the same title entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.text import distinct_words
from cinelens.operators.similarity import similar_sets


def near_duplicate_titles(titles: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """(title_a, title_b, jaccard): pairs of title ids whose word sets nearly coincide.

    Each id is represented by its smallest non-null title; its word set is its distinct
    non-empty tokens, and only sets of at least ``min_words`` words take part.
    """
    one = titles.where(F.col("title").isNotNull()).groupBy("title_id").agg(F.min("title").alias("title"))
    sets = one.select("title_id", distinct_words("title").alias("words")).where(F.size("words") >= min_words)
    pairs = similar_sets(sets, "title_id", "words", threshold)
    return pairs.select(F.col("id_a").alias("title_a"), F.col("id_b").alias("title_b"), "jaccard")
