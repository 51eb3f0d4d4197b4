"""Data-quality checks: what the reports silently drop or multiply.

Inner joins drop ratings and credits whose title or person is unknown, and repeated ids
multiply matches; these jobs make both visible. Existence checks are semi/anti joins on
ids, which Spark plans as shuffled hash or sort-merge joins (or broadcasts when a side is
measured small), and adaptive execution splits a skewed id across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.sources.schemas import PEOPLE, RATINGS, TITLES


def unrated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title_id, title_type): title ids with no ratings row, with their smallest type."""
    unrated = titles.join(ratings.select("title_id"), "title_id", "left_anti")
    return unrated.groupBy("title_id").agg(F.min("title_type").alias("title_type"))


def orphan_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings rows whose title id is not in titles, unchanged."""
    return ratings.join(titles.select("title_id"), "title_id", "left_anti").select("title_id", "rating", "votes")


def orphan_credits(titles: DataFrame, people: DataFrame, credits: DataFrame) -> DataFrame:
    """Credits rows with an unknown title or person, plus the reason."""
    title_ids = titles.select("title_id").distinct().withColumn("_title_known", F.lit(True))
    person_ids = people.select("person_id").distinct().withColumn("_person_known", F.lit(True))
    flagged = credits.join(title_ids, "title_id", "left").join(person_ids, "person_id", "left")
    no_title = F.col("_title_known").isNull()
    no_person = F.col("_person_known").isNull()
    reason = (F.when(no_title & no_person, "unknown_both").when(no_title, "unknown_title")
               .when(no_person, "unknown_person"))
    return flagged.where(no_title | no_person).select(
        "title_id", "ordering", "person_id", "category", "job", "characters", reason.alias("reason"))


def _repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    # Grouping on every column treats nulls as equal and NaN as equal, as row identity should.
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = versions.groupBy(key).agg(F.sum("_rows").cast("long").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(table).alias("table_name"), F.col(key).alias("id"), "n_rows", "n_versions")


def duplicate_keys_report(titles: DataFrame, people: DataFrame, ratings: DataFrame) -> DataFrame:
    """(table_name, id, n_rows, n_versions) for ids repeated in titles, people or ratings."""
    return (_repeated_keys(titles.select(TITLES.fieldNames()), "titles", "title_id")
            .unionByName(_repeated_keys(people.select(PEOPLE.fieldNames()), "people", "person_id"))
            .unionByName(_repeated_keys(ratings.select(RATINGS.fieldNames()), "ratings", "title_id")))


def namesakes(people: DataFrame) -> DataFrame:
    """(person_name, n_ids): names carried by at least two different person ids."""
    pairs = people.where(F.col("person_name").isNotNull()).select("person_name", "person_id").distinct()
    counts = pairs.groupBy("person_name").agg(F.count(F.lit(1)).alias("n_ids"))
    return counts.where(F.col("n_ids") >= 2)
