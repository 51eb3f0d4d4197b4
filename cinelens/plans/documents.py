"""One nested document per title, with its rating and complete credits, for title pages and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.sources.catalog import Catalog

CREDIT = "ordering int, person_id string, person_name string, category string, job string, characters array<string>"
DOCUMENT = f"title_id string, title_type string, title string, rating float, votes int, credits array<struct<{CREDIT}>>"


def string_list(text: Column) -> Column:
    """The JSON list of strings that ``text`` spells out; null for anything else."""
    # Spark's parser ignores what follows a value. Inside an object in a list, nothing may follow unseen.
    value = F.try_parse_json(F.concat(F.lit('[{"v":'), text, F.lit("}]")))
    kinds = [f"ARRAY<OBJECT<v: ARRAY<{k}>>>" for k in ("STRING", "VOID")]
    items = F.when(F.schema_of_variant(value).isin(kinds) & F.try_variant_get(value, "$[1]", "variant").isNull(),
                   F.try_variant_get(value, "$[0].v", "array<string>"))
    # A list of nulls looks like an empty one until it is read.
    return F.when(~F.exists(items, lambda x: x.isNull()), items)


def title_documents(catalog: Catalog) -> DataFrame:
    """(title_id, title_type, title, rating, votes, credits): one row per title id, in the form of ``DOCUMENT``.

    An id that repeats has its smallest type and title, and its rating with most votes. Exact repeats of a credit are
    one credit; a title without credits has an empty list. The text ``\\N`` stands for no job.
    """
    heads = catalog.titles.groupBy("title_id").agg(F.min("title_type").alias("title_type"), F.min("title").alias("title"))
    best = catalog.ratings.groupBy("title_id").agg(F.max(F.struct("votes", "rating")).alias("r"))
    names = catalog.people.groupBy("person_id").agg(F.min("person_name").alias("person_name"))
    stored = ["ordering", "person_id", "category", "job", "characters"]  # also the order of a title's credits
    credits = catalog.credits.select("title_id", *stored).distinct().join(names, "person_id", "left") \
        .withColumn("roles", string_list(F.col("characters")))
    listed = credits.groupBy("title_id").agg(F.sort_array(F.collect_list(F.struct(*stored, "person_name", "roles"))).alias("credits"))
    entry = F.transform("credits", lambda c: F.struct(
        c.ordering.alias("ordering"), c.person_id.alias("person_id"), c.person_name.alias("person_name"), c.category.alias("category"),
        F.when(c.job != "\\N", c.job).alias("job"), c.roles.alias("characters")))
    return heads.join(best, "title_id", "left").join(listed, "title_id", "left").select(
        "title_id", "title_type", "title", "r.rating", "r.votes", F.coalesce(entry, F.array()).alias("credits"))


def write_title_documents(catalog: Catalog, path: str) -> DataFrame:
    """Write one JSON document per title to the new folder ``path`` and return them as stored."""
    title_documents(catalog).write.mode("errorifexists").json(path)
    return catalog.spark.read.schema(DOCUMENT).json(path)
