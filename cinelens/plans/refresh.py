"""The regular refresh of the catalogue: new deliveries and rating refreshes in, new reports out.

All tables live in a ``TableStore`` and are switched at once. Titles, people and credits only grow, so a refresh
writes what was delivered; ratings and reports are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.plans.feed import latest_refresh, upsert_ratings
from cinelens.plans.reports import report_matrix
from cinelens.plans.store import TableStore
from cinelens.sources.catalog import Catalog
from cinelens.sources.deliveries import parse_delivered, with_table

GROWING = ("titles", "people", "credits")
REPORT = ["scope", "analysis", "direction"]


def merge_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """``upsert_ratings`` into a table that holds earlier merges: a dated row stays unless a later refresh is there.

    So refreshes may come in any number of feeds, in any order, and more than once.
    """
    merged = ratings.where(F.col("updated_at").isNotNull()).withColumn("received_at", F.lit(None).cast("timestamp"))
    return upsert_ratings(ratings.where(F.col("updated_at").isNull()), updates.unionByName(merged))


def merge_into_store(store: TableStore, ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored ratings, which start as ``ratings``, and return them.

    Merging the same refreshes again finds nothing to do and writes nothing.
    """
    last = store.latest()
    current = dated(ratings) if last is None else store.read("ratings", last)
    if last is None or has_news(current, updates):
        version = 0 if last is None else last + 1
        store.write("ratings", merge_ratings(current, updates), version)
        store.commit(version)
        last = version
    return store.read("ratings", last).select("title_id", "rating", "votes", "updated_at")


def delivered_rows(lines: DataFrame, table: str) -> DataFrame:
    """What the delivered files hold for a table, without where it was found."""
    return parse_delivered(lines, table).drop("file_path", "line_no")


def dated(ratings: DataFrame) -> DataFrame:
    """Ratings of unknown age."""
    return ratings.select("title_id", "rating", "votes", F.lit(None).cast("timestamp").alias("updated_at"))


def has_news(ratings: DataFrame, updates: DataFrame) -> bool:
    """Whether merging ``updates`` would change ``ratings``."""
    columns = ["title_id", "rating", "votes", "updated_at"]
    latest = latest_refresh(updates).select(columns).alias("u")
    match = [F.col(f"u.{c}").eqNullSafe(F.col(f"r.{c}")) for c in columns[1:]]
    older = F.col("r.updated_at") > F.col("u.updated_at")
    known = F.col("u.title_id") == F.col("r.title_id")
    return not latest.join(ratings.alias("r"), known & (older | (match[0] & match[1] & match[2])), "left_anti").isEmpty()


def with_newcomers(reports: DataFrame, before: DataFrame) -> DataFrame:
    """Mark the rows whose label the same report did not have ``before``."""
    old = before.select(*(F.col(c).alias(f"old_{c}") for c in [*REPORT, "label"]), F.lit(False).alias("is_new")).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in [*REPORT, "label"]]
    return reports.join(old, same, "left").select(*reports.columns, F.coalesce("is_new", F.lit(True)).alias("is_new"))


def refresh_reports(store: TableStore, catalog: Catalog) -> DataFrame:
    """Bring the stored catalogue up to date with ``catalog`` and return its fifty reports, newcomers marked.

    The first refresh starts from the catalogue's tables. Each adds the delivered files (``tsv_lines``) that no
    earlier one loaded, merges the rating refreshes, and writes the reports. Without anything new, nothing is
    written, and no row is a newcomer.
    """
    last = store.latest()
    lines = with_table(catalog.tsv_lines).drop("table_name")
    if last is None:
        version, pending = 0, lines
        before = {t: catalog.table(t) for t in GROWING}
        ratings = dated(catalog.ratings)
        old_reports = report_matrix(catalog)
    else:
        version = last + 1
        pending = lines.join(store.parts("files", last), "file_path", "left_anti")
        before = {}
        ratings = store.read("ratings", last)
        old_reports = store.read("reports", last)
        if pending.isEmpty() and not has_news(ratings, catalog.rating_updates):
            return old_reports.withColumn("is_new", F.lit(False))
    for name in GROWING:
        new = delivered_rows(pending, name)
        store.write(name, before[name].unionByName(new) if name in before else new, version)
    store.write("files", pending.select("file_path").distinct(), version)
    delivered = dated(delivered_rows(pending, "ratings"))
    new_ratings = store.write("ratings", merge_ratings(ratings.unionByName(delivered), catalog.rating_updates), version)
    fresh = Catalog.from_frames(catalog.spark, ratings=new_ratings.drop("updated_at"), **{t: store.parts(t, version) for t in GROWING})
    reports = store.write("reports", with_newcomers(report_matrix(fresh), old_reports), version)
    store.commit(version)
    return reports
