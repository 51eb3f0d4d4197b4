"""Jobs over the rating refresh feed.

Each refresh carries the event time it was computed (``updated_at``) and the time it
arrived (``received_at``). Exact repeats of a refresh are the same refresh. The current
rating of a title is its refresh with the latest event time, ties broken by the latest
arrival, then the highest rating, then the highest votes, nulls lowest: a maximum over a
struct, which Spark combines map-side, so a title refreshed very often costs no more
than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.time import MICROS_PER_HOUR, arrived_late, lag_micros, utc_day
from cinelens.operators.sequence import with_previous

FEED_COLUMNS = ["title_id", "rating", "votes", "updated_at", "received_at"]


def distinct_refreshes(updates: DataFrame) -> DataFrame:
    """Refreshes with an event time, exact repeats kept once."""
    return updates.select(FEED_COLUMNS).where(F.col("updated_at").isNotNull()).dropDuplicates()


def latest_refresh(updates: DataFrame) -> DataFrame:
    """(title_id, rating, votes, updated_at, received_at): the current refresh of each title."""
    best = (updates.where(F.col("updated_at").isNotNull())
            .groupBy("title_id")
            .agg(F.max(F.struct("updated_at", "received_at", "rating", "votes")).alias("b")))
    return best.select("title_id", "b.rating", "b.votes", "b.updated_at", "b.received_at")


def upsert_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Ratings with each refreshed title replaced by its current refresh.

    Titles without a refresh keep all their rows unchanged, with a null ``updated_at``.
    Merging the same refreshes into the result again gives the same result.
    """
    latest = latest_refresh(updates).select("title_id", "rating", "votes", "updated_at")
    kept = (ratings.join(latest.select("title_id"), "title_id", "left_anti")
            .select("title_id", "rating", "votes", F.lit(None).cast("timestamp").alias("updated_at")))
    return latest.unionByName(kept)


def ratings_as_of(updates: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """(title_id, rating, votes, updated_at) as known at ``as_of``: computed and arrived by then."""
    t = F.lit(as_of).cast("timestamp")
    known = updates.where((F.col("updated_at") <= t) & (F.col("received_at") <= t))
    return latest_refresh(known).select("title_id", "rating", "votes", "updated_at")


def rating_change_log(updates: DataFrame) -> DataFrame:
    """(title_id, updated_at, prev_rating, rating, votes) for each refresh that changed the rating."""
    rows = distinct_refreshes(updates)
    order = [F.col(c).asc_nulls_first() for c in ("updated_at", "received_at", "rating", "votes")]
    seq = with_previous(rows, "title_id", order, ["rating"])
    changed = F.col("has_prev") & ~F.col("rating").eqNullSafe(F.col("prev_rating"))
    return seq.where(changed).select("title_id", "updated_at", "prev_rating", "rating", "votes")


def daily_update_counts(updates: DataFrame) -> DataFrame:
    """(day, n_updates, n_titles) per UTC day of event time."""
    rows = distinct_refreshes(updates).withColumn("day", utc_day("updated_at"))
    per_title = rows.groupBy("day", "title_id").agg(F.count(F.lit(1)).alias("n"))
    return per_title.groupBy("day").agg(F.sum("n").cast("long").alias("n_updates"),
                                        F.count(F.lit(1)).alias("n_titles"))


def late_update_report(updates: DataFrame, max_hours: int = 48) -> DataFrame:
    """(title_id, updated_at, received_at, lag_hours) for refreshes that arrived late."""
    rows = updates.select(FEED_COLUMNS).dropDuplicates().where(arrived_late(max_hours))
    return rows.select("title_id", "updated_at", "received_at",
                       (lag_micros("updated_at", "received_at") / MICROS_PER_HOUR).alias("lag_hours"))
