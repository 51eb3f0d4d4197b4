"""The streaming jobs of the catalogue.

- ``ingest_deliveries``: delivered lines into the four catalogue tables;
- ``latest_ratings``: the current refresh of every title;
- ``daily_update_counts``: refreshes and refreshed titles per event-time day, of all days or closed ones only;
- ``quarantine_late_updates``: set aside refreshes with no event time or arriving late;
- ``running_word_counts``: title word counts as titles arrive;
- ``running_actor_credit_counts``: actor credit counts as credits arrive.

Each ``start_*`` function runs its stream until it has caught up with the source and
returns; each ``read_*`` function turns what the stream wrote into the final table.
Aggregations run in update mode with one stateful operator: the state is one small
record per key (a word, a person, a title, or a title on one day) kept in the checkpoint,
and each batch writes only the keys it changed. Counts only grow and the latest refresh
is a maximum, so the final table is a maximum over the change log and does not depend on
the order of batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelens.functions.text import tokenize
from cinelens.functions.time import MICROS_PER_HOUR, SECONDS_PER_DAY, lag_micros, utc_day
from cinelens.plans.analyses import person_names, title_multiplicity
from cinelens.sources.deliveries import DELIVERY_TABLES, is_data_line, parsed_columns, with_table
from cinelens.sources.schemas import RATING_UPDATES, TABLE_SCHEMAS
from cinelens.streaming.sinks import changelog, read_batches, run_until_caught_up, write_batch

FEED = ["title_id", "rating", "votes", "updated_at", "received_at"]


# Delivered lines -> catalogue tables.

def start_ingest_deliveries(lines: DataFrame, out_root: str, checkpoint: str) -> None:
    """Parse each micro-batch of delivered lines into the four tables under ``out_root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        data = with_table(batch).where(is_data_line())
        for table in DELIVERY_TABLES:
            rows = data.where(F.col("table_name") == table).select("file_path", "line_no", *parsed_columns(table))
            write_batch(rows, os.path.join(out_root, table), batch_id)
    run_until_caught_up(lines.writeStream.foreachBatch(write), checkpoint)


def read_ingested_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    schema = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
                           *TABLE_SCHEMAS[table].fields])
    return read_batches(spark, os.path.join(out_root, table), schema).select(schema.fieldNames())


def read_ingested_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """(file_path, table_name, rows_ingested) over everything ingested so far."""
    counts = None
    for table in DELIVERY_TABLES:
        c = (read_ingested_table(spark, out_root, table).groupBy("file_path")
             .agg(F.count(F.lit(1)).alias("rows_ingested"))
             .select("file_path", F.lit(table).alias("table_name"), "rows_ingested"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Rating refreshes -> current rating per title.

_LATEST_SCHEMA = T.StructType([T.StructField("title_id", T.StringType()),
                               T.StructField("b", T.StructType([f for f in RATING_UPDATES.fields
                                                                if f.name != "title_id"]))])


def start_latest_ratings(updates: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep the current refresh per title; refreshes without event time are ignored, none are late."""
    best = (updates.where(F.col("updated_at").isNotNull())
            .groupBy("title_id")
            .agg(F.max(F.struct("updated_at", "received_at", "rating", "votes")).alias("b")))
    writer = best.writeStream.outputMode("update").foreachBatch(changelog(out_path))
    run_until_caught_up(writer, checkpoint)


def read_latest_ratings(spark: SparkSession, out_path: str) -> DataFrame:
    """(title_id, rating, votes, updated_at, received_at): the current refresh per title."""
    log = read_batches(spark, out_path, _LATEST_SCHEMA)
    best = log.groupBy("title_id").agg(F.max("b").alias("b"))
    return best.select("title_id", "b.rating", "b.votes", "b.updated_at", "b.received_at")


# Rating refreshes -> counts per event-time day.

_DAILY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("n_updates", T.LongType()),
                              T.StructField("n_titles", T.LongType()), T.StructField("_batch", T.IntegerType())])


def start_daily_update_counts(updates: DataFrame, out_path: str, checkpoint: str, max_late_hours: int = 48,
                              only_closed: bool = False) -> None:
    """Publish the number of distinct on-time refreshes, and of refreshed titles, per UTC day.

    Lateness is decided for each row by its two timestamps, so the order in which rows are read does not
    matter. On-time rows are logged by day, and each batch publishes anew the days it brought rows for. With
    ``only_closed``, a day is held back until the feed has reached ``max_late_hours`` after its end.
    """
    log_path, clock_path = os.path.join(out_path, "log"), os.path.join(out_path, "clock")
    closes = (F.unix_date("day") + 1) * 24 * MICROS_PER_HOUR + max_late_hours * MICROS_PER_HOUR

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.select(*FEED).where(F.col("updated_at").isNotNull())
        on_time = known.where(lag_micros("updated_at", "received_at") <= max_late_hours * MICROS_PER_HOUR)
        write_batch(on_time.distinct().withColumn("day", utc_day("updated_at")), log_path, batch_id, ["day"])
        write_batch(known.agg(F.max(F.unix_micros("updated_at")).alias("reached")), clock_path, batch_id)
        log = read_batches(spark, log_path, _LOG_SCHEMA).where(F.col("_batch") <= batch_id)
        changed = log.where(F.col("_batch") == batch_id).select("day").distinct()
        if only_closed:
            clock = spark.read.parquet(clock_path)
            before, now = clock.agg(F.max(F.when(F.col("_batch") < batch_id, F.col("reached"))),
                                    F.max(F.when(F.col("_batch") <= batch_id, F.col("reached")))).first()
            just_closed = log.where(closes > (before if before is not None else -2**63)).select("day").distinct()
            log = log.where(closes <= (now if now is not None else -2**63))
            changed = changed.union(just_closed).distinct()
        per_title = log.join(changed, "day", "left_semi").select("day", *FEED).distinct().groupBy("day", "title_id").agg(F.count("*").alias("n"))
        counts = per_title.groupBy("day").agg(F.sum("n").alias("n_updates"), F.count("*").alias("n_titles"))
        start = F.timestamp_seconds(F.unix_date("day").cast("long") * SECONDS_PER_DAY)
        write_batch(counts.select(start.alias("window_start"), "n_updates", "n_titles"), os.path.join(out_path, "published"), batch_id)
    run_until_caught_up(updates.writeStream.foreachBatch(write), checkpoint)


_LOG_SCHEMA = T.StructType([*RATING_UPDATES.fields, T.StructField("_batch", T.IntegerType()), T.StructField("day", T.DateType())])


def read_daily_update_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """(window_start, n_updates, n_titles) per UTC day, as last published."""
    published = read_batches(spark, os.path.join(out_path, "published"), _DAILY_SCHEMA)
    last = published.groupBy("window_start").agg(F.max(F.struct("_batch", "n_updates", "n_titles")).alias("p"))
    return last.select("window_start", "p.n_updates", "p.n_titles")


# Rating refreshes -> quarantine of late or undated ones.

def quarantine_reason(max_late_hours: int = 48):
    late = lag_micros("updated_at", "received_at") > max_late_hours * MICROS_PER_HOUR
    return F.when(F.col("updated_at").isNull(), "no_event_time").when(late, "late")


def start_quarantine_late_updates(updates: DataFrame, out_root: str, checkpoint: str,
                                  max_late_hours: int = 48) -> None:
    """Route each refresh to ``quarantine`` (with a reason) or ``accepted``, row by row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quarantine_reason(max_late_hours))
        write_batch(tagged.where(F.col("reason").isNotNull()), os.path.join(out_root, "quarantine"), batch_id)
        write_batch(tagged.where(F.col("reason").isNull()).drop("reason"),
                    os.path.join(out_root, "accepted"), batch_id)
    run_until_caught_up(updates.select(*FEED).writeStream.foreachBatch(write), checkpoint)


def read_quarantined_updates(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType([*RATING_UPDATES.fields, T.StructField("reason", T.StringType())])
    return read_batches(spark, os.path.join(out_root, "quarantine"), schema).select(schema.fieldNames())


# Titles -> running word counts.

_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())])


def start_running_word_counts(titles: DataFrame, out_path: str, checkpoint: str) -> None:
    counts = (titles.select(F.explode(tokenize("title")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("frequency")))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(changelog(out_path)), checkpoint)


def read_running_word_counts(spark: SparkSession, out_path: str) -> DataFrame:
    log = read_batches(spark, out_path, _WORDS_SCHEMA)
    return log.groupBy("word").agg(F.max("frequency").alias("frequency"))


# Credits -> running actor credit counts against the current titles and people.

_ACTORS_SCHEMA = T.StructType([T.StructField("person_id", T.StringType()),
                               T.StructField("credit_count", T.LongType())])


def start_running_actor_credit_counts(credits: DataFrame, titles: DataFrame, people: DataFrame,
                                      out_path: str, checkpoint: str) -> None:
    """Count matches of arriving actor credits with the titles and people tables (all scopes)."""
    weights = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("people_rows"))
    matched = (credits.where(F.col("category") == "actor").select("title_id", "person_id")
               .join(title_multiplicity(titles), "title_id")
               .join(weights, "person_id"))
    counts = matched.groupBy("person_id").agg(
        F.sum(F.col("title_rows") * F.col("people_rows")).cast("long").alias("credit_count"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(changelog(out_path)), checkpoint)


def read_running_actor_credit_counts(spark: SparkSession, out_path: str, people: DataFrame) -> DataFrame:
    log = read_batches(spark, out_path, _ACTORS_SCHEMA)
    counts = log.groupBy("person_id").agg(F.max("credit_count").alias("credit_count"))
    names = person_names(people).select("person_id", "person_name")
    return counts.join(names, "person_id").select("person_id", "person_name", "credit_count")
