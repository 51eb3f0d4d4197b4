"""Runnable jobs over a catalogue folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the catalogue tables as ``<table>.parquet``. Parameters have defaults that
make each job a standard report; pass other values to run other instances. Jobs that
write tables (loads, streams, request runs) put them in a run folder under the session's
checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt
import os

from cinelens.functions.scopes import in_scope, with_role
from cinelens.operators.frequency import count_by
from cinelens.plans import analyses as A
from cinelens.plans import blocks as B
from cinelens.plans import collaboration as C
from cinelens.plans import documents as DO
from cinelens.plans import duplicates as DU
from cinelens.plans import estimates as E
from cinelens.plans import feed as FD
from cinelens.plans import loading as L
from cinelens.plans import profiles as P
from cinelens.plans import quality as QC
from cinelens.plans import refresh as RF
from cinelens.plans import reports as R
from cinelens.plans import search as SE
from cinelens.plans import topics as TO
from cinelens.plans import word_vectors as WV
from cinelens.plans.store import TableStore
from cinelens.sources import deliveries as D
from cinelens.sources.catalog import load_catalog, stream_table
from cinelens.streaming import jobs as ST
from cinelens.workspace import job_folder


# The five analyses, unsorted.

def word_frequency(spark: SparkSession, root: str, scope: str = "movies") -> DataFrame:
    return A.word_frequency(load_catalog(spark, root).titles, scope)


def actor_credit_counts(spark: SparkSession, root: str, scope: str = "all") -> DataFrame:
    c = load_catalog(spark, root)
    return A.credit_counts(c.titles, c.credits, c.people, "actor", scope)


def producer_credit_counts(spark: SparkSession, root: str, scope: str = "all") -> DataFrame:
    c = load_catalog(spark, root)
    return A.credit_counts(c.titles, c.credits, c.people, "producer", scope)


def director_credit_counts(spark: SparkSession, root: str, scope: str = "all") -> DataFrame:
    c = load_catalog(spark, root)
    return A.credit_counts(c.titles, c.credits, c.people, "director", scope)


def title_ratings(spark: SparkSession, root: str, scope: str = "movies") -> DataFrame:
    c = load_catalog(spark, root)
    return A.title_ratings(c.titles, c.ratings, scope)


# Ranked reports.

def ranked_report(spark: SparkSession, root: str, scope: str = "shorts", analysis: str = "ratings",
                  direction: str = "asc", n: int | None = 15) -> DataFrame:
    return R.ranked_report(load_catalog(spark, root), scope, analysis, direction, n)


def top_words_all_titles(spark: SparkSession, root: str) -> DataFrame:
    return R.top_words(load_catalog(spark, root).titles, "all", 30)


def top_actors_series(spark: SparkSession, root: str) -> DataFrame:
    return R.top_people(load_catalog(spark, root), "actor", "series", 10)


def top_actors_episodes(spark: SparkSession, root: str) -> DataFrame:
    return R.top_people(load_catalog(spark, root), "actor", "episodes", 10)


def top_actors_movies(spark: SparkSession, root: str) -> DataFrame:
    return R.top_people(load_catalog(spark, root), "actor", "movies", 10)


def top_producers_all_titles(spark: SparkSession, root: str) -> DataFrame:
    return R.top_people(load_catalog(spark, root), "producer", "all", 10)


def top_directors_movies(spark: SparkSession, root: str) -> DataFrame:
    return R.top_people(load_catalog(spark, root), "director", "movies", 10)


def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return R.rated_titles(c.titles, c.ratings, "movies", 10, ascending=False)


def lowest_rated_titles(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return R.rated_titles(c.titles, c.ratings, "all", 10, ascending=True)


def report_matrix(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    path = job_folder(spark, "report_matrix", run_id)
    return R.write_report_matrix(load_catalog(spark, root), path)


def run_report_requests(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    c = load_catalog(spark, root)
    return R.run_report_requests(c, c.report_requests, job_folder(spark, "report_requests", run_id))


# Profiles of the catalogue.

def tokenize_titles(spark: SparkSession, root: str) -> DataFrame:
    return P.tokenize_titles(load_catalog(spark, root).titles)


def dedupe_people(spark: SparkSession, root: str) -> DataFrame:
    return P.dedupe_people(load_catalog(spark, root).people)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.category_counts(load_catalog(spark, root).credits)


def title_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.title_type_counts(load_catalog(spark, root).titles)


def word_frequency_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return A.word_frequency_by_scope(load_catalog(spark, root).titles).select("scope", "word", "frequency")


def top_words_per_scope(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    return P.top_words_per_scope(load_catalog(spark, root).titles, n)


def credit_counts_by_role_and_scope(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return A.credit_counts_by_role_and_scope(c.titles, c.credits, c.people)


def top_people_per_role_and_scope(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    c = load_catalog(spark, root)
    return P.top_people_per_role_and_scope(c.titles, c.credits, c.people, n)


def person_role_profile(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return P.person_role_profile(c.credits, c.people)


def distinct_title_counts_per_person(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return P.distinct_title_counts_per_person(c.titles, c.credits, c.people)


def title_cast_summary(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return P.title_cast_summary(c.titles, c.credits)


def person_average_rating(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return P.person_average_rating(c.credits, c.ratings)


def rating_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return P.rating_stats_by_type(c.titles, c.ratings)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return P.rating_histogram(c.titles, c.ratings)


def most_credited_titles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    c = load_catalog(spark, root)
    return P.most_credited_titles(c.titles, c.credits, n)


def word_title_frequency(spark: SparkSession, root: str) -> DataFrame:
    return P.word_title_frequency(load_catalog(spark, root).titles)


# Data quality.

def unrated_titles(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return QC.unrated_titles(c.titles, c.ratings)


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return QC.orphan_ratings(c.titles, c.ratings)


def orphan_credits(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return QC.orphan_credits(c.titles, c.people, c.credits)


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return QC.duplicate_keys_report(c.titles, c.people, c.ratings)


def namesakes(spark: SparkSession, root: str) -> DataFrame:
    return QC.namesakes(load_catalog(spark, root).people)


# The rating refresh feed.

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def upsert_ratings(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The merged ratings table; the same ``run_id`` merges into the table of that run again."""
    c = load_catalog(spark, root)
    return RF.merge_into_store(TableStore(spark, job_folder(spark, "upsert_ratings", run_id)), c.ratings, c.rating_updates)


def ratings_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return FD.ratings_as_of(load_catalog(spark, root).rating_updates, as_of)


def rating_change_log(spark: SparkSession, root: str) -> DataFrame:
    return FD.rating_change_log(load_catalog(spark, root).rating_updates)


def daily_update_counts(spark: SparkSession, root: str) -> DataFrame:
    return FD.daily_update_counts(load_catalog(spark, root).rating_updates)


def late_update_report(spark: SparkSession, root: str, max_hours: int = 48) -> DataFrame:
    return FD.late_update_report(load_catalog(spark, root).rating_updates, max_hours)


# Estimates in bounded memory.

def approx_distinct_words_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_distinct_words_by_scope(load_catalog(spark, root).titles)


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_top_words(load_catalog(spark, root).titles)


def approx_rating_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return E.approx_rating_quantiles_by_type(c.titles, c.ratings)


def approx_distinct_people_per_role(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_distinct_people_per_role(load_catalog(spark, root).credits)


# Delivered tab-separated files.

def parse_titles_tsv(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_delivered(load_catalog(spark, root).tsv_lines, "titles")


def parse_people_tsv(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_delivered(load_catalog(spark, root).tsv_lines, "people")


def parse_credits_tsv(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_delivered(load_catalog(spark, root).tsv_lines, "credits")


def parse_ratings_tsv(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_delivered(load_catalog(spark, root).tsv_lines, "ratings")


def load_catalog_tsv(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    folder = job_folder(spark, "load_catalog_tsv", run_id)
    return L.load_deliveries(spark, load_catalog(spark, root).tsv_lines, folder)


def resume_catalog_load(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One run of the incremental load; pass the same ``run_id`` folder again to resume it."""
    folder = job_folder(spark, "resume_catalog_load", run_id)
    return L.load_deliveries(spark, load_catalog(spark, root).tsv_lines, folder)


def quarantine_malformed_lines(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    folder = job_folder(spark, "quarantine_malformed_lines", run_id)
    L.load_deliveries(spark, load_catalog(spark, root).tsv_lines, folder)
    rows = L.loaded_table(spark, folder, L.QUARANTINE)
    if rows is None:  # nothing was delivered
        return spark.createDataFrame([], "file_path string, line_no long, line string, reason string")
    return rows.select("file_path", "line_no", "line", "reason")


# Streams. Each reads its table as a stream from the catalogue folder, runs until it has
# caught up, and returns the table it maintains; the same run_id resumes the same stream.

def _stream_folders(spark: SparkSession, job: str, run_id: str | None) -> tuple[str, str]:
    folder = job_folder(spark, job, run_id)
    return os.path.join(folder, "out"), os.path.join(folder, "checkpoint")


def stream_catalog_ingest(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_catalog_ingest", run_id)
    ST.start_ingest_deliveries(stream_table(spark, root, "tsv_lines"), out, ckpt)
    return ST.read_ingested_counts(spark, out)


def stream_latest_ratings(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_latest_ratings", run_id)
    ST.start_latest_ratings(stream_table(spark, root, "rating_updates"), out, ckpt)
    return ST.read_latest_ratings(spark, out)


def stream_daily_update_counts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_daily_update_counts", run_id)
    ST.start_daily_update_counts(stream_table(spark, root, "rating_updates"), out, ckpt)
    return ST.read_daily_update_counts(spark, out)


def closed_daily_update_counts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Refreshes per day, of the days whose counts can no longer change."""
    out, ckpt = _stream_folders(spark, "closed_daily_update_counts", run_id)
    ST.start_daily_update_counts(stream_table(spark, root, "rating_updates"), out, ckpt, only_closed=True)
    return ST.read_daily_update_counts(spark, out)


def stream_late_update_quarantine(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_late_update_quarantine", run_id)
    ST.start_quarantine_late_updates(stream_table(spark, root, "rating_updates"), out, ckpt)
    return ST.read_quarantined_updates(spark, out)


def stream_word_frequency(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_word_frequency", run_id)
    ST.start_running_word_counts(stream_table(spark, root, "titles"), out, ckpt)
    return ST.read_running_word_counts(spark, out)


def stream_actor_credit_counts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream_actor_credit_counts", run_id)
    c = load_catalog(spark, root)
    ST.start_running_actor_credit_counts(stream_table(spark, root, "credits"), c.titles, c.people, out, ckpt)
    return ST.read_running_actor_credit_counts(spark, out, c.people)


# Collaboration network.

def co_credit_pairs(spark: SparkSession, root: str, min_titles: int = 2) -> DataFrame:
    return C.co_credit_pairs(load_catalog(spark, root).credits, min_titles)


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return C.collaboration_components(load_catalog(spark, root).credits)


def degrees_of_separation(spark: SparkSession, root: str, source: str = "nm0900000042") -> DataFrame:
    return C.degrees_of_separation(load_catalog(spark, root).credits, source)


def person_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    return C.person_pagerank(load_catalog(spark, root).credits, damping)


def near_duplicate_titles(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    return DU.near_duplicate_titles(load_catalog(spark, root).titles, threshold)


# Learned models.


def title_word_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return WV.word_vectors(load_catalog(spark, root).titles)


def title_topics(spark: SparkSession, root: str) -> DataFrame:
    return TO.title_topics(load_catalog(spark, root).titles)


# Building blocks of the reports, over the whole catalogue.

def scope_all(spark: SparkSession, root: str) -> DataFrame:
    return in_scope(load_catalog(spark, root).titles, "all")


def scope_series(spark: SparkSession, root: str) -> DataFrame:
    return in_scope(load_catalog(spark, root).titles, "series")


def scope_episodes(spark: SparkSession, root: str) -> DataFrame:
    return in_scope(load_catalog(spark, root).titles, "episodes")


def scope_movies(spark: SparkSession, root: str) -> DataFrame:
    return in_scope(load_catalog(spark, root).titles, "movies")


def scope_shorts(spark: SparkSession, root: str) -> DataFrame:
    return in_scope(load_catalog(spark, root).titles, "shorts")


def filter_credits_by_role(spark: SparkSession, root: str, role: str = "actor") -> DataFrame:
    return with_role(load_catalog(spark, root).credits, role)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return B.named_credits_in_scope(c.titles, c.credits, c.people, "actor", "movies").select(
        "person_id", "person_name")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return B.ratings_with_titles(c.titles, c.ratings).drop("title_id", "title_type")


def rename_measure(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root).ratings.withColumnRenamed("rating", "score")


def join_credits_people(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return B.credits_with_names(c.credits, c.people, "actor")


def join_credits_titles(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return B.named_credits_in_scope(c.titles, c.credits, c.people, "actor", "movies").select(
        "title_id", "title", "person_id", "person_name")


def join_counts_names(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return B.counts_with_names(c.titles, c.credits, c.people)


def join_ratings_titles(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return B.ratings_with_titles(c.titles, c.ratings, "movies")


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    return count_by(load_catalog(spark, root).credits, "category", "frequency")


def count_array_elements(spark: SparkSession, root: str) -> DataFrame:
    return B.words_counted(load_catalog(spark, root).titles)


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return B.names_of_credited(c.titles, c.credits, c.people)


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    return B.title_tokens_joined(load_catalog(spark, root).titles)


def explode_tokens(spark: SparkSession, root: str) -> DataFrame:
    return B.title_words(load_catalog(spark, root).titles)


def sort_descending(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return B.ratings_sorted(load_catalog(spark, root).ratings, ascending=False, n=n)


def sort_ascending(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return B.ratings_sorted(load_catalog(spark, root).ratings, ascending=True, n=n)


def top_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    c = load_catalog(spark, root)
    return B.rated_titles_top(c.titles, c.ratings, n)


def tfidf_title_vectors(spark: SparkSession, root: str) -> DataFrame:
    return SE.tfidf_title_vectors(load_catalog(spark, root).titles)


# Publishing.

def refresh_catalog_reports(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The fifty reports after a refresh, newcomers marked; the same ``run_id`` refreshes that run's catalogue again."""
    return RF.refresh_reports(TableStore(spark, job_folder(spark, "refresh_catalog_reports", run_id)), load_catalog(spark, root))


def title_documents(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Titles as nested JSON documents with their credits."""
    return DO.write_title_documents(load_catalog(spark, root), job_folder(spark, "title_documents", run_id))


def word_neighbours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words that keep the most similar company in titles."""
    return WV.word_neighbours(load_catalog(spark, root).titles, k)
