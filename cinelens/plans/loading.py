"""Loading delivered files into the catalogue, incrementally and exactly once.

A file (one ``file_path``) is the unit of loading. A run loads every delivered file that no
earlier run committed: it writes the parsed rows of each table, and the malformed lines it
set aside, into folders tagged with its run id, then commits by writing one commit table
listing its files and row counts. Each write is a single Spark job, so it appears whole or
not at all; a run stopped before its commit leaves only untagged-for-readers folders, and
the next run loads those files again. Readers see rows of committed runs only, so every
file's rows are in the tables exactly once whatever happened before.

Layout under the load folder::

    <table>/_run=<id>/       parsed rows of titles, people, credits, ratings
    _quarantine/_run=<id>/   malformed data lines with their reason
    _commits/_run=<id>/      (file_path, table_name, rows_loaded) of each committed run
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.sources.deliveries import DELIVERY_TABLES, is_data_line, malformed_lines, parse_delivered, \
    with_table

COMMITS = "_commits"
QUARANTINE = "_quarantine"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_files(spark: SparkSession, load_root: str) -> DataFrame | None:
    """(file_path, table_name, rows_loaded, _run) of every committed file, or None before any commit."""
    return _read_or_none(spark, os.path.join(load_root, COMMITS))


def file_counts(lines: DataFrame) -> DataFrame:
    """(file_path, table_name, rows_loaded) for every recognised delivery file."""
    return with_table(lines).groupBy("file_path", "table_name").agg(
        F.count(F.when(is_data_line(), 1)).alias("rows_loaded"))


def pending_lines(spark: SparkSession, lines: DataFrame, load_root: str) -> DataFrame:
    """Lines of the recognised files that no earlier run committed."""
    lines = with_table(lines).drop("table_name")
    done = committed_files(spark, load_root)
    if done is None:
        return lines
    return lines.join(done.select("file_path").distinct(), "file_path", "left_anti")


def stage_run(lines: DataFrame, load_root: str, run_id: str, quarantine: bool = True) -> None:
    """Write the parsed rows (and quarantined lines) of ``lines`` under run ``run_id``, uncommitted.

    Only this run's own ``_run=<run_id>`` folders are written; redoing a stopped run with
    the same id replaces what that run left, and nothing of any other run.
    """
    for table in DELIVERY_TABLES:
        rows = parse_delivered(lines, table)
        rows.write.mode("overwrite").parquet(os.path.join(load_root, table, f"_run={run_id}"))
    if quarantine:
        malformed_lines(lines).write.mode("overwrite").parquet(
            os.path.join(load_root, QUARANTINE, f"_run={run_id}"))


def commit_run(lines: DataFrame, load_root: str, run_id: str) -> None:
    """Record the files of ``lines`` as loaded by run ``run_id``: one file, so it appears whole or not at all."""
    file_counts(lines).coalesce(1).write.mode("overwrite").parquet(os.path.join(load_root, COMMITS, f"_run={run_id}"))


def load_deliveries(spark: SparkSession, lines: DataFrame, load_root: str, run_id: str | None = None,
                    quarantine: bool = True) -> DataFrame:
    """Load every file not yet committed under ``load_root``; return (file_path, table_name, rows_loaded).

    A run right after a complete run finds nothing pending, writes nothing and returns no rows.
    """
    run = run_id or uuid.uuid4().hex
    done = committed_files(spark, load_root)
    if run_id and done is not None and not done.where(F.col("_run").cast("string") == run_id).isEmpty():
        raise ValueError(f"run {run_id!r} is already committed; give a new run another id")
    pending = pending_lines(spark, lines, load_root)
    # Parsing is per-line work: spread a delivery that arrives in fewer splits than there are
    # cores, and keep the run's lines for its six writes instead of reading them six times.
    cores = spark.sparkContext.defaultParallelism
    if pending.rdd.getNumPartitions() < cores:
        pending = pending.repartition(cores)
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pending.limit(1).count() == 0:
            return _empty_counts(spark)
        stage_run(pending, load_root, run, quarantine)
        commit_run(pending, load_root, run)
    finally:
        pending.unpersist()
    done = spark.read.parquet(os.path.join(load_root, COMMITS, f"_run={run}"))
    return done.select("file_path", "table_name", "rows_loaded")


def _empty_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_path string, table_name string, rows_loaded long")


def loaded_table(spark: SparkSession, load_root: str, table: str) -> DataFrame | None:
    """The rows of a loaded table from committed runs only, or None before any commit."""
    done = committed_files(spark, load_root)
    rows = _read_or_none(spark, os.path.join(load_root, table))
    if done is None or rows is None:
        return None
    runs = done.select("_run").distinct()
    return rows.join(runs, "_run", "left_semi").drop("_run")
