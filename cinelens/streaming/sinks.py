"""Idempotent micro-batch sinks and the runner used by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"_batch={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to their own folder; a replay of the batch overwrites it.

    Only the folder this sink names for the batch is ever replaced, and a replayed batch
    carries the same rows, so nothing else under ``path`` is touched.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(path, batch_id))


def changelog(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to a change-log table at ``path``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch folders of a change-log table (empty with ``schema`` before the first batch)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_until_caught_up(writer, checkpoint: str, query_name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; a later call with the same checkpoint resumes."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    query = w.start()
    query.awaitTermination()
    return query
