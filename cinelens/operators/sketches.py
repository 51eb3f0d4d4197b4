"""Bounded-memory summaries: distinct-count estimates, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and quantiles its
Greenwald-Khanna summary (``percentile_approx``); both merge map-side partial states.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012): each task keeps at most ``k`` counters, folding in Arrow batches,
and the per-task summaries are added up by a normal aggregation. Every counter
underestimates its item's frequency by at most n/(k+1), where n is the number of items the
task saw, so the summed counters underestimate by at most T/(k+1) overall.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The summary functions below run in Python workers; shipping them by value means the
# workers need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most k counters, subtracting the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _misra_gries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column]
            seen += len(values)
            batch_counts = values.value_counts(dropna=False)
            counters = _reduce_counters(counters.add(batch_counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64"),
                            "seen": 0})
        # The number of items seen travels on an extra row with a null item and count 0.
        out = pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "seen": [seen]})], ignore_index=True)
        yield out
    return summarize


def heavy_hitters(df: DataFrame, column: str, min_share: float, k: int = 5000) -> DataFrame:
    """(item, count_estimate) for the items of ``column`` that make up at least ``min_share``.

    Guarantees: an item with true share >= ``min_share`` is reported; an item with true share
    below ``min_share - 1/(k+1)`` is not; each estimate is below the true count by at most
    T/(k+1). Null items are not reported.
    """
    summaries = df.select(column).mapInPandas(_misra_gries(column, k),
                                              schema="item string, count long, seen long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))
    total = merged.agg(F.sum("seen").alias("total")).withColumn("_one", F.lit(1))
    # The total is a single row, so attaching it is a broadcast of fixed size.
    with_total = (merged.where(F.col("item").isNotNull()).withColumn("_one", F.lit(1))
                  .join(F.broadcast(total), "_one"))
    threshold = (F.lit(min_share) - F.lit(1.0 / (k + 1))) * F.col("total")
    return with_total.where(F.col("count") >= threshold).select(
        "item", F.col("count").alias("count_estimate"), "total")
