"""Previous-row lookups in key order that stay balanced when one key is very large.

A window partitioned by the key would put every row of a hot key (a title refreshed far
more often than others) into one task. Instead the rows are range-partitioned on
(key, order), which splits a large key over several partitions, and the result is
checkpointed so partition boundaries are fixed. Each row takes its predecessor from
within its (key, partition) slice; the first row of a slice takes the last row of the same
key in the partition just before, found with a join on one row per (key, partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.workspace import ensure_checkpoint_dir


def with_previous(df: DataFrame, key: str, order: Sequence[Column], values: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` (the previous row's value in key and ``order``) and ``has_prev``.

    ``order`` must make the order total within a key for a repeatable result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.repartitionByRange(F.col(key).asc_nulls_first(), *order) \
              .sortWithinPartitions(F.col(key).asc_nulls_first(), *order)
    tagged = keyed.select("*", F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_mono")).checkpoint(eager=True)
    tagged = tagged.withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))).drop("_mono")
    slice_w = Window.partitionBy(key, "_part").orderBy("_pos")
    inner = tagged.select("*", F.row_number().over(slice_w).alias("_rn"),
                          *[F.lag(v).over(slice_w).alias(f"_lag_{v}") for v in values])
    lasts = tagged.groupBy(key, "_part").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_pos")).alias("_last"))
    lasts = lasts.select(F.col(key).alias("_lkey"), (F.col("_part") + 1).alias("_lnext"), "_last")
    joined = inner.join(lasts, (F.col(key) == F.col("_lkey")) & (F.col("_part") == F.col("_lnext")), "left")
    first = F.col("_rn") == 1
    prev_cols = [F.when(first, F.col(f"_last.{v}")).otherwise(F.col(f"_lag_{v}")).alias(prefix + v)
                 for v in values]
    has_prev = F.when(first, F.col("_last").isNotNull()).otherwise(F.lit(True)).alias("has_prev")
    return joined.select(*df.columns, *prev_cols, has_prev)
