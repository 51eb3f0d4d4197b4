"""Ranking: order rows, cut the first n and number them 1, 2, ...

A cut is ``orderBy().limit()``, which Spark runs as a per-partition top-k followed by a merge
of at most n rows per partition, and per-group cuts up to Spark's window group-limit threshold
use ``row_number() <= n`` over a partitioned window, which Spark pre-limits on each partition
before the shuffle. A cut of millions of rows (a request for "all rows") would push the whole
table through one task that way, so it is numbered instead after a range-partitioned sort: each
partition numbers its own rows and adds the row counts of the partitions before it, taken from
a table with one row per partition. Either way the rows arrive in the order of their numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.workspace import ensure_checkpoint_dir

# Rows that one task may merge and number; larger cuts are numbered after a full sort.
TOP_K_LIMIT = 1_000_000


def measure_order(measure: str | Column, ascending: bool) -> Column:
    """Sort order of a report measure.

    Descending puts NaN first and nulls last; ascending puts nulls first and NaN last.
    (Spark orders NaN above every number, which gives exactly these NaN positions.)
    """
    c = F.col(measure) if isinstance(measure, str) else measure
    return c.asc_nulls_first() if ascending else c.desc_nulls_last()


def tie_order(cols: Sequence[str | Column]) -> list[Column]:
    """Ascending, nulls-first tie breakers (strings compare by code point)."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def top_n(df: DataFrame, order: Sequence[Column], n: int, place: str = "place") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, with their 1-based position in ``place``.

    ``order`` must be a total order on the output columns for a repeatable result. The rows
    arrive in order of ``place``. Nothing runs until the result is asked for, except for cuts
    above ``TOP_K_LIMIT`` rows, which store the sorted table first.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n <= TOP_K_LIMIT:
        cut = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return cut.select(F.row_number().over(w).cast("int").alias(place), "*")
    return number_sorted(df, [], order, place, n).orderBy(place)


def group_limit_threshold(spark) -> int:
    """The largest per-group cut Spark pre-limits on each partition before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    place: str = "place") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered within the group.

    Up to Spark's window group-limit threshold the cut is a window that Spark limits per
    partition before the shuffle; a larger cut would sort a whole group in one task, so it
    is numbered after a range-partitioned sort instead.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n <= group_limit_threshold(df.sparkSession):
        w = Window.partitionBy(*groups).orderBy(*order)
        ranked = df.withColumn(place, F.row_number().over(w).cast("int"))
        return ranked.where(F.col(place) <= n)
    return number_sorted(df, groups, order, place, n)


def number_sorted(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                  place: str = "place", n: int = 2**31 - 1) -> DataFrame:
    """Number the first ``n`` rows of each group in ``order`` without sending a group to one task.

    The rows are range-partitioned and sorted by (groups, order); the sorted result is
    checkpointed so partition boundaries are fixed, then each row's number is its position
    inside its partition plus the count of same-group rows in all earlier partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group_cols = [F.col(g) for g in groups]
    sorted_df = df.orderBy(*[c.asc_nulls_first() for c in group_cols], *order)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = tagged.checkpoint(eager=True)
    # monotonically_increasing_id = (partition << 33) + position within the partition.
    tagged = tagged.withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1)))
    keys = [*groups, "_part"]
    firsts = tagged.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, partition): bounded by partitions x groups-per-partition.
    offsets = firsts.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_first",
                            F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_before"))
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    joined = tagged.join(offsets, on=cond, how="inner")
    rank = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return joined.where(rank <= n).select(rank.cast("int").alias(place), *df.columns)
