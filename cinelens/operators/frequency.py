"""Counting operators: rows per key, array elements, one row per key.

All are hash aggregations with a map-side partial step, so a very common key (a word
like "the", a person with a tenth of all credits) is combined inside each task before
the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, name: str = "frequency") -> DataFrame:
    """(key, count of rows) for each value of ``key``; null is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_elements(df: DataFrame, array_col: str, element: str = "word",
                   name: str = "frequency") -> DataFrame:
    """(count, element) over every element of an array column; null or empty arrays add nothing."""
    exploded = df.select(F.explode(array_col).alias(element))
    return exploded.groupBy(element).agg(F.count(F.lit(1)).alias(name)).select(name, element)


def one_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with the smallest non-null value (by code point), null if none."""
    return df.groupBy(key).agg(F.min(value).alias(value))
