"""The catalogue as stored tables.

Tables are bound lazily, on first use, so a job that needs only titles reads only the
titles files. Reading goes through the Parquet source, so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinelens.sources.schemas import TABLE_SCHEMAS
from cinelens.sources.tsv_files import read_catalog_tsv


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one catalogue table stored under ``root`` as ``<name>.<fmt>`` under its fixed schema.

    Passing the schema skips schema discovery over the files' footers when the table is bound.
    With the format ``tsv`` the table is read from its tab-separated source file (``title.basics.tsv`` ...).
    """
    if fmt == "tsv":
        return read_catalog_tsv(spark, root, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).format(fmt).load(os.path.join(root, f"{name}.{fmt}"))


def stream_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table stored as ``<name>.<fmt>`` under ``root``, a file or a folder of part files, as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a file; a plain path must be a folder for Spark's file streams.
    return reader.format(fmt).load(os.path.join(root, f"{{{name}.{fmt}}}"))


class Catalog:
    """Lazily bound catalogue tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "Catalog":
        """A catalogue over DataFrames the caller already has (any source)."""
        return cls(spark, root="", tables=tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if not self.root:
                raise KeyError(f"table {name!r} was not given")
            self._tables[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._tables[name]

    @property
    def titles(self) -> DataFrame:
        return self.table("titles")

    @property
    def people(self) -> DataFrame:
        return self.table("people")

    @property
    def credits(self) -> DataFrame:
        return self.table("credits")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def rating_updates(self) -> DataFrame:
        return self.table("rating_updates")

    @property
    def tsv_lines(self) -> DataFrame:
        return self.table("tsv_lines")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")


def load_catalog(spark: SparkSession, root: str, fmt: str = "parquet") -> Catalog:
    """Bind the catalogue stored under ``root``; nothing is read until a job runs."""
    return Catalog(spark, root, fmt)
