"""Tables that change together, kept as versions under one folder.

A version is written beside the earlier ones and does not count until its commit is there: one small file that
appears whole or not at all. Readers therefore see all tables of a version or none, and a run that was stopped is
simply done again. Tables that only grow are stored as one part for each version; others are stored whole. One
writer at a time is assumed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """Committed versions (0, 1, ...) of named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _folder(self, name: str, version: int) -> str:
        return os.path.join(self.root, name, f"_version={version}")

    def latest(self) -> int | None:
        """The last committed version, or None before the first."""
        try:
            return self.spark.read.schema("version int").parquet(os.path.join(self.root, "commits")).agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def write(self, name: str, rows: DataFrame, version: int) -> DataFrame:
        """Store ``rows`` as what ``version`` adds to or makes of table ``name``; only an uncommitted version may be written."""
        last = self.latest()
        if last is not None and version <= last:
            raise ValueError(f"version {version} is already committed")
        rows.write.mode("overwrite").parquet(self._folder(name, version))
        return self.read(name, version)

    def read(self, name: str, version: int) -> DataFrame:
        """Table ``name`` as stored with ``version``."""
        return self.spark.read.parquet(self._folder(name, version))

    def parts(self, name: str, version: int) -> DataFrame:
        """All parts of the growing table ``name`` up to ``version``."""
        return self.spark.read.option("basePath", os.path.join(self.root, name)) \
            .parquet(*(self._folder(name, v) for v in range(version + 1))).drop("_version")

    def commit(self, version: int) -> None:
        """Make ``version`` the current one."""
        self.spark.range(1).select(F.lit(version).alias("version")).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(self.root, "commits", f"_version={version}"))
