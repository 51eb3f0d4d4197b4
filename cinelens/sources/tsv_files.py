"""Tab-separated catalogue files, read the way the catalogue's producers write them.

Each file has one header line whose names are ignored: fields bind to the fixed schema by
position. Extra fields are dropped, missing or empty fields become null, blank lines are
skipped and quoting is on. A malformed number nulls that field only (PERMISSIVE mode); the
strict modes either fail the load or silently drop good rows, so they are not used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinelens.sources.schemas import TABLE_SCHEMAS, TSV_FILE_NAMES


def read_tsv(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    """Read tab-separated file(s) with a header line under a declared schema."""
    opts = {"sep": "\t", "header": "true", "mode": "PERMISSIVE"}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.schema(schema).options(**opts).csv(path)


def read_catalog_tsv(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Read one catalogue table from its source file name (``title.basics.tsv`` ...) in ``folder``."""
    return read_tsv(spark, os.path.join(folder, TSV_FILE_NAMES[name]), TABLE_SCHEMAS[name], **options)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a table as tab-separated text with a header, keeping values byte for byte.

    The target must not exist yet; an existing folder is never replaced.
    """
    (df.write.mode("errorifexists")
       .option("sep", "\t").option("header", "true")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
