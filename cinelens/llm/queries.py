"""One (spark, root) function per operator: the whole table under ``root`` with standard settings.

Texts and files that the operators give are summed up as digests here, so that results stay small.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cinelens.llm.benchmarks import benchmark_overlaps
from cinelens.llm.byte_pairs import with_tokens
from cinelens.llm.lines import without_shared_lines
from cinelens.llm.near_duplicates import near_duplicates
from cinelens.llm.neighbours import nearest_neighbours
from cinelens.llm.quality import with_quality
from cinelens.llm.repeats import without_repeats
from cinelens.llm.token_counts import with_token_counts
from cinelens.llm.token_files import read_token_files, write_token_files
from cinelens.llm.toxicity import example_texts, fit_toxicity, toxicity
from cinelens.workspace import job_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its group of near copies (word shingles at least 85 % alike)."""
    return near_duplicates(table(spark, root, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the alignment."""
    return benchmark_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    docs = with_tokens(table(spark, root, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
                       sha256(F.col("decoded")).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    docs = without_repeats(table(spark, root, "documents"), length=400)
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document from its text and its site, and whether it is kept."""
    docs = with_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return docs.select("doc_id", "evidence", "site_quality", "quality", (F.col("quality") >= 0.5).alias("kept"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document has."""
    docs = without_shared_lines(table(spark, root, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(*example_texts(docs, labels.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 512 tokens."""
    docs = with_token_counts(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), limit=512)
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit")


@F.arrow_udf(LongType())
def ids_crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    for lists in batches:
        ids, ends = np.asarray(lists.values, "<u4"), np.asarray(lists.offsets)
        yield pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())


def stored_tokens(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Place, number and checksum of each document's tokens, as read back from the files they were written to."""
    path = job_folder(spark, "token_files", run_id)
    write_token_files(table(spark, root, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32"))
