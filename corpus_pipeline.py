"""From raw documents to training tokens: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.benchmarks import without_benchmarks
from cinelens.llm.byte_pairs import with_tokens
from cinelens.llm.lines import without_shared_lines
from cinelens.llm.near_duplicates import near_duplicates
from cinelens.llm.quality import with_quality
from cinelens.llm.queries import table, vocabulary
from cinelens.workspace import Staging


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not, by their text and their site."""
    return with_quality(docs, table(spark, sf_dir, "labels")).where("quality >= 0.5").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those left without text go."""
    kept = without_shared_lines(docs).where("n_dropped = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return without_benchmarks(docs, table(spark, sf_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encoded = with_tokens(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          exact.alias("round_trip"))


STAGES = [
    ("quality", good_documents),
    ("shared_lines", own_lines),
    ("near_duplicates", distinct_documents),
    ("benchmarks", unseen_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, storing what each of them keeps."""
    stage = Staging(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = stage.write(function(spark, docs, sf_dir))
    return docs
