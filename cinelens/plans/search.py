"""Term weights of titles for search and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.text import tokenize


def term_counts(titles: DataFrame) -> DataFrame:
    """(title_id, word, tf): occurrences of each distinct non-empty token in each titled row.

    Repeated titles rows are separate documents and give repeated rows here.
    """
    tokens = F.filter(tokenize("title"), lambda w: w != "")
    counted = F.transform(F.array_distinct(tokens),
                          lambda t: F.struct(t.alias("word"), F.size(F.filter(tokens, lambda x: x == t)).alias("tf")))
    docs = titles.where(F.col("title").isNotNull())
    return docs.select("title_id", F.explode(counted).alias("t")).select("title_id", "t.word", "t.tf")


def tfidf_title_vectors(titles: DataFrame) -> DataFrame:
    """(title_id, word, weight) with weight = tf * ln((N + 1) / (df + 1)).

    N is the number of titled rows and df the number of them containing the word. The
    document count is one row, attached by a broadcast of fixed size.
    """
    counts = term_counts(titles)
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = titles.where(F.col("title").isNotNull()).agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    weighted = (counts.join(doc_freq, "word")
                .withColumn("_one", F.lit(1)).join(F.broadcast(n_docs), "_one"))
    weight = F.col("tf") * F.log((F.col("n") + 1.0) / (F.col("df") + 1.0))
    return weighted.select("title_id", "word", weight.cast("double").alias("weight"))
