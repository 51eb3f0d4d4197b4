"""Vectors of title words from the company they keep, and the words closest to each other.

A word's vector is the sum of fixed random signs of the words it shares titles with. The cosine of two such vectors
estimates that of the words' co-occurrence counts, so nothing has to be trained and no vocabulary is gathered: each
task sums up its titles, and the sums are added up per word.

Neighbours are looked for among words that lie close in one of several orders. An order sorts the words by the signs
of random projections, so that words with similar vectors tend to stand together, and is cut into blocks that are
compared whole. The work grows with the number of words, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.functions.text import distinct_words
from cinelens.operators.ranking import number_sorted
from cinelens.workspace import Staging

BLOCK_WORDS = 2_000
ORDER_BITS = 48


def word_signs(word: str, size: int) -> np.ndarray:
    """``size`` signs that depend on the word alone."""
    bits = b"".join(blake2b(word.encode(), digest_size=32, salt=i.to_bytes(2, "little")).digest() for i in range(-(-size // 256)))
    return np.unpackbits(np.frombuffer(bits, np.uint8))[:size] * 2.0 - 1


def word_vectors(titles: DataFrame, size: int = 64) -> DataFrame:
    """(word, vector): one row per title word; a word that is always alone has a vector of zeros.

    Every titles row counts, repeated ones too; a word counts once in a row.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for r in batch["words"].to_pylist() if r]
            if not rows:
                continue
            words, at = np.unique(np.array(list(chain.from_iterable(rows)), object), return_inverse=True)
            signs = np.stack([word_signs(w, size) for w in words])
            own = signs[at]
            starts = np.cumsum([0, *map(len, rows[:-1])])
            company = np.repeat(np.add.reduceat(own, starts), list(map(len, rows)), axis=0) - own
            order = np.argsort(at, kind="stable")  # every word is there, so each has a first place in the order
            sums = np.add.reduceat(company[order], np.searchsorted(at[order], np.arange(len(words))))
            yield pa.record_batch({"word": pa.array(words.tolist(), pa.string()), "part": pa.FixedSizeListArray.from_arrays(
                pa.array(sums.ravel()), size).cast(pa.list_(pa.float64()))})

    parts = titles.select(distinct_words("title").alias("words")).mapInArrow(add_up, "word string, part array<double>")
    return parts.groupBy("word").agg(Summarizer.sum(array_to_vector("part")).alias("v")).select("word", vector_to_array("v").alias("vector"))


def word_neighbours(titles: DataFrame, k: int = 10, size: int = 64, orders: int = 4) -> DataFrame:
    """(word, place, neighbour, similarity): for each word ``k`` of the most similar others, nearest first.

    Similarity is the cosine of the words' vectors. Words that never share a title with another take no part.
    """
    stage = Staging(titles.sparkSession, "word_neighbours")
    vectors = stage.write(word_vectors(titles, size).where(F.exists("vector", lambda x: x != 0)))
    n_words = vectors.count()
    blocks = max(1, n_words // max(BLOCK_WORDS, k + 1))

    def put_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(size).normal(size=(orders, size, ORDER_BITS))
        for batch in batches:
            vector = np.asarray(batch["vector"].flatten()).reshape(-1, size)
            for i in range(orders):
                key = (vector @ planes[i] > 0) @ (1 << np.arange(ORDER_BITS, dtype=np.int64))
                yield pa.record_batch([batch["word"], batch["vector"], pa.array(np.full(len(vector), i, np.int32)), pa.array(key)],
                                      ["word", "vector", "sorting", "key"])

    def compare(block: pa.Table) -> pa.Table:
        names = np.array(block["word"].to_pylist(), object)
        units = np.asarray(block["vector"].combine_chunks().flatten()).reshape(-1, size)
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        near = units @ units.T
        np.fill_diagonal(near, -2)
        most = min(k, len(names) - 1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :most]
        return pa.table({"word": pa.array(np.repeat(names, most).tolist(), pa.string()), "neighbour": pa.array(names[best.ravel()].tolist(), pa.string()),
                         "similarity": np.clip(np.take_along_axis(near, best, axis=1).ravel(), -1, 1)})

    sorted_words = vectors.mapInArrow(put_in_order, "word string, vector array<double>, sorting int, key long")
    numbered = number_sorted(sorted_words, ["sorting"], [F.col("key"), F.col("word")])
    # Blocks of one order are equally large, so that each word has k others in its block.
    found = numbered.groupBy("sorting", F.expr(f"(place - 1L) * {blocks} div {max(1, n_words)}").alias("block")) \
        .applyInArrow(compare, "word string, neighbour string, similarity double")
    # The last digits of a similarity depend on the block it was found in.
    pairs = found.groupBy("word", "neighbour").agg(F.max("similarity").alias("similarity"))
    ranked = pairs.withColumn("place", F.row_number().over(Window.partitionBy("word").orderBy(F.desc("similarity"), "neighbour")).cast("int"))
    return ranked.where(F.col("place") <= k).select("word", "place", "neighbour", "similarity")
