"""Topics of titles by latent Dirichlet allocation, learned by variational Bayes.

Titles are hashed and stored once. In each pass every task infers the topic mixtures of its titles, many
at a time, and adds up how much of each word fell to each topic; Spark sums these counts by word. They
are all that returns to the driver, and their number is bounded by the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.text import tokenize
from cinelens.workspace import Staging

CHUNK_WORDS = 65_536  # words whose titles are inferred together
GATHERED_WORDS = 1_000_000  # words gathered before titles are sorted by length
TOLERANCE = 1e-3  # mean change of a title's topic weights at which its inference ends


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function, for positive numbers."""
    inverse, steps = 1 / (x + 4), x * (x + 3)
    square = inverse * inverse
    series = np.log(x + 4) - 0.5 * inverse - square * (1 / 12 - square * (1 / 120 - square / 252))
    return series - (2 * x + 3) * (2 * steps + 2) / (steps * (steps + 2))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Derivative of ``digamma``."""
    y = x + 6
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)


def infer(words: np.ndarray, topics: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dirichlet parameters (topic, title) of titles of equal length, and the topic shares (topic, place, title) of their words.

    ``words`` has a column for each title, ``topics`` a row of word weights for each topic.
    """
    start = prior[:, None].astype(np.float32)
    likely = np.maximum(np.take(topics, words, axis=1), np.float32(1e-30))
    found, shares = np.empty((len(prior), words.shape[1]), np.float32), np.empty_like(likely)
    title = np.arange(words.shape[1])
    mixture = np.repeat(start + np.float32(len(words) / len(prior)), len(title), axis=1)
    while len(title):
        leaning = np.exp(digamma(mixture)) + np.float32(1e-30)
        scale = 1 / np.einsum("kt,kpt->pt", leaning, likely)
        new = start + leaning * np.einsum("kpt,pt->kt", likely, scale)
        moving = np.abs(new - mixture).mean(axis=0) > TOLERANCE * max(1, len(words) / 100)
        mixture = new
        if moving.sum() <= 0.8 * len(title):  # titles that have settled are put aside
            done = ~moving
            found[:, title[done]] = mixture[:, done]
            shares[:, :, title[done]] = leaning[:, None, done] * likely[:, :, done] * scale[:, done]
            title, mixture, likely = title[moving], mixture[:, moving], np.compress(moving, likely, axis=2)
    return found, shares


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches until they hold GATHERED_WORDS words, or as many titles."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += max(len(batch), len(batch["words"].flatten()))
        if size >= GATHERED_WORDS:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def equally_long(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, words with a column for each row) of the titles that have words, by their number of words."""
    ends, words = np.asarray(lists.offsets), np.asarray(lists.values)
    sizes = np.diff(ends)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows, most = np.flatnonzero(sizes == size), max(1, CHUNK_WORDS // size)
        for i in range(0, len(rows), most):
            yield rows[i:i + most], words[ends[rows[i:i + most]] + np.arange(size)[:, None]]


def better_prior(prior: np.ndarray, mean_log: np.ndarray) -> np.ndarray:
    """One Newton step towards the Dirichlet prior under which mixtures with this mean logarithm are likeliest."""
    total = prior.sum(keepdims=True)
    slope = digamma(total) - digamma(prior) + mean_log
    own, common = -trigamma(prior), trigamma(total)
    step = (slope - (slope / own).sum() / (1 / common + (1 / own).sum())) / own
    return prior - step if (prior - step > 0).all() else prior


def title_topics(titles: DataFrame, k: int = 8, num_features: int = 1 << 16, max_iter: int = 10, seed: int = 7) -> DataFrame:
    """(title_id, topic, topic_weights): each titled row's topic mixture and its main topic.

    Words are hashed to features, so all of them count, and every pass takes in all titles. Titles without words get
    zero weights and a null topic.
    """
    spark = titles.sparkSession
    words = F.filter(tokenize("title"), lambda w: w != "")
    hashed = titles.where(F.col("title").isNotNull()).select("title_id", F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(num_features))).alias("words"))
    # Dealt out evenly, as a few large files would keep a few tasks busy.
    docs = Staging(spark, "title_topics").write(hashed.repartition(2 * spark.sparkContext.defaultParallelism))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, prior = model.value
        counts, logs, n = np.zeros((k, num_features)), np.zeros((k, 1)), 0
        for batch in gathered(batches):
            met, parts = [np.empty(0, np.int64)], [np.empty((k, 0))]
            for rows, words in equally_long(batch["words"]):
                mixture, shares = infer(words, topics, prior)
                met.append(words.ravel())
                parts.append(shares.reshape(k, -1))
                logs += (digamma(mixture) - digamma(mixture.sum(axis=0))).sum(axis=1, keepdims=True, dtype=float)
                n += len(rows)
            word = np.concatenate(met)
            for total, part in zip(counts, np.concatenate(parts, axis=1)):
                total += np.bincount(word, part, num_features)
        met = np.flatnonzero(counts.any(axis=0))
        # Row -1 has the sums over titles.
        yield pa.record_batch([pa.array(np.append(met, -1)), pa.array(np.append(np.zeros(len(met), np.int64), n)), *map(pa.array, np.hstack([counts[:, met], logs]))],
                              ["word", "n", *shares_by_topic])

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, prior = model.value
        for batch in gathered(batches):
            weights = np.zeros((len(batch), k))
            for rows, words in equally_long(batch["words"]):
                mixture = infer(words, topics, prior)[0].astype(float)
                weights[rows] = (mixture / mixture.sum(axis=0)).T
            main = pa.array(weights.argmax(axis=1).astype(np.int32), mask=~weights.any(axis=1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, weights.size + 1, k, dtype=np.int32)), pa.array(weights.ravel()))
            yield pa.record_batch([batch["title_id"], main, lists], ["title_id", "topic", "topic_weights"])

    shares_by_topic = [f"topic_{i}" for i in range(k)]
    prior = np.full(k, 1 / k)
    weights = np.random.default_rng(seed).gamma(100, 1 / 100, (k, num_features))
    for turn in range(max_iter + 1):
        log_topics = digamma(weights) - digamma(weights.sum(axis=1, keepdims=True))
        model = spark.sparkContext.broadcast((np.exp(log_topics).astype(np.float32), prior))
        if turn == max_iter:
            break
        sums = docs.select("words").mapInArrow(count, ", ".join(["word long", "n long", *(f"{c} double" for c in shares_by_topic)])) \
            .groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in shares_by_topic)).toArrow()
        word, n = np.asarray(sums["word"]), np.asarray(sums["n"])
        values = np.array([np.asarray(sums[c]) for c in shares_by_topic]).reshape(k, -1)
        weights = np.full((k, num_features), 1 / k)
        weights[:, word[word >= 0]] += values[:, word >= 0]
        if n.sum():
            prior = better_prior(prior, values[:, word < 0].sum(axis=1) / n.sum())
    return docs.mapInArrow(mix, "title_id string, topic int, topic_weights array<double>")
