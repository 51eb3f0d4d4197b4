"""Learned models: held-out quality against simple baselines, and output shape."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelens import queries as Q
from cinelens.plans import word_vectors
from cinelens.plans.topics import title_topics
from cinelens.plans.word_vectors import word_signs
from tests.compare import duck_rows
from tests.conftest import data_root


def company(titles):
    """For each word, in how many title rows it meets each other word."""
    counts = defaultdict(Counter)
    for (title,) in titles:
        found = {w for w in re.split("[ \t\n\x0b\f\r]", (title or "").lower()) if w}
        for w in found:
            counts[w].update(found - {w})
    return counts


def test_every_word_has_a_vector_of_its_company(spark):
    titles = Q.load_catalog(spark, data_root("odd")).titles
    counts = company(titles.select("title").collect())
    vectors = {r.word: r.vector for r in Q.title_word_embeddings(spark, data_root("odd")).collect()}
    assert set(vectors) == set(counts)
    for word in sorted(counts)[::50]:
        expected = sum((n * word_signs(w, 64) for w, n in counts[word].items()), np.zeros(64))
        assert vectors[word] == pytest.approx(expected.tolist())


@pytest.mark.parametrize("block_words", [2_000, 300])
def test_neighbours_keep_similar_company(spark, monkeypatch, block_words):
    monkeypatch.setattr(word_vectors, "BLOCK_WORDS", block_words)
    counts = company(Q.load_catalog(spark, data_root("sf0.01")).titles.select("title").collect())
    near = defaultdict(list)
    for r in Q.word_neighbours(spark, data_root("sf0.01")).orderBy("word", "place").collect():
        near[r.word].append(r)
    assert {w for w, c in counts.items() if c} == set(near)
    for word, found in near.items():
        assert [r.place for r in found] == list(range(1, 11)) and len({r.neighbour for r in found} - {word}) == 10
        assert [r.similarity for r in found] == sorted((r.similarity for r in found), reverse=True)
    length = {w: math.sqrt(sum(n * n for n in c.values())) for w, c in counts.items()}
    cosine = lambda a, b: sum(n * counts[b][w] for w, n in counts[a].items()) / (length[a] * length[b] or 1)
    asked = [w for w, c in sorted(counts.items()) if len(c) >= 20]
    chosen = np.mean([cosine(w, r.neighbour) for w in asked for r in near[w]])
    anyone = np.mean([cosine(w, o) for w in asked[::10] for o in counts if o != w])
    assert chosen >= 1.5 * anyone


def test_topics_are_mixtures(spark):
    root = data_root("sf0.01")
    topics = Q.title_topics(spark, root)
    total = F.aggregate("topic_weights", F.lit(0.0), lambda a, x: a + x)
    stats = topics.select(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("topic").isNotNull(), F.abs(total - 1))).alias("err"),
        F.max(F.when(F.col("topic").isNull(), total)).alias("unassigned_mass"),
        F.count("topic").alias("assigned"),
        F.min("topic").alias("lo"), F.max("topic").alias("hi")).first()
    _, titled = duck_rows(root, "SELECT count(*) FROM titles WHERE title IS NOT NULL")
    _, with_words = duck_rows(root, "SELECT count(*) FROM titles WHERE trim(title, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) != ''")
    assert stats.n == titled[0][0]
    assert stats.assigned == with_words[0][0]
    assert stats.err < 1e-6 and (stats.unassigned_mass or 0.0) == 0.0
    assert stats.lo >= 0 and stats.hi < 8


def test_topics_read_titles_once_and_tell_themes_apart(spark):
    # Made-up titles of two themes that share no word.
    themes = ["storm sea ship wave harbour sailor".split(), "court judge trial lawyer verdict jury".split()]
    rng = np.random.default_rng(2)
    rows = [(f"tt{i}", " ".join(rng.choice(themes[i % 2], 1 + i % 7))) for i in range(600)] + [("tt600", " "), ("tt601", None)]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(title):
        reads.add(1)
        return title

    titles = spark.createDataFrame(rows, "title_id string, title string").select("title_id", read.asNondeterministic()("title").alias("title"))
    found = {r.title_id: r for r in title_topics(titles, k=2).collect()}
    assert reads.value == len(rows)
    assert len(found) == 601 and found["tt600"].topic is None and found["tt600"].topic_weights == [0, 0]
    assert {found[f"tt{i}"].topic for i in range(0, 600, 2)} != {found[f"tt{i}"].topic for i in range(1, 600, 2)}
    assert len({(i % 2, found[f"tt{i}"].topic) for i in range(600)}) == 2
