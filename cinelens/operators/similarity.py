"""Near-duplicate detection for word sets: MinHash with banding, then exact verification.

Comparing every pair of sets is quadratic. Instead each distinct set gets ``bands x rows``
MinHash values (one seeded 64-bit hash per position, minimised over the set's words); a
band is the hash of ``rows`` consecutive values, and two sets become candidates when some
band matches. Sets with Jaccard similarity J match in a band with probability J**rows, so
with 10 bands of 5 rows a pair at J = 0.9 is missed with probability about 1e-4 and a pair
at J = 0.8 with about 2%, while a pair at J = 0.5 becomes a candidate with probability 27%
and at J = 0.3 under 3%. Buckets therefore hold near-identical sets only, not everyone who
shares a common word.

Identical sets are collapsed first, so a bucket never holds repeats of one set. Every
candidate's Jaccard similarity is computed exactly, and only pairs at or above the
threshold are returned, so no reported pair is below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signature(words: str, length: int):
    """``length`` MinHash values of an array of words (seeded xxhash64, minimised)."""
    return F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                       lambda i: F.array_min(F.transform(F.col(words), lambda w: F.xxhash64(i, w))))


def jaccard(a: str, b: str):
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    union = F.size(F.array_union(F.col(a), F.col(b)))
    return inter / union


def similar_sets(sets: DataFrame, id_col: str, words_col: str, threshold: float = 0.8,
                 bands: int = 10, rows: int = 5) -> DataFrame:
    """(id_a, id_b, jaccard) for pairs of rows whose word sets have Jaccard >= ``threshold``.

    ``words_col`` must hold each row's distinct words in sorted order. ``id_a < id_b``.
    """
    keyed = sets.select(F.col(id_col).alias("id"), F.col(words_col).alias("words"),
                        F.xxhash64(words_col).alias("set_key"))
    distinct_sets = keyed.select("set_key", "words").distinct()
    signed = distinct_sets.select("set_key", "words", minhash_signature("words", bands * rows).alias("sig"))
    banded = signed.select(
        "set_key", "words",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                              lambda j: F.struct(j.alias("band"),
                                                 F.xxhash64(F.slice("sig", j * rows + 1, rows)).alias("bucket"))))
        .alias("b")).select("set_key", "words", "b.band", "b.bucket")
    left = banded.select(F.col("set_key").alias("key_a"), F.col("words").alias("words_a"), "band", "bucket")
    right = banded.select(F.col("set_key").alias("key_b"), F.col("words").alias("words_b"), "band", "bucket")
    candidates = (left.join(right, ["band", "bucket"])
                  .where(F.struct("key_a", "words_a") < F.struct("key_b", "words_b"))
                  .select("key_a", "words_a", "key_b", "words_b").distinct())
    sizes_ok = (F.least(F.size("words_a"), F.size("words_b"))
                >= F.lit(threshold) * F.greatest(F.size("words_a"), F.size("words_b")))
    matched = (candidates.where(sizes_ok)
               .withColumn("jaccard", jaccard("words_a", "words_b"))
               .where(F.col("jaccard") >= threshold))
    members_a = keyed.select(F.col("id").alias("id_x"), F.col("set_key").alias("key_a"),
                             F.col("words").alias("words_a"))
    members_b = keyed.select(F.col("id").alias("id_y"), F.col("set_key").alias("key_b"),
                             F.col("words").alias("words_b"))
    across = (matched.join(members_a, ["key_a", "words_a"]).join(members_b, ["key_b", "words_b"])
              .select(F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b"), "jaccard"))
    # Rows with the same set are pairs at similarity 1; this self-join emits only real output pairs.
    same_a = keyed.select(F.col("id").alias("id_a"), "set_key", "words")
    same_b = keyed.select(F.col("id").alias("id_b"), "set_key", "words")
    within = (same_a.join(same_b, ["set_key", "words"]).where(F.col("id_a") < F.col("id_b"))
              .select("id_a", "id_b", F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)
