"""Near-duplicate documents: an inverted join over MinHash signature coordinates.

Each document's set of word shingles gets a signature of ``COORDINATES`` minima, and each
(coordinate, value) is a posting key. Two sets of similarity s agree in about s * COORDINATES
keys, so a pair must collide in ``least`` of them. The join does not merge all posting lists:

- skip: documents with the same set are one entry, keys that one entry holds are dropped, and
  so are entries left with fewer than ``least`` keys;
- prefix: two signatures with ``least`` common keys share one among each one's
  COORDINATES - least + 1 rarest keys, so only those are posted.

Within a posting list every entry is compared with one pivot, not with each other. The pivot is
the entry whose keys are the most common, which in a group of edited copies is their original.
Pairs that pass the collision count are confirmed on the full shingle sets. Lists whose entries
are still in different components are then compared across those components, so that no link
between components is lost to the choice of pivots. What each of two entries shares with the pivot,
counted in PARTS parts of the pivot's set, bounds what they share with each other; few pairs of
copies that are edited at different places pass that bound.

Before any pair is formed, entries leave that have too many shingles of their own: no pair can
share more than the shingles of an entry that occur in other entries. In a large group of edited
copies this removes the copies that are edited too much to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.shingles import WordHashes, shingle_hashes
from cinelens.operators.components import connected_components
from cinelens.workspace import Staging

COORDINATES = 48
PARTS = 64
FACTORS = np.random.default_rng(5).integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def posting_keys(shingles: np.ndarray) -> np.ndarray:
    """The signature: per coordinate the smallest 32-bit hash of the set, with the coordinate above it."""
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), 8192):
        part = (FACTORS[:, None] * shingles[None, i:i + 8192]) >> np.uint64(32)
        np.minimum(least, part.min(axis=1), out=least)
    return ((np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | least).astype(np.int64)


def set_id(shingles: np.ndarray) -> int | None:
    """Signed 64-bit hash that names a shingle set; None for the empty set."""
    if not len(shingles):
        return None
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, keys) of each document; set_id and keys are null for empty sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, ids, keys = [], [], []
            for text in batch["text"]:
                shingles = shingle_hashes(text.as_py(), size, hashes)
                sizes.append(len(shingles))
                ids.append(set_id(shingles))
                keys.append(posting_keys(shingles) if len(shingles) else None)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                                   "set_id": pa.array(ids, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_id long, keys array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, shingles) for the sets in ``wanted`` (doc_id, set_id), as sorted 64-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [(i.as_py(), shingle_hashes(t.as_py(), size, hashes)) for i, t in zip(batch["set_id"], batch["text"])]
            found = [(i, s.view(np.int64)) for i, s in found if set_id(s) == i]  # not another row with the same doc_id
            yield pa.record_batch({"set_id": pa.array([i for i, _ in found], pa.int64()),
                                   "shingles": pa.array([s for _, s in found], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set_id", "text") \
        .mapInArrow(sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def intersections(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, both, parts): sizes of the full sets of each pair (a, b) and of their intersection.

    ``parts`` splits the size of the intersection by the shingles' remainder modulo PARTS.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(batch["x"], batch["y"])]
            shared = [np.intersect1d(x, y, assume_unique=True) for x, y in pairs]
            counts = {"n_a": [len(x) for x, _ in pairs], "n_b": [len(y) for _, y in pairs], "both": [len(s) for s in shared]}
            parts = [np.bincount(s % PARTS, minlength=PARTS) for s in shared]
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], **{k: pa.array(v, pa.int64()) for k, v in counts.items()},
                                   "parts": pa.array(parts, pa.list_(pa.int32()))})

    return pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, n_a long, n_b long, both long, parts array<int>")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text, ...).

    Documents are linked when their shingle sets have 100 * intersection >= percent * union;
    component_id is the smallest doc_id that links reach, and ``kept`` marks that document.
    Texts that are null, empty or without words are linked with nothing. Rows without a doc_id
    cannot be linked either: they are kept, with a null component. Rows that repeat a doc_id
    are judged by their own text and share the mark if they hold the smallest id.
    """
    share = percent / 100
    least = max(1, int(COORDINATES * share - 4.2 * (COORDINATES * share * (1 - share)) ** 0.5))
    stage = Staging(docs.sparkSession, "near_duplicates")
    signed = stage.write(signatures(docs, size))
    entries = stage.write(signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")))

    posted = entries.select("set_id", F.explode("keys").alias("key"))
    frequent = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # An entry's keys that nobody shares are its rarest, so they use up places of its prefix.
    prefix = F.slice(F.sort_array("shared"), 1, F.greatest(F.lit(0), F.size("shared") - (least - 1)))
    weight = F.aggregate("shared", F.lit(0).cast("long"), lambda total, k: total + k.n).alias("weight")
    lists = stage.write(posted.join(frequent, "key").groupBy("set_id")
                        .agg(F.collect_list(F.struct("n", "key")).alias("shared"))
                        .where(F.size("shared") >= least)
                        .select("set_id", weight, F.explode(prefix).alias("entry"))
                        .select("set_id", "weight", F.col("entry.key").alias("key")))

    members = lists.select("set_id").distinct().join(entries, "set_id").select("doc_id", "set_id")
    sets = stage.write(shingle_sets(docs, members, size))
    shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    known = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    common = shingles.join(known, "shingle").groupBy("set_id").agg(F.count("*").alias("common"))
    able = stage.write(common.join(entries, "set_id").where(F.col("common") * 100 >= F.col("n") * percent)
                       .select("set_id", "n", "common", "keys"))
    lists = stage.write(lists.join(able.select("set_id", "n", "common"), "set_id"))

    def colliding(pairs: DataFrame) -> DataFrame:
        """Distinct pairs (a, b) that agree in enough coordinates."""
        keys = lambda p: able.select(F.col("set_id").alias(p), F.col("keys").alias(f"keys_{p}"))
        return pairs.select("a", "b").distinct().join(keys("a"), "a").join(keys("b"), "b").where(
            F.size(F.array_intersect("keys_a", "keys_b")) >= least).select("a", "b")

    pivots = lists.groupBy("key").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("b"))
    stars = stage.write(intersections(
        lists.join(pivots, "key").select(F.col("set_id").alias("a"), "b").distinct(), sets))
    alike = F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent
    links = stars.where(alike & (F.col("a") != F.col("b"))).select("a", "b")

    groups = stage.write(connected_components(links))
    placed = lists.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left") \
        .select("key", F.col("set_id").alias("a"), "n", "common", F.coalesce("component", "set_id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    # What two entries share is in the pivot of their list or not, which bounds it by what each shares with the pivot.
    left = stage.write(placed.join(mixed.select("key"), "key").join(pivots, "key")
                       .join(stars.select("a", "b", "both", "parts"), ["a", "b"])
                       .select("key", "a", "n", "component", F.col("both").alias("inside"), "parts",
                               F.greatest(F.col("common") - F.col("both"), F.lit(0)).alias("outside")))
    right = left.select("key", *[F.col(c).alias(f"{c}_b") for c in ("a", "n", "component", "inside", "parts", "outside")])
    inside = F.aggregate(F.zip_with("parts", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    # intersection / union >= p / 100 means intersection >= p * (both sizes) / (100 + p).
    enough = lambda most: (most + F.least("outside", "outside_b")) * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent
    across = left.join(right, "key").where(
        (F.col("a") < F.col("a_b")) & (F.col("component") != F.col("component_b"))
        & enough(F.least("inside", "inside_b")) & enough(inside)).select("a", F.col("a_b").alias("b"))
    more = stage.write(intersections(colliding(across), sets).where(alike).select("a", "b"))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    labelled = entries.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left") \
        .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stage.write(labelled.join(smallest, "component").select("set_id", "component_id"))
    found = signed.join(named, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
