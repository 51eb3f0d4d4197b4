"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Each tree gives every vector a string of BITS bits, one per random hyperplane. Two vectors at an angle
agree in a bit with a chance that only the angle decides, so that the chance of sharing a prefix is
known. A tree is kept as parts of its sorted strings. A query first looks at the rows around its own
string in each tree. The angle of the k-th best of them then says how short a prefix has to be for
nearer rows to share it in some tree with the wanted chance, whatever the number of rows. All rows with
this prefix are compared exactly; where that is no less work than comparing every row once, every row
is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.workspace import Staging

BITS = 32
MOST_TOP_BITS = 12
ROUNDING = 1e-9
SCORES_AT_ONCE = 4_000_000


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each batch by the length of their vectors ``v``, with these as a matrix."""
    for batch in batches:
        sizes = np.array([len(v) for v in batch["v"]], np.int64)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            yield int(size), part, matrix(part["v"])


def hash_strings(vectors: np.ndarray, tree: int) -> np.ndarray:
    """Strings of BITS signs, the first sign in the highest bit."""
    planes = np.random.default_rng([tree, vectors.shape[1]]).normal(size=(vectors.shape[1], BITS))
    return ((vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).astype(np.int64)


def prefix_range(strings: np.ndarray, queries: np.ndarray, depth: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``strings`` of ``bits`` bits share the first ``depth`` with each query: start and end."""
    low = queries >> (bits - depth) << (bits - depth)
    return np.searchsorted(strings, low), np.searchsorted(strings, low + (1 << (bits - depth)))


def safe_depth(cosine: np.ndarray, trees: int, recall: float) -> np.ndarray:
    """The longest prefix that a row of at least this cosine shares in one of the trees with chance ``recall``."""
    agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    in_one_tree = 1 - (1 - recall) ** (1 / trees)
    with np.errstate(divide="ignore"):
        depth = np.log(in_one_tree) / np.minimum(np.log(agree), -1e-9)
    return np.clip(depth, 0, BITS).astype(np.int64)


@dataclass(frozen=True)
class Parts:
    """Where one tree's rows lie: the first and last part of each bucket, a bucket being the rows with equal first bits."""

    buckets: np.ndarray
    before: np.ndarray  # rows in earlier buckets, and the number of all rows at the end
    first: np.ndarray
    last: np.ndarray


def lay_out(counts: list[tuple[int, int, int]], part_rows: int) -> dict[int, Parts]:
    """Parts of about ``part_rows`` rows for each tree, from (tree, bucket, rows).

    Small buckets share a part; a large one is spread over several.
    """
    trees, start = {}, 0
    rows = np.array(sorted(counts), np.int64).reshape(-1, 3)
    for tree in np.unique(rows[:, 0]):
        _, buckets, n = rows[rows[:, 0] == tree].T
        before = np.concatenate([[0], np.cumsum(n)])
        trees[int(tree)] = Parts(buckets, before, start + before[:-1] // part_rows, start + (before[1:] - 1) // part_rows)
        start = int(trees[int(tree)].last[-1]) + 1
    return trees


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 10, candidates: int = 50_000,
                       block_rows: int = 20_000, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``vectors`` found for each query, best first.

    Both tables have vec_id and embedding (array of numbers). A row is not its own neighbour; equal
    scores go to the smaller vec_id. Rows without an id, and vectors that are null, empty or zero or
    hold nulls or non-finite numbers, take no part; vectors are compared with those of the same length
    only. Equal vectors are searched as one and listed one by one. Each of the nearest rows is found with
    a chance of about ``recall`` or more. ``candidates`` rows are compared at first, to learn how far the
    search has to go.
    """
    stage = Staging(vectors.sparkSession, "neighbours")
    kinds = {df.schema["embedding"].dataType.simpleString() for df in (vectors, queries)}
    kind = "array<float>" if kinds == {"array<float>"} else "array<double>"

    def usable(df: DataFrame) -> DataFrame:
        e = F.col("embedding").cast(kind)
        finite = F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return df.select(F.col("vec_id").cast("long"), e.alias("v")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    # k + 1 ids of equal vectors are enough: the query's own may be among them.
    same = Window.partitionBy("h1", "h2").orderBy("vec_id")
    keyed = usable(vectors).distinct().withColumns({"h1": F.xxhash64("v"), "h2": F.hash("v")})
    first = keyed.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    entries = stage.write(first.groupBy("h1", "h2").agg(F.min_by("v", "vec_id").alias("v"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = stage.write(usable(queries).distinct())
    n_entries = entries.count()
    top = min(MOST_TOP_BITS, (n_entries // block_rows).bit_length() + 4)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, _, rows in by_length(batches):
            for tree in range(trees):
                buckets, n = np.unique(hash_strings(rows, tree) >> (BITS - top), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(n), size * trees + tree)), pa.array(buckets), pa.array(n)], ["tree", "bucket", "n"])

    counts = entries.select("v").mapInArrow(count_buckets, "tree long, bucket long, n long").groupBy("tree", "bucket").agg(F.sum("n"))
    layout = lay_out([tuple(r) for r in counts.collect()], block_rows)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for each tree, with its string and part."""
        for size, batch, rows in by_length(batches):
            salt = batch["ids"].flatten().to_numpy()[batch["ids"].offsets.to_numpy()[:-1] - batch["ids"].offsets[0].as_py()]
            for tree in range(trees):
                at, strings = layout[size * trees + tree], hash_strings(rows, tree)
                bucket = np.searchsorted(at.buckets, strings >> (BITS - top))
                part = at.first[bucket] + salt % (at.last[bucket] - at.first[bucket] + 1)
                yield pa.record_batch([batch["ids"], batch["v"], pa.array(strings), pa.array(part)], ["ids", "v", "string", "part"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for each part that it has to see; ``depth`` is null for a first look around its string."""
        for size, batch, rows in by_length(batches):
            if size * trees not in layout:
                continue
            ats = [layout[size * trees + tree] for tree in range(trees)]
            strings = [hash_strings(rows, tree) for tree in range(trees)]
            floor = batch["floor"].to_numpy(zero_copy_only=False)
            looking = np.isnan(floor)
            depth = safe_depth(np.where(looking, 1, floor), trees, recall)
            ranges = [prefix_range(at.buckets, s >> (BITS - top), np.minimum(depth, top), top) for at, s in zip(ats, strings)]
            whole = ~looking & (sum(at.before[b] - at.before[a] for at, (a, b) in zip(ats, ranges)) >= ats[0].before[-1])
            depth = np.where(whole, 0, depth)
            for tree, (at, s, (a, b)) in enumerate(zip(ats, strings, ranges)):
                own = np.minimum(np.searchsorted(at.buckets, s >> (BITS - top)), len(at.buckets) - 1)
                a, b = np.where(whole, 0, np.where(looking, own, a)), np.where(whole, len(at.buckets), np.where(looking, own + 1, b))
                seen = np.flatnonzero((b > a) & (~whole | (tree == 0)))
                low, high = at.first[a[seen]], at.last[b[seen] - 1]
                low = np.where(looking[seen], low + batch["vec_id"].to_numpy()[seen] % (high - low + 1), low)
                n = np.where(looking[seen], 1, high - low + 1)
                row = np.repeat(seen, n)
                part = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                for i in range(0, len(row), 10_000):
                    some = row[i:i + 10_000]
                    yield pa.record_batch([*batch.take(pa.array(some)).columns, pa.array(s[some]), pa.array(depth[some], mask=looking[some]),
                                           pa.array(part[i:i + 10_000])], [*batch.schema.names, "string", "depth", "part"])

    def compare(block: pa.Table, asking: pa.Table) -> pa.Table:
        """The best ``k`` rows of a part for each query, leaving out those below its ``floor``."""
        out = []
        if len(block) and len(asking):
            block = block.take(pa.array(np.argsort(block["string"].to_numpy(), kind="stable")))
            strings, rows, ids = block["string"].to_numpy(), matrix(block["v"]), block["ids"].to_pylist()
            norms, smallest = np.sqrt((rows * rows).sum(axis=1)), np.array([i[0] for i in ids])
            units, wanted, names = rows / norms[:, None], matrix(asking["v"]), asking["vec_id"].to_pylist()
            lengths = np.sqrt((wanted * wanted).sum(axis=1))
            floor = np.nan_to_num(asking["floor"].to_numpy(), nan=-2.0) - ROUNDING
            looking, asked_strings = asking["depth"].is_null().to_numpy(), asking["string"].to_numpy()
            start, end = prefix_range(strings, asked_strings, asking["depth"].fill_null(0).to_numpy())
            half = max(k + 1, candidates // trees // 2)
            around = np.clip((np.searchsorted(strings, asked_strings) + half // 2) // half - 1, 0, max(0, (len(rows) - 1) // half - 1)) * half
            start, end = np.where(looking, around, start), np.where(looking, np.minimum(around + 2 * half, len(rows)), end)
            ranges, of = np.unique(np.stack([start, end], axis=1), axis=0, return_inverse=True)
            order, bounds = np.argsort(of.ravel(), kind="stable"), np.cumsum(np.bincount(of.ravel(), minlength=len(ranges)))
            for (a, b), group in zip(ranges.tolist(), np.split(order, bounds[:-1])):
                step = max(1, SCORES_AT_ONCE // max(1, b - a))
                for some in (group[i:i + step] for i in range(0, len(group), step) if b > a):
                    for q, near in zip(some.tolist(), (wanted[some] / lengths[some, None]) @ units[a:b].T):
                        hits = np.flatnonzero(near >= floor[q])
                        if len(hits) > k + 1:
                            hits = hits[near[hits] >= np.partition(near[hits], -k - 1)[-k - 1] - ROUNDING]
                        # Summed anew in a fixed order: a pair's score must not depend on the rows around it.
                        hits += a
                        scores = (rows[hits] * wanted[q]).sum(axis=1) / (norms[hits] * lengths[q])
                        best = np.lexsort((smallest[hits], -scores))[:k + 1]
                        found = sorted((-float(scores[i]), other) for i in best for other in ids[hits[i]] if other != names[q])
                        out += [(names[q], other, -score) for score, other in found[:k]]
        query, other, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    def search(asking: DataFrame) -> DataFrame:
        """What ``asking`` (vec_id, v, floor) finds in the parts that it is sent to."""
        sent = stage.write(asking.mapInArrow(send, f"vec_id long, v {kind}, floor double, string long, depth long, part long"))
        # A part that very many queries want is copied, and they are dealt over the copies.
        copies = F.broadcast(stage.write(sent.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("copies"))))
        forest = entries.select("ids", "v").mapInArrow(plant, f"ids array<long>, v {kind}, string long, part long").join(copies, "part") \
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
        dealt = sent.join(copies, "part").withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.col("copies"))).drop("copies")
        return stage.write(forest.groupBy("part", "copy").cogroup(dealt.groupBy("part", "copy"))
                           .applyInArrow(compare, "query_id long, vec_id long, score double"))

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    # Without a known k-th best, -1 as the floor makes a query see every row.
    everything = F.lit(-1.0)
    near = search(asked.withColumn("floor", F.lit(float("nan"))))
    floors = ranked(near).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    further = asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", everything))
    return ranked(near.union(search(further))).select("query_id", "rank", "vec_id", "score")
