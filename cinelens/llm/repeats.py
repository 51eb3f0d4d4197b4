"""Passages that occur more than once anywhere in a corpus, to the byte, by suffix arrays.

Texts that share a long string must meet in one suffix array, wherever they are stored. So a text is cut
where its content says: every window of LENGTH bytes has an anchor, the 64 bytes in it with the smallest
hash, and successive windows with the same anchor form a slice. Equal windows have equal anchors, so
slices are sharded by anchor and no window can have its equal in another shard.

A slice that occurs twice as a whole is repeated in all its windows; one copy of it stands for all. Of an
anchor whose slices differ, each distinct slice goes to the anchor's shard. There a suffix array is built
by Larsson-Sadakane refinement, Kasai's common prefixes of neighbouring suffixes are taken from it, and
windows with a common prefix of LENGTH bytes are repeated. A shard that has outgrown its size is split in
parts, and every two parts are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.workspace import Staging

ANCHOR = 64
END = 255  # stands after each slice; it never occurs in UTF-8


def anchor_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes from each position on, by doubling from 8 bytes."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(raw), np.uint64)
    for i in range(8):
        out |= padded[i:i + len(raw)] << np.uint64(8 * i)
    size = 8
    while size < ANCHOR:
        out = (out[:-size] * np.uint64(0x9E3779B97F4A7C15)) ^ (out[size:] + np.uint64(size)) * np.uint64(0xC2B2AE3D27D4EB4F)
        out ^= out >> np.uint64(32)
        size *= 2
    return out[:len(raw) - ANCHOR + 1]


def slices(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first, last window) of the slices of a text of at least ``length`` bytes."""
    hashes = anchor_hashes(raw)
    wide = length - ANCHOR + 1
    n = len(hashes)
    # Smallest hash first, then smallest position, in runs of ``wide``: minima from the left and the right.
    keyed = np.full(-(-n // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
    keyed[:n] = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    blocks = keyed.reshape(-1, wide)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(right[:n - wide + 1], left[wide - 1:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return hashes[at[first]], first, np.append(first[1:], len(at)) - 1


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes or more; only groups still tied are refined."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + len(text)]
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    start = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(start, np.arange(len(text)), 0))
    size = 8
    while size < depth:
        alone = start & np.append(start[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        which = order[tied]
        after = np.where(which + size < len(text), rank[np.minimum(which + size, len(text) - 1)], -1)
        new = np.lexsort((after, rank[which]))
        which, after, group = which[new], after[new], rank[which[new]]
        order[tied] = which
        changed = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        start[tied] = changed
        rank[which] = np.maximum.accumulate(np.where(changed, tied, 0))
        size *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, bytes shared with the one before it in ``order``, exact up to ``most``.

    As in Kasai's algorithm the value falls by one from a position to the next while both suffixes move
    on by one equal byte; only the other positions, and one in every ``most``, are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    i = np.arange(n)
    new = (i % most == 0) | (before <= 0) | (before[i - 1] != before - 1) | (text[i - 1] != text[before - 1])
    value = np.zeros(n, np.int64)
    active = np.flatnonzero(new & (before >= 0))
    padded = np.concatenate([text, np.full(most + 8, END, np.uint8)])
    for at in range(2 * most):
        if not len(active):
            break
        a, b = active + at, before[active] + at
        same = (np.maximum(a, b) < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
        active = active[same]
        value[active] += 1
    base = np.maximum.accumulate(np.where(new, i, 0))
    return np.maximum(value[base] - (i - base), 0)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes also start elsewhere in ``texts``."""
    text = np.frombuffer(b"".join(t + bytes([END]) for t in texts), np.uint8)
    order = suffix_array(text, length)
    shared = common_prefixes(text, order, length)
    again = shared >= length
    again[order[:-1]] |= again[order[1:]]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return [again[e - len(t) - 1:e - length] for t, e in zip(texts, ends)]


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def without_repeats(docs: DataFrame, length: int = 400, shard_bytes: int = 250_000) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Adds to ``docs`` (doc_id, text, ...) the columns n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the remaining bytes, binary, as a run may end within a character), replacing such columns. Texts are
    taken as UTF-8 and judged as they come, not by what is left; no string crosses texts. Null texts count
    as empty. Rows that repeat a text repeat all its strings, so nothing of them stays if they are long enough.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be more than {ANCHOR}")
    stage = Staging(docs.sparkSession, "repeats")
    long_texts = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("doc"), "doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                raw = text.as_py().encode()
                anchors, first, last = slices(np.frombuffer(raw, np.uint8), length)
                names = np.array([xxhash.xxh3_64_intdigest(raw[a:b + length]) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
                # Where a text repeats a short pattern, one slice follows itself: such a stretch is one row.
                new = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
                times = np.diff(np.append(new, len(names)))
                yield pa.record_batch({"doc": pa.array(np.full(len(new), doc)), "anchor": anchors[new].view(np.int64), "slice": names[new].view(np.int64),
                                       "first": first[new], "last": last[new], "until": last[new + times - 1], "times": times})

    # Copies of a text are one text, in which every window is repeated.
    texts = stage.write(long_texts.groupBy("doc").agg(F.count("*").alias("copies"), F.min("doc_id").alias("owner")))
    found = stage.write(long_texts.select("doc", "text").mapInArrow(cut, "doc long, anchor long, slice long, first long, last long, until long, times long"))
    distinct = stage.write(found.groupBy("anchor", "slice").agg(
        F.sum("times").alias("n"), F.min(F.struct("doc", "first", "last")).alias("at")))
    varied = distinct.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1").select("anchor")
    open_slices = stage.write(distinct.join(varied, "anchor").select("anchor", "slice", "at.*"))

    size = F.col("last") - F.col("first") + length
    shards = 1 + (open_slices.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] // shard_bytes)
    shard = F.pmod("anchor", F.lit(shards)).alias("shard")
    parts = stage.write(open_slices.groupBy(shard).agg(F.ceil(F.sum(size) / (2 * shard_bytes)).alias("parts")))
    wanted = open_slices.groupBy("doc").agg(F.collect_list(F.struct("anchor", "slice", "first", "last")).alias("slices")).join(texts, "doc")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch["text"], batch["slices"].to_pylist()):
                raw = text.as_py().encode()
                yield pa.record_batch({"anchor": pa.array([p["anchor"] for p in places], pa.int64()),
                                       "slice": pa.array([p["slice"] for p in places], pa.int64()),
                                       "bytes": pa.array([raw[p["first"]:p["last"] + length] for p in places], pa.binary())})

    def search(group: pa.Table) -> pa.Table:
        group = group.group_by(["anchor", "slice"]).aggregate([("bytes", "min")])  # a repeated row brings a slice again
        rows = [(a, s, x, y) for a, s, flags in zip(group["anchor"].to_pylist(), group["slice"].to_pylist(),
                                                    repeated_windows(group["bytes_min"].to_pylist(), length)) for x, y in runs(flags)]
        a, s, x, y = zip(*rows) if rows else ((), (), (), ())
        return pa.table({k: pa.array(v, pa.int64()) for k, v in (("anchor", a), ("slice", s), ("from", x), ("to", y))})

    # Part i meets part j in the group (smaller, larger) of the two.
    pieces = long_texts.join(wanted, "doc").where(F.col("doc_id").eqNullSafe(F.col("owner"))).select("text", "slices").mapInArrow(take, "anchor long, slice long, bytes binary") \
        .withColumn("shard", shard).join(parts, "shard").withColumn("i", F.pmod("slice", "parts"))
    meeting = pieces.withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .withColumns({"low": F.least("i", "j"), "high": F.greatest("i", "j")})
    partial = stage.write(meeting.select("shard", "low", "high", "anchor", "slice", "bytes").groupBy("shard", "low", "high")
                          .applyInArrow(search, "anchor long, slice long, `from` long, `to` long"))

    whole = found.join(distinct.where("n > 1").select("anchor", "slice"), ["anchor", "slice"]).select("doc", "first", F.col("until").alias("last"))
    some = found.join(partial, ["anchor", "slice"]).select(
        "doc", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    copied = texts.where("copies > 1").select("doc", F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    spans = stage.write(whole.union(some).union(copied).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("_spans")))

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct({"n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})
        for text_batch, span_batch in batches:
            out = []
            for text, places in zip(text_batch, span_batch):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                for p in places.as_py() or ():
                    edges[p["first"]] += 1
                    edges[len(raw) if p["last"] is None else p["last"] + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                out.append({"n_removed": int(gone.sum()), "n_spans": len(runs(gone)), "kept": raw[~gone].tobytes()})
            yield pa.array(out, kind)

    done = docs.withColumn("_doc", F.xxhash64("text")).join(spans.withColumnRenamed("doc", "_doc"), "_doc", "left") \
        .withColumn("_rest", rest("text", "_spans"))
    return done.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                             **{c: F.col(f"_rest.{c}") for c in ("n_removed", "n_spans", "kept")}}).drop("_doc", "_spans", "_rest")
