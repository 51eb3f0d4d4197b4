"""Lines that many documents share, found through a sharded minimal perfect hash.

Every distinct line hash belongs to one shard. A shard's index gives each of its hashes a place of
its own, without gaps, in three arrays: a short fingerprint, the number of documents with the line,
and the smallest doc_id among them. Documents send the hashes of their lines to the shards and look
them up in these arrays. A shard that a very common line makes busy is copied, and its lookups are
spread over the copies, so that no task gets all documents with that line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.workspace import Staging

BLANKS = " \t\n\v\f\r"
INDEX = ("shard long, lookups long, sizes array<long>, taken binary, fingerprints binary, counts binary, owners binary")


def line_hash(line: str, least: int) -> int | None:
    """Signed 64-bit hash of a line's key: blanks stripped, A-Z lower-cased; None for short keys."""
    key = line.strip(BLANKS)
    if len(key) < least:
        return None
    value = xxhash.xxh3_64_intdigest(key.encode().lower())
    return value - (1 << 64) if value >> 63 else value


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each 64-bit key in the table of a level."""
    x = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of distinct keys: on each level the keys alone in their slot stay there."""

    def __init__(self, sizes: list[int], taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.places = np.cumsum(taken) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, tables = [], []
        while len(keys):
            sizes.append(2 * len(keys) + 1)
            at = slots(keys, len(sizes), sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            tables.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(tables) if tables else np.zeros(0, bool))

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key from 0; keys outside the set get any place, or -1."""
        out, rest, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            at = start + slots(keys[rest], level, size)
            found = self.taken[at]
            out[rest[found]] = self.places[at[found]]
            rest, start = rest[~found], start + size
        return out


def build_index(shard: pa.Table) -> pa.Table:
    """One row with the arrays of a shard, from its (shard, hash, n, owner) rows."""
    keys = shard["hash"].to_numpy().view(np.uint64)
    table = PerfectHash.build(keys)
    order = np.argsort(table.places_of(keys))
    return pa.table({
        "shard": shard["shard"][:1], "lookups": [int(shard["rows"].to_numpy().sum())], "sizes": [table.sizes],
        "taken": [np.packbits(table.taken).tobytes()],
        "fingerprints": [keys[order].astype(np.uint16).tobytes()],
        "counts": [shard["n"].to_numpy()[order].astype(np.int64).tobytes()],
        "owners": [shard["owner"].to_numpy()[order].tobytes()]})


def probe_index(lines: pa.Table, index: pa.Table) -> pa.Table:
    """(doc_id, hash) of the lines that another document owns."""
    row = index.to_pylist()[0]
    taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(row["sizes"])).astype(bool)
    signed, docs = lines["hash"].to_numpy(), lines["doc_id"].to_numpy()
    keys = signed.view(np.uint64)
    at = PerfectHash(row["sizes"], taken).places_of(keys)
    known = (at >= 0) & (np.frombuffer(row["fingerprints"], np.uint16)[at] == keys.astype(np.uint16))
    shared = np.frombuffer(row["counts"], np.int64)[at] > 1
    drop = known & shared & (np.frombuffer(row["owners"], np.int64)[at] != docs)
    return pa.table({"doc_id": docs[drop], "hash": signed[drop]})


def without_shared_lines(docs: DataFrame, least: int = 10, shard_lines: int = 100_000) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines that a document of smaller doc_id has too.

    Lines are compared without blanks at their ends and with A-Z lower-cased; those shorter than
    ``least`` characters always stay. Adds n_lines (before dropping) and n_dropped, replacing columns
    of those names. A null text has one empty line and stays null, as does the text of a document
    that loses nothing. Rows without a doc_id neither lose lines nor make others lose them; rows that
    repeat a doc_id count as one document.
    """
    stage = Staging(docs.sparkSession, "shared_lines")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{h for line in t.as_py().split("\n") if (h := line_hash(line, least)) is not None}
                     for t in batch["text"]]
            yield pa.record_batch({
                "doc_id": pa.array(np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]), pa.int64()),
                "hash": pa.array([h for f in found for h in f], pa.int64())})

    lines = stage.write(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
                        .mapInArrow(hashes, "doc_id long, hash long"))
    shards = 1 + lines.count() // shard_lines
    shard = F.pmod("hash", F.lit(shards)).alias("shard")
    distinct = lines.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
    distinct = distinct.select("hash", shard, "owner", "rows", F.when(F.col("owner") == F.col("last"), 1).otherwise(F.col("rows")).alias("n"))
    index = stage.write(distinct.groupBy("shard").applyInArrow(build_index, INDEX))

    copies = F.ceil(F.col("lookups") / (4 * shard_lines)).alias("copies")
    lookups = lines.select("doc_id", "hash", shard).join(index.select("shard", copies), "shard") \
        .select("doc_id", "hash", "shard", F.pmod(F.xxhash64("doc_id"), "copies").alias("copy"))
    arrays = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    dropped = lookups.groupBy("shard", "copy").cogroup(arrays.groupBy("shard", "copy")).applyInArrow(
        lambda left, right: probe_index(left, right) if len(left) else pa.table({"doc_id": pa.array([], pa.int64()), "hash": pa.array([], pa.int64())}),
        "doc_id long, hash long")
    per_doc = stage.write(dropped.groupBy("doc_id").agg(F.collect_list("hash").alias("_shared")))

    @F.arrow_udf("text string, n_dropped long")
    def rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, shared in batches:
            kept, dropped = [], []
            for text, hashed in zip(texts, shared):
                text, hashed = text.as_py(), set(hashed.as_py() or ())
                if hashed:
                    before = text.split("\n")
                    after = [x for x in before if line_hash(x, least) not in hashed]
                    kept.append("\n".join(after))
                    dropped.append(len(before) - len(after))
                else:
                    kept.append(text)
                    dropped.append(0)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(dropped, pa.int64())], ["text", "n_dropped"])

    joined = docs.join(per_doc.withColumnRenamed("doc_id", "_doc_id"), docs["doc_id"] == F.col("_doc_id"), "left")
    done = joined.withColumn("_rest", rest("text", "_shared"))
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))), F.lit(0)) + 1
    return done.withColumns({"n_lines": n_lines.cast("long"), "n_dropped": F.col("_rest.n_dropped"), "text": F.col("_rest.text")}) \
        .drop("_doc_id", "_shared", "_rest")
