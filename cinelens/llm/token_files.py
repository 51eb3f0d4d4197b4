"""Token ids of documents in ORC files, in the order of their document ids.

A file is cut into stripes that Spark reads in parallel. Ids are stored with ORC's integer run-length
encoding. Row indexes and a Bloom filter on doc_id let a reader skip the stripes, and the row groups in
them, that cannot hold the documents it wants. Beside the tokens, ``parts`` says how many tokens each
file holds, so that a document's place among all tokens is known without reading the documents before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelens.llm.slices import byte_slices

# Byte-level words never reach over these places: a single space belongs to the word after it, and a single
# line feed is a word. Both only hold between visible characters.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)")
# A space or line feed beside more white space; the fixed first character makes the search fast.
CROWDED = re.compile(r" (?:(?=\s)|(?<=\s ))").search, re.compile(r"\n(?:(?=\s)|(?<=\s\n))").search
# Marks that are a word of their own behind letters; an apostrophe may not be.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, the others from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
SLICE_BYTES = 4 << 20
TOKENS = "doc_id long, part int, at long, n_tokens long, token_ids array<int>"


def pieces(text: str) -> list[str]:
    """Cut a text where no token can reach over."""
    if CROWDED[0](text) or CROWDED[1](text) or "\0" in text or text[:1] in ("\n", " ") or text[-1:] in ("\n", " "):
        return SAFE_CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class Known(dict[str, bytes]):
    """Token ids by piece; those of a new piece are found when they are first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.find(piece)
        return ids


class PieceIds:
    """Token ids of text pieces as little-endian 32-bit integers, remembered while they are in use."""

    def __init__(self, tokenizer_json: str, keep: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.byte_level = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None
        self.model = self.tokenizer.model
        self.keep = keep
        self.known = Known(self.find)
        self.before: dict[str, bytes] = {}  # known before the last clearing

    def find(self, piece: str) -> bytes:
        """Ids of a new piece. A plain word needs no splitting: the vocabulary's merges are applied to it directly."""
        ids = self.before.get(piece)
        if ids is not None:
            return ids
        word = piece.rstrip(MARKS)
        letters = word.removeprefix(" ")
        # Latin, Greek and Cyrillic letters, on which all versions of Unicode in use agree.
        if not (self.byte_level and letters.isalpha() and (letters.isascii() or max(letters) < "\u0530")):
            return array("i", self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()
        if word != piece:
            return self.known[word] + self.known[piece[len(word):]]
        signs = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("i", [t.id for t in self.model.tokenize(signs)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.keep:
            self.known, self.before = Known(self.find), self.known
        return [b"".join(map(self.known.__getitem__, pieces(t))) for t in texts]


@lru_cache(maxsize=1)
def piece_ids(tokenizer_json: str) -> PieceIds:
    """The encoder of this Python worker, kept from task to task with the pieces it knows."""
    return PieceIds(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, stripe_bytes: int = 64 << 20) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each followed by ``end_id``, to the new folder ``path``.

    Rows are stored in ascending order of doc_id, nulls first; rows that repeat an id are all kept. A null or
    empty text has the end id alone. No other special tokens are added; those that a text spells out are read
    as the tokenizer does by default. An empty table gives files without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, at = piece_ids(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for texts in byte_slices(batch["text"], SLICE_BYTES):
                ids = own.encode([t or "" for t in texts.to_pylist()])
                flat = np.frombuffer(b"".join(i + end for i in ids), "<i4")
                sizes = np.array([len(i) // 4 + 1 for i in ids], np.int64)
                stops = np.cumsum(sizes)
                offsets = np.concatenate([[0], stops]).astype(np.int32)
                yield pa.record_batch([batch["doc_id"][row:row + len(ids)], pa.array(np.full(len(ids), part, np.int32)),
                                       pa.array(at + stops - sizes), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                                      ["doc_id", "part", "at", "n_tokens", "token_ids"])
                row += len(ids)
                at += int(sizes.sum())

    # Texts are ordered before they are encoded: Spark samples the rows that it orders, and would encode twice.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, TOKENS).write.options(**{
        "compression": "lz4", "orc.stripe.size": stripe_bytes, "orc.create.index": "true", "orc.row.index.stride": 10_000,
        "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": 0.01}).orc(f"{path}/tokens")
    sizes = docs.sparkSession.read.schema(TOKENS).orc(f"{path}/tokens").groupBy("part").agg(F.max(F.col("at") + F.col("n_tokens")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    sizes.select("part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) as stored under ``path``; ``start`` counts the tokens of all rows before.

    With ``doc_ids``, only these documents are read: stripes that cannot hold them are skipped.
    """
    tokens = spark.read.schema(TOKENS).orc(f"{path}/tokens")
    if doc_ids is not None:
        tokens = tokens.where(F.col("doc_id").isin(doc_ids))
    parts = spark.read.schema("part int, n long, before long").orc(f"{path}/parts")
    return tokens.join(parts, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "token_ids")
