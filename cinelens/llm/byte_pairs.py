"""Byte-level BPE encoding and decoding, with the merges run as recursive DuckDB queries.

Spark splits the documents over tasks; each task keeps one in-memory DuckDB connection. A text
is split by the vocabulary's pattern, and the words not met before go to DuckDB as rows of
(word, position, token), at first one row per byte. Every step of the recursion joins adjacent
tokens with the merge table and contracts the pair of lowest rank in each word, until no pair
of the word can merge. Decoding looks up the bytes of the
token ids and takes them in order.

Of several pairs with the lowest rank the leftmost goes first. The others of that rank that do
not overlap it follow in the same step, unless the new token could start a merge of still lower
rank (``early`` in the merge table); then they wait. So the result is that of one merge at a
time, while a long run of equal characters needs few steps.
"""

from __future__ import annotations

import base64
import os
import tempfile
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.llm.slices import byte_slices

# The split pattern published with the vocabulary: contractions, letters, digits, signs, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text encoded together, which bounds what a worker holds at once.
SLICE_BYTES = 1 << 20

MERGE_WORDS = """
WITH RECURSIVE state(word, pos, token, live) AS (
    SELECT word, pos, token, true FROM letters
  UNION ALL (
    WITH pairs AS (
        SELECT word, pos, token, lead(token) OVER rows AS next, lead(pos) OVER rows AS next_pos,
               lead(word) OVER rows AS next_word
        FROM state WHERE live WINDOW rows AS (ORDER BY pos)),
    able AS (
        SELECT word, pos, next_pos, merged, early
        FROM pairs JOIN merges ON pairs.token = merges.first AND pairs.next = merges.second
        WHERE word = next_word),
    best AS (SELECT word, min(merged) AS merged FROM able GROUP BY word),
    lowest AS (
        SELECT *, lag(next_pos) OVER (ORDER BY pos) IS NOT DISTINCT FROM pos AS touches,
               row_number() OVER (PARTITION BY word ORDER BY pos) AS n
        FROM able SEMI JOIN best USING (word, merged)),
    runs AS (
        SELECT *, n - max(CASE WHEN touches THEN 0 ELSE n END) OVER (PARTITION BY word ORDER BY n) AS place
        FROM lowest),
    chosen AS (SELECT pos, next_pos, merged FROM runs WHERE place % 2 = 0 AND (n = 1 OR NOT early))
    SELECT s.word, s.pos, coalesce(c.merged, s.token), b.word IS NOT NULL
    FROM state s LEFT JOIN best b ON s.word = b.word LEFT JOIN chosen c ON s.pos = c.pos
    WHERE s.live AND s.pos NOT IN (SELECT next_pos FROM chosen))
)
SELECT word, list(token ORDER BY pos) AS ids FROM state WHERE NOT live GROUP BY word
"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks of the tokens in a rank file's content: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every way to join two tokens into a third: (first, second, merged, early)."""
    rows = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks]
    first, second, merged = np.array(rows, np.int32).reshape(-1, 3).T
    late = np.union1d(first[first > merged], second[second > merged])
    return pa.table({"first": first, "second": second, "merged": merged, "early": np.isin(merged, late)})


class Codec:
    """Encoder and decoder of one task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN, keep: int = 200_000,
                 merges: pa.Table | None = None):
        self.ranks, self.keep = ranks, keep
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # ids of each word, as 32-bit integers
        self.before: dict[str, bytes] = {}  # known before the last clearing
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "150MB",
                                         "temp_directory": os.path.join(tempfile.gettempdir(), "duckdb")})
        merges = merge_table(ranks) if merges is None else merges  # read by the query
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges")
        tokens = {rank: token for token, rank in ranks.items()}
        self.vocabulary = pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.binary())

    def _merge(self, words: list[str]) -> None:
        """Put the token ids of ``words`` into ``known``."""
        raw = [w.encode() for w in words]
        rest = []
        for word, b in zip(words, raw):
            whole = self.ranks.get(b)
            if whole is None:
                rest.append((word, b))
            else:
                self.known[word] = np.int32(whole).tobytes()
        if not rest:
            return
        sizes = np.array([len(b) for _, b in rest])
        letters = pa.table({  # read by the query
            "word": np.repeat(np.arange(len(rest), dtype=np.int32), sizes),
            "pos": np.arange(sizes.sum(), dtype=np.int32),
            "token": self.byte_ids[np.frombuffer(b"".join(b for _, b in rest), np.uint8)]})
        self.db.register("letters", letters)
        found = self.db.sql(MERGE_WORDS).to_arrow_table()
        self.db.unregister("letters")
        lists = found["ids"].combine_chunks()
        ids, ends = np.asarray(lists.values, np.int32).tobytes(), (4 * np.asarray(lists.offsets)).tolist()
        for i, start, end in zip(found["word"].to_pylist(), ends, ends[1:]):
            self.known[rest[i][0]] = ids[start:end]

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of each text; a null text is empty."""
        words = [self.split(t or "") for t in texts]
        if len(self.known) > self.keep:
            self.known, self.before = {}, self.known
        new = set(chain.from_iterable(words)).difference(self.known)
        again = {w for w in new if w in self.before}
        self.known.update((w, self.before[w]) for w in again)
        new -= again
        batch, size = [], 0
        for word in new:
            batch.append(word)
            size += len(word)
            if size > 150_000:
                self._merge(batch)
                batch, size = [], 0
        if batch:
            self._merge(batch)
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of each row of token ids; a null or empty row gives no bytes."""
        # The bytes of all tokens lie one after another, so a row is what is between its first and its last.
        tokens = self.vocabulary.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], np.int32)
        rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[rows].tobytes()), tokens.buffers()[2]])


def with_tokens(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add token_ids (array) and decoded (binary, the bytes that the ids decode to) to ``docs``.

    Such columns of ``docs`` are replaced. A null or empty text gives no ids and no bytes; repeated
    rows are encoded alike; special tokens are ordinary text.
    """
    with open(ranks_file, "rb") as f:
        rank_lines = f.read()
    merges = merge_table(parse_ranks(rank_lines))  # once, not in each task
    kind = pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.binary()})

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Codec(parse_ranks(rank_lines), merges=merges)
        try:
            for texts in batches:
                parts = [pa.array([], kind)]
                for part in byte_slices(texts, SLICE_BYTES):
                    ids = own.encode(part.to_pylist())
                    parts.append(pa.StructArray.from_arrays([ids, own.decode(ids)], fields=list(kind)))
                yield pa.concat_arrays(parts)
        finally:  # workers live on after the task and would keep its memory
            own.db.close()
            del own
            pa.default_memory_pool().release_unused()

    done = docs.withColumn("_tokens", encode_and_decode(text))
    return done.withColumns({"token_ids": F.col("_tokens.ids"), "decoded": F.col("_tokens.decoded")}).drop("_tokens")
