"""Token counts of whole texts by a ``tokenizers`` vocabulary, without keeping any token.

A byte-level pre-tokenizer never joins a word to the space-led word after it, so a text may be
cut before any single space that stands between two visible characters. Texts are cut at all
those places: the library then sees each distinct piece once per worker, and a long text costs
no more memory than a short one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def byte_batches(pieces: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Group pieces into batches of about ``limit`` characters, so that calls cost alike."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def token_count(text: Column, tokenizer_json: str, batch_chars: int = 1 << 17, keep: int = 300_000) -> Column:
    """Number of tokens of ``text`` under a byte-level tokenizer given as its JSON text.

    Null counts as the empty text. Special strings inside a text are treated as the library
    does by default; no begin, end or padding tokens are added and nothing is truncated.
    ``keep`` bounds the pieces whose counts a worker remembers.
    """

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        for texts in batches:
            out = []
            for value in texts:
                pieces = SAFE_CUT.split(value.as_py() or "")
                new = {p for p in pieces if p not in known}
                if new:
                    if len(known) > keep:
                        known.clear()
                        new = set(pieces)
                    for batch in byte_batches(new, batch_chars):
                        encoded = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                        known.update(zip(batch, map(len, encoded)))
                out.append(sum(map(known.__getitem__, pieces)))
            yield pa.array(out, pa.int64())

    return counts(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to ``docs``.

    Columns of ``docs`` with those names are replaced. A null text has no bytes and no tokens;
    repeated rows are counted each by itself; an empty table gives an empty table.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    counted = docs.withColumn("n_tokens", token_count(F.col(text), tokenizer_json))
    return counted.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "over_limit": F.col("n_tokens") > limit,
    })
