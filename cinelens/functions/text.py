"""Title tokenizing with native Spark expressions.

The catalogue's word reports tokenize titles like Spark ML's ``Tokenizer``: lower-case by
full Unicode rules (so dotted capital I gives ``i`` plus U+0307 and a word-final sigma
gives ``ς``), then split at every single ASCII whitespace character. Doubled or leading
whitespace therefore yields empty tokens, which are counted as words; trailing whitespace
yields none; punctuation stays attached. ``Tokenizer`` is an opaque UDF to the optimizer,
so the same rules are written here as expressions that stay inside whole-stage codegen.
A null title has no tokens (``Tokenizer`` would fail on it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII whitespace characters that split tokens: space, tab, LF, VT, FF, CR (Java regex).
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text) -> Column:
    """Array of lower-cased tokens of a text column; null for null text.

    An all-whitespace text gives an empty array and an empty text one empty token.
    ``\\z`` anchors the trailing-whitespace strip at the true end of the string (``$`` would
    also match before a final line separator).
    """
    c = _col(text)
    stripped = F.regexp_replace(F.lower(c), ASCII_WHITESPACE + "+\\z", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
             .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, ASCII_WHITESPACE, -1)))


def distinct_words(text) -> Column:
    """The distinct non-empty tokens of a text, as a sorted array (a title's word set)."""
    return F.array_sort(F.array_distinct(F.filter(tokenize(text), lambda w: w != "")))
