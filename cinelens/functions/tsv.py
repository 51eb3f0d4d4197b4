"""Field extraction from raw tab-separated lines, as Spark expressions.

The rules are those of the catalogue's tab-separated reader (a CSV reader with tab as the
separator, quoting on and no null marker):

- one trailing carriage return is not data;
- fields are the pieces between tabs, bound by position; extra pieces are dropped and
  missing or empty ones are null; nothing is trimmed and ``\\N`` stays as text;
- a field that starts and ends with a double quote loses both quotes;
- a field that starts with a double quote that never closes runs to the end of the line,
  tabs included, without that quote, and every later field is null;
- any other quote is kept.

Numbers are read strictly: integers are an optional minus sign and decimal digits that
fit in 32 bits, decimals also allow one dot followed by digits; anything else is null for
that field only, and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_FORM = "^-?[0-9]+\\z"
DECIMAL_FORM = "^-?[0-9]+(\\.[0-9]+)?\\z"

# In the text after a field's first tab, only a quote before a tab or the end of the line closes the field.
CLOSING_QUOTE = '"(\t|\\z)'


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def pieces(line: Column) -> Column:
    """The line split at every tab, empty pieces kept."""
    return F.split(line, "\t", -1)


def _rest_from(line: Column, i: int) -> Column:
    """The text of the line from the start of piece ``i`` to its end."""
    if i == 0:
        return line
    start = F.length(F.substring_index(line, "\t", i)) + 2
    return F.substr(line, start)


def fields(line: Column, width: int) -> list[Column]:
    """The ``width`` string fields of a line (already without its trailing carriage return)."""
    parts = pieces(line)
    out = []
    opened_before = F.lit(False)
    for i in range(width):
        piece = F.get(parts, i)
        starts_quoted = piece.startswith('"')
        rest_after_quote = F.substr(_rest_from(line, i), F.lit(2))
        never_closes = (starts_quoted & (F.instr(F.substr(piece, F.lit(2)), '"') == 0)
                        & ~rest_after_quote.rlike(CLOSING_QUOTE))
        closed = starts_quoted & (F.length(piece) >= 2) & piece.endswith('"')
        value = (F.when(opened_before, F.lit(None).cast("string"))
                 .when(never_closes, rest_after_quote)
                 .when(closed, F.substr(piece, F.lit(2), F.length(piece) - 2))
                 .otherwise(piece))
        out.append(F.when(value != "", value))
        opened_before = opened_before | F.coalesce(never_closes, F.lit(False))
    return out


def as_int(text: Column) -> Column:
    """A 32-bit integer read strictly from text; null when the text is not one."""
    return F.when(text.rlike(INTEGER_FORM), text.try_cast("int"))


def as_float(text: Column) -> Column:
    """A decimal number read strictly from text, stored as the nearest 32-bit float."""
    return F.when(text.rlike(DECIMAL_FORM), text.try_cast("float"))
