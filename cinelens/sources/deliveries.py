"""Delivered tab-separated files, as rows of raw lines (file_path, line_no, line).

A delivery file is named after the table it feeds (``title.basics.tsv`` for titles,
``name.basics.tsv`` for people, ``title.principals.tsv`` for credits, ``title.ratings.tsv``
for ratings). Line 1 of every file is a header and is skipped whatever it holds; empty
lines give no row; every other line is one row, repeats included, parsed by the rules in
``cinelens.functions.tsv``. Parsing is a projection over the lines, so it runs in parallel
over any number of files with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.functions.tsv import DECIMAL_FORM, INTEGER_FORM, as_float, as_int, fields, pieces, \
    strip_carriage_return
from cinelens.sources.schemas import TABLE_SCHEMAS, TSV_FILE_NAMES

DELIVERY_TABLES = tuple(TSV_FILE_NAMES)

# Numeric fields of each table, by position: (index, name, strict form).
NUMERIC_FIELDS = {
    "titles": (),
    "people": (),
    "credits": ((1, "ordering", INTEGER_FORM),),
    "ratings": ((1, "rating", DECIMAL_FORM), (2, "votes", INTEGER_FORM)),
}


def file_name(path: Column | str = "file_path") -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def table_of_file(path: Column | str = "file_path") -> Column:
    """The catalogue table a delivered file feeds, or null for any other file."""
    name = file_name(path)
    expr = F.lit(None).cast("string")
    for table, fname in TSV_FILE_NAMES.items():
        expr = F.when(name == fname, F.lit(table)).otherwise(expr)
    return expr


def with_table(lines: DataFrame) -> DataFrame:
    """Lines of recognised delivery files, tagged with ``table_name``."""
    return lines.withColumn("table_name", table_of_file()).where(F.col("table_name").isNotNull())


def is_data_line() -> Column:
    """Not the header and not empty (a lone carriage return counts as empty)."""
    return (F.col("line_no") != 1) & (strip_carriage_return(F.col("line")) != "")


def data_lines(lines: DataFrame, table: str | None = None) -> DataFrame:
    """Data lines of recognised files (of one table if given), with ``table_name``."""
    tagged = with_table(lines)
    if table is not None:
        tagged = tagged.where(F.col("table_name") == table)
    return tagged.where(is_data_line())


def parsed_columns(table: str, line: Column | None = None) -> list[Column]:
    """The schema columns of ``table`` read from a raw line column."""
    raw = strip_carriage_return(line if line is not None else F.col("line"))
    schema = TABLE_SCHEMAS[table]
    values = fields(raw, len(schema.fields))
    cols = []
    for f, v in zip(schema.fields, values):
        if f.dataType.typeName() == "integer":
            v = as_int(v)
        elif f.dataType.typeName() == "float":
            v = as_float(v)
        cols.append(v.alias(f.name))
    return cols


def parse_delivered(lines: DataFrame, table: str) -> DataFrame:
    """(file_path, line_no, <table columns>) for every data line of the table's files."""
    return data_lines(lines, table).select("file_path", "line_no", *parsed_columns(table))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, line, reason) for data lines that do not fit their file's schema.

    The first failing check gives the reason: 'field_count' when the number of tab-separated
    pieces differs from the schema width, 'quote' when a piece starts with a double quote,
    'bad_number' when a numeric piece is neither empty, ``\\N`` nor of its strict form.
    """
    data = data_lines(lines).withColumn("_pieces", pieces(strip_carriage_return(F.col("line"))))
    reason = F.lit(None).cast("string")
    width = F.lit(None).cast("int")
    bad_number = F.lit(False)
    quoted = F.exists("_pieces", lambda p: p.startswith('"'))
    for table in DELIVERY_TABLES:
        is_table = F.col("table_name") == table
        width = F.when(is_table, F.lit(len(TABLE_SCHEMAS[table].fields))).otherwise(width)
        for idx, _, form in NUMERIC_FIELDS[table]:
            p = F.get(F.col("_pieces"), idx)
            bad = is_table & (p != "") & (p != "\\N") & ~p.rlike(form)
            bad_number = bad_number | F.coalesce(bad, F.lit(False))
    reason = (F.when(F.size("_pieces") != width, "field_count")
               .when(quoted, "quote")
               .when(bad_number, "bad_number"))
    return data.select("file_path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
