"""Derived web-archive records: metadata and plain text of archived responses.

Each response of a WARC file gives one metadata record (title, language, links and the fields of the
response's own HTTP header) and one conversion record (the page as plain text). Both name the response
they were made from in WARC-Refers-To and carry its address, date and payload digest on, so that a
derived record can be traced to, and checked against, the bytes it came from.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks are looked for one by one, and an end mark that is missing only once: a page costs time in proportion to its length.
HIDDEN = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
HIDDEN_END = {None: re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")}}
BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p"
                   r"|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"<[^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
ROOT, LANGUAGE = re.compile(r"<html\b[^>]*", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
ANCHOR, HREF = re.compile(r"<a\b[^>]*", re.I), re.compile(r"\bhref\s*=\s*", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")


def tags_replaced(pattern: re.Pattern, by: str, text: str) -> str:
    """Replace the tags of ``pattern``; what follows the last closing bracket cannot be one."""
    end = text.rfind(">") + 1
    return pattern.sub(by, text[:end]) + text[end:]


def one_line(text: str) -> str:
    return " ".join(html.unescape(tags_replaced(TAG, " ", text)).split())


def without_hidden(page: str) -> str:
    """The page without comments, scripts and the like; one that is never closed stays."""
    kept, at, start, unclosed = [], 0, HIDDEN.search(page), set()
    while start:
        kind = start[1] and start[1].lower()
        end = None if kind in unclosed else HIDDEN_END[kind].search(page, start.end())
        if end:
            kept += [page[at:start.start()], " "]
            at = end.end()
        else:
            unclosed.add(kind)
        start = HIDDEN.search(page, end.end() if end else start.end())
    return "".join(kept) + page[at:]


def links(page: str) -> Iterator[str]:
    """Addresses that the page's anchors lead to."""
    anchor = ANCHOR.search(page)
    while anchor:
        end = anchor.end()
        for name in HREF.finditer(page, anchor.start(), end):
            value = VALUE.match(page, name.end())
            if value:
                yield html.unescape(value[value.lastindex]).strip()
                end = max(end, value.end())
                break
        anchor = ANCHOR.search(page, end)


def read_page(page: str) -> dict:
    """Title, language, links and visible text (one line per block) of an HTML page."""
    seen = without_hidden(page)
    title = TITLE.search(seen, 0, seen.rfind(">") + 1)
    title_end = title and TITLE_END.search(seen, title.end())
    languages = (LANGUAGE.findall(tag[0]) for tag in ROOT.finditer(seen))
    lines = (one_line(x) for x in tags_replaced(BLOCK, "\0", seen).split("\0"))
    return {"title": one_line(seen[title.end():title_end.start()]) if title_end else None,
            "language": next((found[-1] for found in languages if found), None),
            "links": list(links(seen)), "text": "\n".join(x for x in lines if x)}


def page_parts(payload: Column) -> Column:
    """What ``read_page`` finds in each payload, as a struct."""

    @F.arrow_udf("title string, language string, links array<string>, text string")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"title": pa.string(), "language": pa.string(), "links": pa.list_(pa.string()), "text": pa.string()})
        for pages in batches:
            yield pa.array([read_page(p.as_py() or "") for p in pages], kind)

    return parts(payload)


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))


def derived_id(source: Column, kind: str) -> Column:
    """A record id that is always the same for the same source and kind, so that a rerun repeats it."""
    return F.regexp_replace(F.md5(F.concat(source, F.lit(" " + kind))), "^(.{8})(.{4})(.{4})(.{4})(.{12})$",
                            "<urn:uuid:$1-$2-$3-$4-$5>")


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records (metadata, conversion) for each row of ``responses``.

    ``responses`` has record_id, target_uri, warc_date (timestamp), http_header (status line and fields
    as received), payload (HTML text) and payload_digest; the digest is computed where it is null. The
    result has record_id, warc_type, refers_to, target_uri, warc_date, source_digest, content_type,
    content_length (bytes), block_digest, block, and header, the record's WARC header as text: header,
    block and two line ends make the record. Null fields are left out of the header; a null payload
    gives an empty conversion block; rows without a record_id cannot be referred to and give nothing;
    repeated rows give repeated records.
    """
    source = responses.where("record_id is not null").select(
        "record_id", "target_uri", "warc_date", "http_header", page_parts(F.col("payload")).alias("page"),
        F.coalesce("payload_digest", digest(F.coalesce("payload", F.lit("")))).alias("source_digest"))
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")))
    received = F.filter(F.split("http_header", "\r?\n"), lambda x: F.length(F.trim(x)) > 0)
    fields = F.concat_ws("", line("title", F.col("page.title")), line("language", F.col("page.language")),
                         F.array_join(F.transform(received, lambda x: F.concat(F.lit("http-header: "), x, F.lit("\r\n"))), ""),
                         F.array_join(F.transform("page.links", lambda x: F.concat(F.lit("outlink: "), x, F.lit("\r\n"))), ""))
    kinds = F.explode(F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("content_type"),
                 derived_id(F.col("record_id"), "metadata").alias("id"), fields.alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=UTF-8").alias("content_type"),
                 derived_id(F.col("record_id"), "conversion").alias("id"), F.col("page.text").alias("block"))))
    records = source.withColumn("record", kinds).select(
        F.col("record.id").alias("record_id"), "record.warc_type", F.col("record_id").alias("refers_to"), "target_uri", "warc_date",
        "source_digest", "record.content_type", F.octet_length("record.block").cast("long").alias("content_length"),
        digest(F.col("record.block")).alias("block_digest"), "record.block")
    date = F.date_format("warc_date", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("warc_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", date), line("WARC-Target-URI", F.col("target_uri")), line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Refers-To-Target-URI", F.col("target_uri")), line("WARC-Refers-To-Date", date),
        line("WARC-Source-Payload-Digest", F.col("source_digest")), line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.col("content_length").cast("string")), F.lit("\r\n"))
    return records.withColumn("header", header)
