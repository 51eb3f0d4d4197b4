"""Reading of archived pages, on pages made up for these tests."""

import random
import re
import time

import pytest

from cinelens.llm.web_archive import derived_records, read_page

PAGE = """<!DOCTYPE html><html class=x lang="en-GB"><head><TITLE>A &amp; B</title ><script>if (a < b) "<a href='no'>"</script>
<style>p {}</STYLE></head><body><!-- <a href=no> --><p>One <b>bold</b> word.<p>Two &lt;lines&gt;<br/>here <a class=k href="/x?a=1&amp;b=2">link</a>
<a name=top>anchor</a><A HREF=plain>p</A><a href='it > that'>q</a></div></body>"""


def test_page_parts():
    assert read_page(PAGE) == {
        "title": "A & B", "language": "en-GB", "links": ["/x?a=1&b=2", "plain", "it > that"],
        "text": "A & B\nOne bold word.\nTwo <lines>\nhere link anchor p that'>q"}
    assert read_page("") == {"title": None, "language": None, "links": [], "text": ""}


def test_hidden_parts_and_titles_as_patterns_say():
    """On short random pages the forward scan finds what plain patterns find."""
    hidden = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
    title = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
    rng = random.Random(2)
    marks = ["<!--", "-->", "<script>", "</script>", "<style", "</style >", ">", "<", "<title>", "</title>", "a", " ", "<p>", "<title"]
    for _ in range(5000):
        page = "".join(rng.choice(marks) for _ in range(rng.randrange(14)))
        seen = hidden.sub(" ", page)
        found = title.search(seen)
        expected = " ".join(re.sub("<[^>]*>", " ", found[1]).split()) if found else None
        assert read_page(page)["title"] == expected, page


@pytest.mark.parametrize("mark", ["<!--", "<title>", "<title", "<", "<script>", "<a ", "<a href=", "<a href='x", "<html ", "<html lang", "<p", "</script ", "&"])
def test_long_odd_pages_take_little_time(mark):
    page = mark * (1_000_000 // len(mark))
    start = time.process_time()
    read_page(page)
    read_page(page + ">")
    assert time.process_time() - start < 5


def test_records_refer_to_their_response(spark):
    schema = "record_id string, target_uri string, warc_date timestamp, http_header string, payload string, payload_digest string, block string"
    rows = [("<urn:a>", "http://a/", None, "HTTP/1.1 200 OK\r\nServer: s\r\n", PAGE, "sha1:X", "clash"), ("<urn:b>", None, None, None, None, None, None),
            (None, "http://c/", None, None, PAGE, None, None)]
    got = {(r.refers_to, r.warc_type): r for r in derived_records(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {(f"<urn:{i}>", t) for i in "ab" for t in ("metadata", "conversion")}
    record = got["<urn:a>", "metadata"]
    assert "http-header: Server: s\r\n" in record.block and "outlink: plain\r\n" in record.block and record.source_digest == "sha1:X"
    assert "WARC-Refers-To: <urn:a>\r\n" in record.header and f"Content-Length: {len(record.block.encode())}\r\n" in record.header
    assert got["<urn:b>", "conversion"].block == ""
