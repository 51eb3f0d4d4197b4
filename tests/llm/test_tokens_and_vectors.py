"""Token, web-archive and vector operators against the libraries or brute force."""

import os
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cinelens.llm.byte_pairs import WORD_PATTERN, Codec, parse_ranks, with_tokens
from cinelens.llm.neighbours import lay_out, nearest_neighbours
from cinelens.llm.token_counts import with_token_counts
from cinelens.llm.web_archive import derived_records, read_page

TEXTS = [None, "", " ", "Hello  world's\n\n  end ", "=" * 3000, " " * 700 + "x", "日本語のテキスト" * 40, "don't<|endoftext|> stop",
         "🙂👍🏽 naïve café x\x1cy", "a  b\tc \n d", "".join(chr(97 + i * i * 7 % 26) for i in range(1500)),
         " ".join(f"token{i * 37 % 1000}" for i in range(5000))]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, n_tokens string")


def test_byte_pairs_equal_tiktoken(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = parse_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = with_tokens(docs, path).collect()
    assert len(rows) == len(TEXTS) * 2
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert with_tokens(docs.limit(0), path).count() == 0


def test_decoding_takes_far_less_time_than_splitting_the_text():
    codec = Codec({bytes([b]): b for b in range(256)})
    text = "some words, über 20 of them " * 20_000
    ids = codec.encode([text, None, "", "end"])
    start = time.process_time()
    codec.split(text)
    middle = time.process_time()
    assert codec.decode(ids).to_pylist() == [text.encode(), b"", b"", b"end"]
    assert time.process_time() - middle < (middle - start) / 2



def test_token_counts_equal_tokenizers(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in with_token_counts(docs, path).collect():
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((row.text or "").encode()), n > 512)
    assert with_token_counts(docs.limit(0), path).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    vectors = [(i, (centres[i % 40] + rng.normal(size=24) * 0.7).tolist()) for i in range(3000)]
    vectors += [(3000 + i, vectors[i][1]) for i in range(60)] + [(5000 + i, vectors[0][1]) for i in range(300)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 24), (9003, [None] * 24), (9004, [float("nan")] * 24), (9005, [1.0, 2.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id > 8999"), candidates=600, block_rows=1000).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    ids, rows = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    rows = rows / np.linalg.norm(rows, axis=1)[:, None]
    hits = 0
    for q in [i for i in ids if i % 50 == 0]:
        cosine = (rows @ rows[ids == q][0]).round(12)
        best = [i for i in np.lexsort((ids, -cosine)) if ids[i] != q][:5]
        hits += len({int(ids[i]) for i in best} & {v for v, _ in got[q].values()})
        scores = [got[q][k][1] for k in sorted(got[q])]
        assert scores == sorted(scores, reverse=True) and sorted(got[q]) == [1, 2, 3, 4, 5]
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    assert hits >= 0.9 * 5 * len(got)
    assert [got[0][k][0] for k in range(1, 6)] == [3000, 5000, 5001, 5002, 5003]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_few_vectors_are_all_compared(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.5])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table).groupBy("query_id").count().collect()
    assert {tuple(r) for r in got} == {(1, 2), (2, 2), (3, 2)}


@pytest.mark.parametrize("rows", [1500, 6000])
def test_neighbour_recall_holds_as_tables_grow(spark, rows):
    vectors = np.random.default_rng(3).normal(size=(rows, 16))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id < 100"), candidates=300, block_rows=500).groupBy("query_id").agg({"vec_id": "collect_set"})
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = np.argsort(-(units[:100] @ units.T), axis=1)[:, 1:6]
    assert sum(len(set(found) & set(best[q].tolist())) for q, found in got.collect()) >= 0.9 * best.size


def test_lonely_vectors_find_neighbours_beside_a_crowd(spark):
    rng = np.random.default_rng(5)
    crowd = np.ones(8) + rng.normal(size=(2000, 8)) * 1e-6
    vectors = np.concatenate([crowd, -np.ones((1, 8)), rng.normal(size=(6, 8))])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id >= 2000"), candidates=100, block_rows=100).groupBy("query_id").count().collect()
    assert {tuple(r) for r in got} == {(i, 5) for i in range(2000, 2007)}


def test_equal_strings_are_spread_over_parts():
    tree = lay_out([(0, 3, 10_000), (0, 4, 5), (0, 9, 5)], 1000)[0]
    assert (tree.first.tolist(), tree.last.tolist()) == ([0, 10, 10], [9, 10, 10])


def test_page_is_read_as_plain_text():
    page = """<html lang=en><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>"</script></head>
      <body><!-- no --><p>One <b>two</b><br>three &lt;four&gt;</p><a href='/x?a=1&amp;b=2'>link</a></body></html>"""
    assert read_page(page) == {"title": "A & B", "language": "en", "links": ["/x?a=1&b=2"],
                               "text": "A & B\nOne two\nthree <four>\nlink"}


def test_derived_records_refer_to_their_source(spark):
    schema = "record_id string, target_uri string, warc_date timestamp, http_header string, payload string, payload_digest string, block int"
    rows = spark.createDataFrame([("<urn:uuid:1>", "http://a.example/", None, "HTTP/1.1 200 OK\r\nServer: x\r\n", "<p>Hi</p>", "sha1:ABC", 1),
                                  ("<urn:uuid:2>", None, None, None, None, None, 1), (None, "u", None, None, "<p>x</p>", None, 1)], schema)
    got = {(r.refers_to, r.warc_type): r for r in derived_records(rows).collect()}
    assert set(got) == {(f"<urn:uuid:{i}>", t) for i in (1, 2) for t in ("metadata", "conversion")}
    text, fields = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert text.block == "Hi" and text.content_length == 2 and text.source_digest == "sha1:ABC"
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text.header and text.header.endswith("Content-Length: 2\r\n\r\n")
    assert "http-header: Server: x\r\n" in fields.block
    assert got["<urn:uuid:2>", "conversion"].block == "" and len({r.record_id for r in got.values()}) == 4
    again = {r.record_id for r in derived_records(rows).collect()}
    assert again == {r.record_id for r in got.values()}
    assert derived_records(rows.limit(0)).count() == 0
