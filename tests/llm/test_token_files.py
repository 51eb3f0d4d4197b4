"""Token files against the tokenizers library, on rows made up for these tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelens.llm.queries import ids_crc32, vocabulary
from cinelens.llm.token_files import PieceIds, read_token_files, write_token_files

ODD_TEXTS = [None, "", " ", "\n", "a", " a", "a ", "a\n", "\na", "a b\nc", "a  b", "a \nb", "a\n\nb c", "a\n b", "a\0b c", "it's, we'll.\nNo", "a b c",
             "  a b", "日本語の 文です。\n次", "<|endoftext|>", "x <|endoftext|> y", "x<|endoftext|>\ny", "a\r\nb", "\t a\tb", "word " * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts(tokenizer):
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(" \n\t.,'s1aZé語 ") for _ in range(rng.randrange(1, 30))) for _ in range(20_000)]
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        own = PieceIds(f.read(), keep=500)
    for i in range(0, len(texts), 100):
        some = texts[i:i + 100]
        assert [np.frombuffer(b, "<i4").tolist() for b in own.encode(some)] == [ids(tokenizer, t) for t in some]


def test_plain_words_need_no_splitting(tokenizer):
    words = ["storm", " Storm.", " word,%%%", " a_b", " don't", " été!!", " ночь...", " λόγος", "end", " (x)", " x\"", " ª", " 12.", " x'", ".", "語。"]
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        own = PieceIds(f.read())
    split, whole = [], own.tokenizer

    class Watched:
        def encode_batch_fast(self, batch, **options):
            split.extend(batch)
            return whole.encode_batch_fast(batch, **options)

    own.tokenizer = Watched()
    assert [np.frombuffer(b, "<i4").tolist() for b in own.encode(words)] == [ids(tokenizer, w) for w in words]
    assert set(split) == {" a_b", " don't", " (x)", " 12.", " x'", ".", "語。", ",%%%", "!!", "...", '"'}


def test_files_hold_documents_in_order(spark, tokenizer, tmp_path):
    texts = dict(enumerate(ODD_TEXTS))
    rows = [(i, t, -1, "x") for i, t in texts.items()]
    random.Random(5).shuffle(rows)
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, at int, part string"), path, vocabulary("byte_bpe_50k.json"))
    start, expected = 0, []
    for i, text in texts.items():
        tokens = [*ids(tokenizer, text), 0]
        expected.append((i, start, len(tokens), tokens, zlib.crc32(np.array(tokens, "<u4").tobytes())))
        start += len(tokens)
    got = read_token_files(spark, path).withColumn("crc", ids_crc32("token_ids"))
    assert sorted(map(tuple, got.collect())) == expected
    some = read_token_files(spark, path, [3, 20, 99])
    assert sorted(map(tuple, some.collect())) == [e[:4] for e in expected if e[0] in (3, 20)]
    assert "In(doc_id, [" in some._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ", 1)[1].split("ReadSchema")[0]


def test_repeated_and_missing_ids_are_kept(spark, tmp_path):
    rows = [(None, "a"), (2, "b c"), (2, "b c"), (2, None), (1, "")]
    write_token_files(spark.createDataFrame(rows, "doc_id int, text string"), str(tmp_path / "odd"), vocabulary("byte_bpe_50k.json"))
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, str(tmp_path / "odd")).collect())
    assert [r[1] for r in got] == [None, 1, 2, 2, 2]
    assert [r[0] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1]]
    write_token_files(spark.createDataFrame([], "doc_id int, text string"), str(tmp_path / "none"), vocabulary("byte_bpe_50k.json"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
