"""Runs against their definition, on texts made up for these tests."""

import random

from cinelens.llm.periodic_runs import run_digest, with_runs


def runs_by_definition(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] == words[i + q]:
                j = i
                while j + q < len(words) and words[j] == words[j + q]:
                    j += 1
                if j + q - i >= max(least, 2 * q):
                    found.setdefault((i, j + q - i), q)
                i = j
            i += 1
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", " \t\n ", "a", "a " * 11, "a " * 12, "a " * 3000, "a b " * 6 + "a", "x " + "a b c " * 700 + "b a", "  " * 15, "A a " * 9]
    for _ in range(400):  # few words, so that runs overlap and nest
        texts.append(" ".join(rng.choice("ab" if rng.random() < 0.3 else "abcd") for _ in range(rng.randrange(80))))
    for _ in range(60):
        unit = [f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 30))]
        parts = [f"v{rng.randrange(50)}" for _ in range(20)] + unit * rng.randrange(2, 9) + unit[:rng.randrange(len(unit))]
        texts.append("  ".join(parts + parts[5:40]))
    return texts


def test_runs_equal_their_definition(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, start string")
    for least in (12, 5):
        got = {r.doc_id: r for r in with_runs(docs, least).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
            expected = runs_by_definition(words, least)
            assert [tuple(r) for r in got[i].runs] == expected, text
            assert got[i].n_words == len(words)
            assert got[i].collapsed == collapsed(words, expected)


def test_digest_names_the_longest_run(spark):
    texts = ["z " + "a b " * 8 + "z z " + "c " * 16, "nothing twice", None]
    rows = {r.doc_id: r for r in run_digest(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert tuple(rows[0])[1:6] == (2, 1, 16, 2, 8000)
    assert tuple(rows[1])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[1].runs_sha256 == rows[2].collapsed_sha256
    assert run_digest(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "la " * 300_000)], "doc_id int, text string")
    row = with_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.collapsed == "la"
