"""Document operators against brute force, on rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelens.llm.benchmarks import benchmark_overlaps, without_benchmarks
from cinelens.llm.lines import without_shared_lines
from cinelens.llm.near_duplicates import near_duplicates
from cinelens.llm.quality import with_quality
from cinelens.llm.repeats import without_repeats
from cinelens.llm.toxicity import example_texts, fit_toxicity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, n_lines string, hash int"


def documents(spark, texts):
    """Documents with these texts, with columns that clash with names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "x", "y", 1) for i, t in texts], SCHEMA)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def varied_texts():
    rng = random.Random(7)
    base = [prose(rng, n) for n in (3, 5, 40, 90, 200, 400)]
    texts = [None, "", "  \n ", "one two", "ONE two ", *base, *base[:4]]
    for text in base * 12:
        words = text.split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    texts = varied_texts()
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates(documents(spark, texts), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert len(got) == len(texts)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (None, None)]
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in near_duplicates(documents(spark, rows)).where("doc_id is not null").collect())
    assert got == [(4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(documents(spark, rows)).where("doc_id is null and component_id is null and kept").count() == 2
    assert near_duplicates(documents(spark, [])).count() == 0


def test_shared_lines_equal_rule(spark):
    rng = random.Random(3)
    pool = [prose(rng, n) for n in (1, 2, 3, 4, 8, 20)] + ["", "short", "A Shared Heading", "a shared heading \t", "ünïcode línes"]
    texts = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 8)))) for i in range(60)] + [(60, None), (61, "")]
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    owners = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    got = without_shared_lines(documents(spark, texts), shard_lines=20).select("doc_id", "n_lines", "n_dropped", "text", "hash").collect()
    assert len(got) == len(texts)
    for row in got:
        lines = (dict(texts)[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(owners[key(x)]) < 2 or min(owners[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text or "", row.hash) == (len(lines), len(lines) - len(kept), "\n".join(kept), 1)
    assert without_shared_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("shard_bytes", [500, 1_000_000])
def test_repeats_equal_brute_force(spark, shard_bytes):
    rng = random.Random(5)
    letter = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    passages = [letter(150), letter(300), "ab" * 120, "=" * 200]
    texts = [(0, None), (1, ""), (2, "short")]
    for i in range(3, 30):
        texts.append((i, letter(rng.randrange(200)) + rng.choice(passages)[rng.randrange(40):] + letter(rng.randrange(200))))
    texts += [(30, texts[5][1]), (31, passages[0] + letter(9) + passages[0])]
    raw = {i: (t or "").encode() for i, t in texts}
    seen = Counter(r[k:k + 100] for r in raw.values() for k in range(len(r) - 99))
    got = without_repeats(documents(spark, texts), length=100, shard_bytes=shard_bytes).collect()
    assert len(got) == len(texts)
    for row in got:
        r, gone = raw[row.doc_id], set()
        for k in range(len(r) - 99):
            if seen[r[k:k + 100]] > 1:
                gone.update(range(k, k + 100))
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(r) if k not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(r), len(gone), spans, kept), row.doc_id
    assert without_repeats(documents(spark, []), length=100).count() == 0


def test_repeats_of_one_letter(spark):
    """A megabyte of one letter is a single span, and short patterns do not touch the words around them."""
    texts = [(1, "=" * 1_000_000), (2, "before " + "ab" * 50_000 + " after"), (3, "=" * 399)]
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(documents(spark, texts)).collect()}
    assert got == {1: (1_000_000, 1, b""), 2: (100_000, 1, b"before  after"), 3: (0, 0, b"=" * 399)}


def test_benchmark_passages_tolerate_substitutions(spark):
    rng = random.Random(11)
    items = [(i, prose(rng, 30, 3000)) for i in range(5)] + [(5, "too short"), (6, None), (None, prose(rng, 30, 3000))]
    clean = [(i, prose(rng, 200, 3000)) for i in range(20)] + [(20, None), (21, ""), (22, "too short")]
    leaks = []
    for i in range(5):
        words = items[i][1].split()
        words[7], words[19] = "changed", "words"
        before, after = prose(rng, 50, 3000), prose(rng, 50, 3000)
        leaks.append((100 + i, f"{before} {' '.join(words).upper()}, {after}"))
        leaks.append((200 + i, f"{before} {' '.join(items[i][1].split()[5:20])} {after}"))
    docs = documents(spark, clean + leaks)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.offset, r.n_equal) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert {f[:3] for f in found} == {(100 + i, i, 50) for i in range(5)} | {(200 + i, i, 45) for i in range(5)}
    assert all(f[3] == 28 for f in found if f[0] < 200)
    assert {r.doc_id for r in without_benchmarks(docs, benchmark).collect()} == {i for i, _ in clean}
    assert without_benchmarks(docs, benchmark.limit(0)).count() == len(clean + leaks)


def test_benchmark_passages_with_any_two_words_changed(spark):
    docs, items = [], []
    for n, changes in ((8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (13, 2)):
        items.append((n, " ".join(f"item{n}word{i}" for i in range(n))))
        for places in combinations(range(n), changes):
            words = items[-1][1].split()
            for at in places:
                words[at] = "changed"
            docs.append((n * 1000 + len(docs), f"some words before {' '.join(words)} and after"))
    found = benchmark_overlaps(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i // 1000) for i, _ in docs}


def test_benchmark_passages_in_scripts_without_spaces(spark):
    items = [(1, "水在标准大气压下的沸点是多少摄氏度"), (2, "日本で一番高い山の名前は何ですか"), (3, "เมืองหลวงของประเทศไทยคือเมืองอะไร")]
    docs = documents(spark, [(i, f"前文{text}。after") for i, text in items] + [(4, "今天天气很好，我们去公园散步吧")])
    found = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3)}


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 60).replace("w1", "Word") + ".") for i in range(0, 400, 2)]
    bad = [(i, " | ".join(f"w{rng.randrange(99)}$$$" for _ in range(40))) for i in range(1, 400, 2)]
    docs = documents(spark, good + bad + [(999, None), (None, "no id")])
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(200)] + [(200, None), (None, 1)], "doc_id long, quality int")
    rows = with_quality(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= r.quality <= 1 and 0 <= r.site_quality <= 1 for r in rows)
    assert all((r.quality >= 0.5) == (r.doc_id % 2 == 0) for r in rows if r.doc_id is not None and 200 <= r.doc_id < 400)
    assert with_quality(docs, labels.where("quality = 1")).where("quality = 1").count() == 402


def site_documents(spark, shares, n=40):
    """Documents of one host for each share of bad texts, with labels for half of them."""
    rng = random.Random(4)
    rows = [(h * n + i, "| $$$ " * 30 if i < n * share else prose(rng, 40), "en", f"host{h}") for h, share in enumerate(shares) for i in range(n)]
    labels = [(i, int("$" not in t)) for i, t, _, _ in rows if i % 2]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), \
        spark.createDataFrame(labels, "doc_id long, quality int")


def test_the_spread_between_sites_decides_how_far_they_are_believed(spark):
    """Site means against the same estimate made by hand from each document's evidence."""
    pulled = []
    for shares in ([0.1, 0.9, 0.1, 0.9], [0.3, 0.5, 0.7, 0.5], [0.5, 0.5, 0.5, 0.5]):
        rows = with_quality(*site_documents(spark, shares)).collect()
        hosts = [np.array([r.evidence for r in rows if r.source == f"host{h}"]) for h in range(len(shares))]
        mean, within = np.mean(np.concatenate(hosts)), sum(((e - e.mean()) ** 2).sum() for e in hosts) / (len(rows) - len(hosts))
        between = (sum(len(e) * (e.mean() - mean) ** 2 for e in hosts) - (len(hosts) - 1) * within) / (len(rows) - len(rows) / len(hosts))
        keep = 40 / (40 + within / between) if between > 0 else 0.0
        found = {r.source: r.site_quality for r in rows}
        assert all(abs(found[f"host{h}"] - (mean + keep * (e.mean() - mean))) < 1e-6 for h, e in enumerate(hosts))
        pulled.append(1 - keep)
    assert pulled[0] < 0.1 < pulled[1] < pulled[2] == 1


def test_quality_of_odd_tables(spark):
    docs, labels = site_documents(spark, [0.5, 0.5])
    assert with_quality(docs.limit(0), labels).count() == 0
    odd = docs.withColumns({"quality": F.lit("old"), "n": F.lit(1), "good": F.lit(2), "mean": F.lit(3)})
    odd = odd.union(odd.where("doc_id = 3")).withColumn("source", F.expr("if(doc_id % 3 = 0, null, source)"))
    rows = with_quality(odd, labels).collect()
    assert len(rows) == 81 and len({r.quality for r in rows if r.doc_id == 3}) == 1 and all(0 <= r.quality <= 1 for r in rows)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    insults = ["blockhead", "numbskull", "dimwit"]  # made-up stand-ins for toxic language
    texts = []
    for i in range(900):
        words = prose(rng, 60, 5000).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append((i, " ".join(words)))
    docs = documents(spark, texts + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(*example_texts(docs, labels))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(docs.text, model).alias("score")).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(600, 900))
    assert right >= 285 and all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001] < 0.5
    assert 0 <= fit_toxicity([], []).chances[0] <= 1


def test_rarer_insults_are_learned_beside_common_ones():
    rng = random.Random(12)
    insults = ["".join(rng.choice("qxzjkv") for _ in range(9)) for _ in range(200)]  # made-up stand-ins for toxic language
    weights = [1 / (i + 1) for i in range(200)]
    ordinary = [prose(rng, 40, 5000) for _ in range(3000)]
    toxic = [" ".join([prose(rng, 15, 5000), *(f"{w} {prose(rng, 8, 5000)}" for w in rng.choices(insults, weights, k=3))]) for _ in range(3000)]
    known = set(fit_toxicity(toxic, ordinary).toxic)
    assert sum(w for word, w in zip(insults, weights) if word in known) >= 0.85 * sum(weights)
    assert len(known - set(insults)) <= 20
