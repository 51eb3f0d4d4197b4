"""Benchmark passages in training documents, found with spaced seeds.

A seed is a hash of some words of a short window; its mask says which, so words at the other places
may differ. Seeds of documents and benchmark items are joined, and every hit gives an alignment of the
two texts. The words around the hit are then compared place by place, tolerating substitutions.
Everything is an expression or join of Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.workspace import Staging

# Places of a window that a seed looks at. Wherever two words of 12 or more are changed, some window of MASKS
# misses both; items of 8 to 11 words, with a fifth of them changed, need SHORT_MASKS as well.
MASKS = ((0, 5, 7),)
SHORT_MASKS = ((0, 1, 2, 4, 5), (0, 1, 2, 3, 4))
SHORT = 12
LEAST = 8
BROADCAST_SEEDS = 1_000_000
# Letters of scripts that put no spaces between words.
# A plain range that covers them is quick to look for first.
UNSPACED_RANGE = "[\u0e00-\u109f\u1780-\u17ff\u2e80-\uffff]"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, lower-cased.

    In scripts written without spaces, such as Chinese or Thai, each letter is a word.
    """
    lower = F.lower(text)
    spaced = F.when(text.rlike(UNSPACED_RANGE), F.regexp_replace(lower, UNSPACED, " $0 ")).otherwise(lower)
    words = F.split(F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str, place: str, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """(key, place, seed) for every window of the ``words`` of ``texts`` and every mask."""

    def hashed(mask: tuple[int, ...]) -> Column:
        starts = F.sequence(F.lit(0), F.size("words") - 1 - mask[-1])
        name = F.lit(",".join(map(str, mask)))
        return F.transform(starts, lambda i: F.struct(i.alias(place), F.xxhash64(name, *[F.get("words", i + at) for at in mask]).alias("seed")))

    long_enough = texts.where(F.size("words") >= LEAST)
    return long_enough.select(key, F.explode(F.concat(*map(hashed, masks))).alias("_s")).select(key, f"_s.{place}", "_s.seed")


def benchmark_overlaps(docs: DataFrame, items: DataFrame, passage: int = 13, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, offset, n_equal): benchmark items of which a document holds a passage.

    A passage is ``passage`` consecutive words of the item (the whole item, if shorter) of which at
    least ``percent`` per cent stand at the same places in the document; ``offset`` is where the item
    would start in it, ``n_equal`` the number of equal words in that alignment. There is one row per
    document and item, for the best alignment. Texts of fewer than 8 words, null texts and rows
    without an id match nothing; repeated ids or rows give one result.
    """
    stage = Staging(docs.sparkSession, "benchmark_overlaps")
    words = stage.write(docs.where("doc_id is not null").select("doc_id", word_hashes(F.col("text")).alias("words")))
    item_words = stage.write(items.where("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("words")))
    short = item_words.where(F.size("words").between(LEAST, SHORT - 1))
    masks = MASKS if short.isEmpty() else MASKS + SHORT_MASKS
    item_seeds = stage.write(seeds(item_words, "item_id", "item_at").union(seeds(short, "item_id", "item_at", SHORT_MASKS)).distinct())
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = stage.write(seeds(words, "doc_id", "doc_at", masks).join(item_seeds, "seed")
                       .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("offset")).distinct())

    aligned = words.join(hits, "doc_id").join(item_words.withColumnRenamed("words", "item_words"), "item_id")
    part = F.slice("words", F.greatest(F.col("offset"), F.lit(0)) + 1, F.size("item_words"))
    item_part = F.slice("item_words", F.greatest(-F.col("offset"), F.lit(0)) + 1, F.size("item_words"))
    equal = aligned.select("doc_id", "item_id", "offset", F.size("item_words").alias("n_item"),
                           F.zip_with(part, item_part, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0))).alias("equal"))
    length = F.least(F.lit(passage), F.col("n_item"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    found = equal.where(F.size("equal") >= length).where(F.exists(
        F.sequence(F.lit(1), F.size("equal") - length + 1),
        lambda i: total(F.slice("equal", i, length)) * 100 >= length * percent))
    best = F.max(F.struct(total(F.col("equal")).alias("n_equal"), "offset")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.offset", "best.n_equal")


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item."""
    found = Staging(docs.sparkSession, "benchmark_documents").write(benchmark_overlaps(docs, items).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
