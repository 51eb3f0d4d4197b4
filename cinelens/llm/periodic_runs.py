"""Runs in texts: stretches in which a few words follow each other over and over.

A run of period q is the same as two equal stretches, q words apart and at least q words long, that neither
the words before nor the words after them continue: a maximal pair. Such pairs are read off the tree of LCP
intervals of a text's suffix array, from the leaves up. Each interval holds the sorted places of its suffixes,
each in the class of the word to its left. Where intervals join, places of different classes pair up, and the
interval's depth is the length that both share.

Only neighbouring places can be a run's pair, since an occurrence between them would mean a shorter period. So
the smaller list is looked up in the larger one, and a text costs little more than its length.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.llm.slices import byte_slices

SLICE_BYTES = 8 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def has_repeats(words: np.ndarray, size: int) -> bool:
    """Whether any ``size`` words may stand in two places; false answers are certain."""
    if len(words) <= size:
        return False
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        windows = (windows + words[i:len(words) - size + 1 + i].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes in their order, and each place's rank, by doubling the words compared."""
    n, size = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - size)] = rank[size:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        if size >= n or rank[order[-1]] == n - 1:
            return order, rank
        size *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """Words that each suffix shares with the one after it in ``order`` (Kasai's algorithm)."""
    n, shared = len(words), 0
    out = [0] * n
    for i, r in enumerate(rank):
        if r == n - 1:
            shared = 0
            continue
        j = order[r + 1]
        most = n - max(i, j)
        while shared < most and words[i + shared] == words[j + shared]:
            shared += 1
        out[r] = shared
        shared -= shared > 0
    return out


def maximal_pairs(words: list[int], order: list[int], shared: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(place, later place, words shared) of neighbouring equal stretches of ``least`` words or more that overlap or touch."""

    def join(a: list[int], b: list[int], depth: int) -> list[int]:
        few, many = (a, b) if len(a) < len(b) else (b, a)
        for place in few:
            at = bisect(many, place)
            for other in many[max(0, at - 1):at + 1]:
                i, j = (place, other) if place < other else (other, place)
                if j - i <= depth and (i == 0 or words[i - 1] != words[j - 1]):
                    pairs.append((i, j, depth))
        for place in few:
            insort(many, place)
        return many

    pairs: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(order, shared):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= max(depth, least):
            inner, others = open_intervals.pop()
            places = join(others, places, inner)
        if depth >= least:
            open_intervals.append((depth, places))
        yield from pairs
        pairs.clear()


def runs(words: np.ndarray, least_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``least_words`` or more, by start and period."""
    least = (least_words + 1) // 2  # a run of twice its period repeats half of its words
    if not has_repeats(words, least):
        return []
    order, rank = (a.tolist() for a in suffix_order(words))
    codes = words.tolist()
    periods: dict[tuple[int, int], int] = {}
    for i, j, depth in maximal_pairs(codes, order, common_prefixes(codes, order, rank), least):
        length = j - i + depth
        if length >= least_words:  # multiples of a period give the same stretch again
            periods[i, length] = min(j - i, periods.get((i, length), length))
    return sorted(((i, length, q) for (i, length), q in periods.items()), key=lambda r: (r[0], r[2]))


def with_runs(docs: DataFrame, least_words: int = 12, text: str = "text") -> DataFrame:
    """Add n_words, runs (start, length, period, in words) and collapsed (the text with each run's repetitions taken out).

    Words are runs of anything but ASCII white space; case counts. A run is a stretch of ``least_words`` words or
    more, and of its smallest period twice or more, that no neighbouring word continues. Of each run its first
    period stays, unless another run takes out words of it. ``collapsed`` joins the words left with single spaces.
    A null, empty or blank text has no words and an empty ``collapsed``; repeated rows are searched each by itself;
    columns with these names are replaced.
    """
    if least_words < 2:
        raise ValueError("least_words must be at least 2")
    kind = pa.struct({"n_words": pa.int64(), "collapsed": pa.string(), "runs": pa.list_(
        pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))})

    @F.arrow_udf(f"n_words long, collapsed string, runs {RUNS}")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [pa.array([], kind)]
            for texts in byte_slices(batch, SLICE_BYTES):
                codes, out = defaultdict(count().__next__), []
                for value in texts:
                    words = (value.as_py() or "").encode().split()
                    found = runs(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)), least_words)
                    if found:
                        gone = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in found:
                            gone[start + period] += 1
                            gone[start + length] -= 1
                        kept = (np.cumsum(gone)[:-1] == 0).tolist()
                    out.append({"n_words": len(words), "collapsed": b" ".join(w for w, k in zip(words, kept) if k) if found else b" ".join(words),
                                "runs": [dict(zip(("start", "length", "period"), r)) for r in found]})
                done.append(pa.array(out, kind))
            yield pa.concat_arrays(done)

    return docs.withColumn("_runs", search(text)).withColumns({c: F.col(f"_runs.{c}") for c in ("n_words", "runs", "collapsed")}).drop("_runs")


def longest_run(found: Column) -> Column:
    """The longest of a text's runs; of equally long ones that with the smallest start, then period."""
    best = F.array_max(F.transform(found, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return F.when(F.size(found) > 0, F.struct((-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period")))


def run_digest(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs`` (doc_id, text): number of runs, the longest of them, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = with_runs(docs.select("doc_id", "text")).withColumn("longest", longest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
