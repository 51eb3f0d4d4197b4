"""Toxicity by compression distance: which of two zstandard dictionaries explains a text better.

One dictionary is trained on toxic text, one on ordinary text. Every window of a document, here
one word, is compressed with both; a window that the toxic dictionary makes clearly shorter counts
as a hit. How short is short enough, and how likely a document with so many hits is toxic, is
measured on labelled documents that the dictionaries have not seen.

Most of a toxic document is ordinary text, so the toxic dictionary is trained on the words that set
toxic documents apart. A word is counted once for each pair of neighbours, which keeps a passage
that many documents copy from passing for toxic language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+").findall
LEVEL = 9
MOST_HITS = 4
# Standard deviations by which a toxic word exceeds its expected count; of the many words, few do so by chance.
SIGNIFICANT = 3.0


def window(word: str) -> bytes:
    """A word as compressed: four bytes a character, so that a match of a few letters already pays."""
    return f" {word} ".encode("utf-32-le")


def compressor(words: Iterable[str]) -> zstandard.ZstdCompressor:
    """A compressor whose dictionary holds ``words``, the most telling ones last and so nearest."""
    content = zstandard.ZstdCompressionDict(b"".join(map(window, words)) or bytes(8),
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_checksum=False,
                                    write_content_size=False, write_dict_id=False)


def contexts(texts: Iterable[str]) -> Counter:
    """In how many different pairs of neighbours each word occurs."""
    seen = set()
    for text in texts:
        words = WORD(text.lower())
        seen.update(zip(["", *words[:-1]], words, [*words[1:], ""]))
    return Counter(word for _, word, _ in seen)


class Distance(dict):
    """Share of its ordinary compressed length that the toxic dictionary needs for each word."""

    def __init__(self, toxic: list[str], ordinary: list[str], limit: int = 300_000):
        self.toxic, self.ordinary, self.limit = compressor(toxic), compressor(ordinary), limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        raw = window(word)
        value = self[word] = len(self.toxic.compress(raw)) / len(self.ordinary.compress(raw))
        return value


@dataclass(frozen=True)
class ToxicityModel:
    """Words of the two dictionaries, the share that makes a hit, and the chance for 0, 1, 2, ... hits."""

    toxic: list[str]
    ordinary: list[str]
    share: float
    chances: list[float]


def fit_toxicity(toxic: list[str], ordinary: list[str], dictionary_words: int = 4000) -> ToxicityModel:
    """Fit on toxic and ordinary example texts; every other one is kept for the thresholds."""
    bad, good = contexts(toxic[::2]), contexts(ordinary[::2])
    n_bad, n_good = sum(bad.values()) or 1, sum(good.values()) or 1
    excess = {w: (n - good[w] * n_bad / n_good) / math.sqrt(n + good[w] * n_bad / n_good + 1) for w, n in bad.items()}
    telling = sorted((w for w, z in excess.items() if z > SIGNIFICANT and bad[w] * n_good > 4 * good[w] * n_bad),
                     key=excess.get)[-dictionary_words:]
    usual = [w for w, _ in good.most_common(dictionary_words) if excess.get(w, 0) < 3][::-1]
    distance = Distance(telling, usual)
    shares = [np.array([distance[w] for w in WORD(t.lower())] or [9.0]) for t in toxic[1::2] + ordinary[1::2]]
    labels = np.arange(len(shares)) < len(toxic[1::2])
    best = (-4.0, -0.5)
    for share in np.arange(0.3, 1.0, 0.01):
        found = np.array([(s <= share).any() for s in shares], bool)
        right = found[labels].mean() - 3 * found[~labels].mean() if labels.any() and not labels.all() else 0.0
        best = max(best, (float(right), -float(share)))
    share = -best[1]
    hits = np.array([min(MOST_HITS, (s <= share).sum()) for s in shares], int)
    weight = (~labels).sum() / max(1, labels.sum())  # both classes count alike, whatever was sampled
    chances = []
    for n in range(MOST_HITS + 1):
        yes, no = (hits[labels] == n).sum() * weight, (hits[~labels] == n).sum()
        chances.append(float(max([(yes + 0.5) / (yes + no + 1), *chances])))
    return ToxicityModel(telling, usual, share, chances)


def example_texts(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> tuple[list[str], list[str]]:
    """Texts labelled toxic (1) and ordinary (0): at most ``per_class`` of each, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic; other values than 0 and 1 are left out.
    """
    texts = []
    for value in (1, 0):
        chosen = labels.where((F.col("toxic") == value) & F.col("doc_id").isNotNull()).select("doc_id") \
            .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id") \
            .orderBy(F.xxhash64("doc_id"), "text").select("text").toLocalIterator()
        texts.append([row.text for row in rows])
    return texts[0], texts[1]


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that ``text`` is toxic; a null or empty text has no hits."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distance = Distance(model.toxic, model.ordinary)
        for texts in batches:
            hits = [sum(distance[w] <= model.share for w in WORD((t.as_py() or "").lower())) for t in texts]
            yield pa.array([model.chances[min(n, MOST_HITS)] for n in hits], pa.float64())

    return score(text)
