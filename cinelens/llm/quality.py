"""Document quality by hierarchical empirical Bayes: a text's own evidence, and what its site is like.

A logistic regression over a text's words, their shapes (``Great!!`` is ``Aa!!``) and their
repetition gives each document its own evidence. The mean of that evidence over a host, and over a path of the host, says
how good documents from there usually are. Both means are shrunk: a path towards its host, a host
towards the whole corpus. How far is estimated from the data: the more sites differ beyond what
their documents' own scatter explains, the fewer documents a site needs to be believed. The final
score adds the document's evidence to the odds of its path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.workspace import Staging

BUCKETS = 4096
NEW, AGAIN = BUCKETS, BUCKETS + 1


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def word_buckets(text: Column) -> Column:
    """What is known of a text's words: hashes of each word and of its shape, and whether it repeats the one before.

    Hashes are numbers below BUCKETS; a repeated word is AGAIN, any other (and the text's end) is NEW. A
    shape has ``a``, ``A`` and ``9`` for runs of small letters, capitals and digits. A null text is an
    empty one, which has a single empty word.
    """
    text = F.coalesce(text, F.lit(""))
    shapes = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"[\p{L}&&[^\p{Lu}]]+", "a"), r"\p{Lu}+", "A"), r"\p{N}+", "9")
    words = F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))
    shapes = F.transform(F.split(shapes, r"\s+"), lambda s: F.pmod(F.hash(s, F.lit(1)), F.lit(BUCKETS)))
    repeats = lambda ws: F.zip_with(ws, F.concat(F.array(F.lit(-1)), ws), lambda w, before: F.when(w == before, AGAIN).otherwise(NEW))
    return once(words, lambda ws: F.concat(ws, shapes, repeats(ws)))


def text_evidence(text: Column, weights: list[float], intercept: float) -> Column:
    """Chance from 0 to 1 that a text is good: its log odds are the mean weight of what its words show."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = once(word_buckets(text), lambda found: F.aggregate(found, F.lit(0.0), lambda t, b: t + F.get(table, b)) / F.size(found))
    return 1 / (1 + F.exp(-(total + intercept)))


def logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def belief(groups: DataFrame, n: str, total: str, squares: str, mean: str, parents: int, spare: float) -> float | None:
    """How many documents the prior of a group weighs; None if the groups differ by no more than chance.

    ``groups`` has each group's number of documents, the sum and sum of squares of their evidence, and
    the mean of its parent. ``spare`` is the sum over parents of the groups' squared sizes over the
    parent's size. The weight is the variance within groups over the variance between them.
    """
    row = groups.agg(F.sum(n).alias("n"), F.count("*").alias("groups"),
                     F.sum(F.col(squares) - F.col(total) ** 2 / F.col(n)).alias("inside"),
                     F.sum(F.col(n) * (F.col(total) / F.col(n) - F.col(mean)) ** 2).alias("between")).first()
    if not row.n or row.groups <= parents or row.n <= spare:
        return None
    within = max(0.0, row.inside) / max(1, row.n - row.groups)
    between = (row.between - (row.groups - parents) * within) / (row.n - spare)
    return within / between if between > 1e-12 else None


def shrunk(total: Column, n: Column, prior: Column, weight: float | None) -> Column:
    """Mean of a group whose prior weighs ``weight`` documents, or the prior alone."""
    return prior if weight is None else (total + weight * prior) / (n + weight)


def with_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 max_labels: int = 50_000) -> DataFrame:
    """Add evidence, site_quality and quality (all from 0 to 1) to ``docs``, replacing such columns.

    ``labels`` has doc_id and quality (1 good, 0 bad; other values are left out); at most
    ``max_labels`` of them, chosen by a hash of doc_id, train the text model. Nulls in ``host`` or
    ``path`` form a site of their own and a null text is judged as an empty one. Repeated rows are
    judged alike and each counts for its site; an empty table stays empty. If the labels do not hold
    both classes there is nothing to tell them apart by, and every document has quality 1.
    """
    stage = Staging(docs.sparkSession, "quality")
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labels)
    examples = stage.write(docs.select("doc_id", "text").join(chosen, "doc_id")
                           .select("label", word_buckets(F.col("text")).cast("array<string>").alias("buckets")))
    if examples.agg(F.countDistinct("label")).first()[0] < 2:
        return docs.withColumns({k: F.lit(1.0) for k in ("evidence", "site_quality", "quality")})
    counts = CountVectorizerModel.from_vocabulary([str(i) for i in range(BUCKETS + 2)], "buckets", "counts")
    shares = Normalizer(p=1.0, inputCol="counts", outputCol="features")
    # Shares stay unscaled, so that a rare word gets no large weight that one text full of it would bring to bear.
    model = Pipeline(stages=[counts, shares, LogisticRegression(regParam=1e-5, maxIter=50, standardization=False)]).fit(examples).stages[-1]

    # A plain expression scores the documents, so that only the columns a step needs are read.
    evidence = text_evidence(F.col("text"), model.coefficients.toArray().tolist(), float(model.intercept))
    paths = stage.write(docs.select(F.col(host).alias("_host"), F.col(path).alias("_path"), evidence.alias("p"))
                        .groupBy("_host", "_path").agg(F.sum("p").alias("good"), F.sum(F.col("p") ** 2).alias("squares"),
                                                       F.count("*").alias("n")))
    hosts = stage.write(paths.groupBy(F.col("_host").alias("_of")).agg(
        F.sum("good").alias("host_good"), F.sum("squares").alias("host_squares"), F.sum("n").alias("host_n"),
        (F.sum(F.col("n") ** 2) / F.sum("n")).alias("spare")))
    whole = hosts.agg(F.sum("host_good") / F.sum("host_n"), F.sum(F.col("host_n") ** 2) / F.sum("host_n"), F.sum("spare"),
                      F.count("*")).first()
    overall = F.lit(whole[0] or 0.5)
    host_weight = belief(hosts.withColumn("mean", overall), "host_n", "host_good", "host_squares", "mean", 1, whole[1] or 0.0)
    placed = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).withColumn("mean", F.col("host_good") / F.col("host_n"))
    path_weight = belief(placed, "n", "good", "squares", "mean", whole[3], whole[2] or 0.0)
    host_mean = shrunk(F.col("host_good"), F.col("host_n"), overall, host_weight)
    sites = stage.write(placed.select("_host", "_path", shrunk(F.col("good"), F.col("n"), host_mean, path_weight).alias("_site")))

    own = docs.withColumn("evidence", evidence)
    found = own.join(sites, own[host].eqNullSafe(F.col("_host")) & own[path].eqNullSafe(F.col("_path")), "left")
    odds = logit(F.col("evidence")) - logit(overall) + logit(F.col("_site"))
    return found.withColumns({"site_quality": F.col("_site"), "quality": 1 / (1 + F.exp(-odds))}).drop("_host", "_path", "_site")
