"""Collaboration graph operators over the bipartite (title, person) membership table.

Two people collaborate when they are credited on a common title. Materialising that graph
would emit every pair of people on every title, quadratic in cast size; instead these
operators work on the membership table itself, one row per distinct (title, person), and
route every message through titles:

- components: each person is linked to the smallest person id of each of their titles;
- distances: breadth-first search, one title hop and one person hop per level;
- PageRank with pair weights w(a, b) = shared titles: the weighted sum over neighbours
  equals, per person, the sum over their titles of the title's total minus their own share,
  so each iteration is one sum per title and one per person.

Iterative state is written to the reliable checkpoint folder every round, which cuts
the lineage and lets a lost executor cost at most one round. Only scalars (a changed flag,
a convergence measure) come back to the driver between rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinelens.operators.components import connected_components
from cinelens.workspace import Staging

# Rows that a task groups at once, unless a single key has more.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` into parts that grow in number, not in size, with ``n_rows``."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK + 1), *keys)


def memberships(credits: DataFrame) -> DataFrame:
    """Distinct (title_id, person_id) pairs: the bipartite collaboration graph.

    The rows are dealt by title before they are compared, so no task holds a whole file's pairs.
    """
    return spread(credits.select("title_id", "person_id"), credits.count(), "title_id").distinct()


def co_membership_pairs(edges: DataFrame, min_shared: int = 2) -> DataFrame:
    """(person_a, person_b, n_titles) for pairs sharing at least ``min_shared`` titles, a < b.

    Only people with at least ``min_shared`` titles can reach the threshold, so the rest
    are dropped before the self-join that forms pairs per title. The tasks that form and count
    pairs grow in number with the pairs.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    active = edges.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= min_shared).select("person_id")
    kept = edges.join(active.hint("shuffle_hash"), "person_id", "left_semi")
    cast = edges.groupBy("title_id").agg(F.count(F.lit(1)).alias("k"))
    n_pairs = cast.agg(F.sum(F.col("k") * (F.col("k") - 1) / 2).cast("long")).first()[0] or 0
    kept = spread(kept, n_pairs, "title_id")
    a = kept.select("title_id", F.col("person_id").alias("person_a"))
    b = kept.select("title_id", F.col("person_id").alias("person_b"))
    pairs = a.join(b, "title_id").where(F.col("person_a") < F.col("person_b"))
    counts = spread(pairs, n_pairs, "person_a", "person_b").groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("n_titles"))
    return counts.where(F.col("n_titles") >= min_shared)


def network_components(edges: DataFrame) -> DataFrame:
    """(person_id, component_id): the smallest person id of each person's component."""
    hubs = edges.groupBy("title_id").agg(F.min("person_id").alias("hub"))
    groups = connected_components(edges.join(hubs, "title_id").select("person_id", "hub"), "person_id", "hub", busy=True)
    return edges.select("person_id").distinct().join(groups, F.col("person_id") == F.col("id"), "left").select(
        "person_id", F.coalesce("component", "person_id").alias("component_id"))


def bfs_distances(edges: DataFrame, source: str) -> DataFrame:
    """(person_id, distance): least number of shared-title hops from ``source``; reachable only.

    The memberships are dealt once by person and once by title and then stay where they are; each
    level only moves its own people and titles. The neighbours of a level lie in it or in the levels
    next to it, so new people are told from the last two levels and new titles from the last one.
    """
    levels, steps = Staging(edges.sparkSession, "distances"), Staging(edges.sparkSession, "distances")
    edges = steps.write(edges)
    n_edges = edges.count()
    by_person, by_title = (spread(edges, n_edges, c).persist(StorageLevel.DISK_ONLY) for c in ("person_id", "title_id"))
    before = edges.limit(0).select("person_id")
    frontier = levels.write(edges.where(F.col("person_id") == source).select("person_id").distinct().withColumn("distance", F.lit(0)))
    titles = edges.limit(0).select("title_id")
    for level in count(1):
        titles = steps.write(by_person.join(frontier.hint("shuffle_hash"), "person_id", "left_semi").select("title_id").distinct()
                             .join(titles, "title_id", "left_anti"))
        known = frontier.select("person_id").union(before)
        reached = levels.write(by_title.join(titles.hint("shuffle_hash"), "title_id", "left_semi").select("person_id").distinct()
                               .join(known, "person_id", "left_anti").withColumn("distance", F.lit(level)))
        if reached.isEmpty():
            break
        before, frontier = frontier.select("person_id"), reached
    by_person.unpersist()
    by_title.unpersist()
    return edges.sparkSession.read.schema(frontier.schema).parquet(*levels.paths)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5,
                      max_iter: int = 400) -> DataFrame:
    """(person_id, rank) for the graph with w(a, b) = number of titles a and b share.

    Solves r(v) = (1-d)/N + d * sum_a r(a) w(a,v)/W(a) + d * D/N, where W(a) is a's total
    weight and D the rank held by people with W = 0. With x(a) = r(a)/W(a) and T(t) the sum
    of x over title t's people, the weighted sum for v is the sum over v's titles of
    T(t) - x(v). The memberships stay where they are, dealt once by person and once by title;
    an iteration only moves the sums.

    As w is symmetric, Chebyshev's weights of the last two iterates apply, which need about a
    third of the steps of plain power iteration. The iteration stops when the equation holds
    up to ``tolerance`` times (1-d)/N + c (1-d) W(v), where c is the smallest x. That bounds the
    relative error of every rank by twice the tolerance.
    """
    spark = edges.sparkSession
    tables, rounds = Staging(spark, "pagerank"), Staging(spark, "pagerank")
    edges = tables.write(edges)
    # Short numbers stand for the ids in everything that moves between tasks.
    titles = tables.write(edges.groupBy("title_id").agg(F.count(F.lit(1)).alias("k")).withColumn("t", F.monotonically_increasing_id()))
    weighted = edges.join(titles.hint("shuffle_hash"), "title_id")
    people = tables.write(weighted.groupBy("person_id").agg(F.sum(F.col("k") - 1).alias("W"), F.count(F.when(F.col("k") > 1, 1)).alias("n"))
                          .withColumn("p", F.monotonically_increasing_id()))
    links = tables.write(weighted.where(F.col("k") > 1).join(people.hint("shuffle_hash"), "person_id").select("t", "p"))
    n_links = links.count()
    by_person, by_title = (spread(links, n_links, c).persist(StorageLevel.DISK_ONLY) for c in "pt")
    n, n_dangling, total_weight = people.agg(F.count(F.lit(1)), F.count(F.when(F.col("W") == 0, 1)), F.sum("W")).first()
    # People with W = 0 receive nothing, so at the solution each holds (1-d)/(N - d*n0) and
    # together they hold D = n0 (1-d)/(N - d*n0); using D from the start is exact.
    base = (1 - damping) / max(n - damping * n_dangling, 1 - damping)
    least_share = (1 - n * base) / (total_weight or 1)
    state = people.select("p", "W", "n", (F.lit(base) + F.lit(least_share) * F.col("W")).alias("r"), F.lit(0.0).alias("before"))
    # Single precision is far finer than such a tolerance and halves what is moved.
    number = "float" if tolerance >= 1e-5 else "double"
    step = 1.0
    for it in range(max_iter):
        shares = state.where(F.col("W") > 0).select("p", (F.col("r") / F.col("W")).cast(number).alias("x"))
        sent = by_person.join(shares.hint("shuffle_hash"), "p").select("t", "x")
        sums = spread(sent, n_links, "t").groupBy("t").agg(F.sum("x").cast(number).alias("x"))
        inflow = by_title.join(sums.hint("shuffle_hash"), "t").groupBy("p").agg(F.sum("x").alias("inflow"))
        own = F.coalesce(F.col("n") * F.try_divide("r", "W"), F.lit(0.0))
        gap = F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) - own) - F.col("r")
        moved = state.join(inflow, "p", "left").withColumn("gap", gap).select(
            "p", "W", "n", (F.lit(step) * (F.col("gap") + F.col("r") - F.col("before")) + F.col("before")).alias("r"),
            F.col("r").alias("before"), "gap")
        seen = Observation()
        allowed = F.lit(base) + F.lit(max(least_share, 0.0) * (1 - damping)) * F.col("W")
        state = rounds.write(moved.observe(seen, F.max(F.abs("gap") / allowed).alias("gap"), F.min(F.try_divide("r", "W")).alias("least"))
                             .drop("gap"))
        rounds.keep_last(1)
        if (seen.get["gap"] or 0.0) <= tolerance:
            break
        least_share = seen.get["least"]
        step = 1 / (1 - damping ** 2 * (step / 4 if it else 0.5))
    else:
        raise RuntimeError(f"PageRank is not within {tolerance} after {max_iter} iterations")
    by_person.unpersist()
    by_title.unpersist()
    # The solution sums to 1; dividing by the total removes the mass error left by stopping.
    total = state.agg(F.sum("before")).first()[0]
    return state.join(people.select("p", "person_id"), "p").select("person_id", (F.col("before") / F.lit(total)).alias("rank"))
