"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.workspace import Staging


def connected_components(links: DataFrame, a: str = "a", b: str = "b", busy: bool = False) -> DataFrame:
    """(id, component): the smallest id that each linked id can reach, itself included.

    Each round first ties the larger neighbours of every id to its smallest neighbour, then its
    smaller ones. Links never multiply, the rounds grow with the logarithm of the longest path,
    and the loop ends only when a round changes nothing. All steps are minima and joins, so an
    id with very many links is combined inside each task. Links with a null or to the id itself
    are ignored; ids may be of any type that can be ordered. With ``busy``, single ids may have so many
    links that sorting them would fill a task: links are then read past a table of the minima.
    """
    stage = Staging(links.sparkSession, "components")
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), F.col(a), F.col(b)) \
        .where(F.col(a) != F.col(b)).select("hi", "lo").distinct()
    edges, state = stage.write(edges), None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least.hint("shuffle_hash") if busy else least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")) \
            .where("hi != lo").distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).where("hi != lo")
        edges = stage.write(small.union(lowest.select("hi", F.col("m").alias("lo"))).distinct())
        stage.keep_last(2)
        before, state = state, edges.agg(F.count("*"), F.sum(F.hash("hi", "lo").cast("long"))).first()
        if state == before:
            break
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())
