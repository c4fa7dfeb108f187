"""Connected components of a graph given as pairs of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslean.operators.common import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node under the smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest one."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a`` and ``b``) the smallest node it is connected with.

    Returns ``node`` and ``component``. Alternates the two star steps of
    "Connected Components in MapReduce and Beyond" until nothing changes; the
    number of rounds grows with the logarithm of the graph's size. Each
    round's edges are written to the shared checkpoint folder. Pairs of a
    node with itself, and null ends, link nothing; repeated pairs count once.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = materialize(_small_star(_large_star(edges)))
