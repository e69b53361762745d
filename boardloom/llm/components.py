"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.llm.common import written


def _smallest(pairs: DataFrame) -> DataFrame:
    """The smallest of each ``u`` and its neighbours ``v``.

    Written, since Spark splits a hub's links over tasks only where both
    sides of the join come straight from tables.
    """
    return written(pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least")),
                   "smallest-neighbours")


def _hang(pairs: DataFrame) -> DataFrame:
    """From neighbours ``u, v``: hang each ``v`` and ``u`` on the smallest of ``u`` and its neighbours."""
    least = _smallest(pairs)
    hung = pairs.join(least, "u")
    return hung.select(F.col("v").alias("b"), F.col("least").alias("a")).unionByName(
        least.select(F.col("u").alias("b"), F.col("least").alias("a")))


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("u"), F.col("a").alias("v"))


def connect(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``; the smallest node names the component.

    Each pass hangs every node's larger neighbours on its smallest one, then
    does the same for the smaller neighbours, which halves the length of
    chains, until each component is a star. Only links are held, never the
    nodes of a component together, and a hub's links are summed up before
    they are shuffled.
    """
    edges = written(edges.select("a", "b").filter("a < b"), "links")
    seen = None
    while True:
        both = _turned(edges).unionByName(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
        outward = (both.filter("v > u").join(_smallest(both), "u")
                   .select(F.col("least").alias("a"), F.col("v").alias("b")).distinct())
        inward = _hang(_turned(written(outward, "links"))).filter("a < b").distinct()
        edges = written(inward, "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor("a"), F.bit_xor("b")).first()
        if now == seen:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        seen = now
