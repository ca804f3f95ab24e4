"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.session import discard, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v")))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one, which has no smaller neighbour itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.below").alias("below"), F.max("end.above").alias("above"))
    return nodes.agg(F.count_if((F.col("below") > 1) | ((F.col("below") > 0) & (F.col("above") > 0)))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``u, v`` longs) but the smallest of each component.

    ``component`` is the smallest node that can be reached. Loops, repeated links and
    null ends are ignored. Every step only groups and joins by node, so a node with very
    many links needs no task of its own; the number of steps grows with the logarithm of
    the longest path. Links that already lead to the smallest node of each component need
    none, so an earlier result can be passed on with new links beside it.
    """
    edges = materialize(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    while not _is_settled(edges):
        after = materialize(_small_star(_large_star(edges)).filter("u <> v").distinct(), "links")
        discard(edges)
        edges = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
