"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the two-column table ``links``.

    The component is its smallest node. Links are rewritten until every node points
    straight at that smallest node: first each node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Even long chains shrink to a star in
    logarithmically many rounds, and no round needs more rows than there are links. Each round
    is stored in the shared checkpoint folder. The loop ends when a round changes
    nothing. Links with a null end are ignored; a link from a node to itself keeps the node.
    Joins are hinted to sort and merge, as a table of links can be far larger in memory than its compressed files
    let Spark expect, and each round would broadcast it through the driver again.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    given = stored(links.filter(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    now, before = given.filter("node != to"), None
    while (mark := _mark(now)) != before:
        both = now.unionByName(now.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("_m")).select("node", F.least("node", "_m").alias("_m"))
        outward = both.join(least.hint("merge"), "node").filter("to > node").select(F.col("to").alias("node"), F.col("_m").alias("to")).distinct()
        least = outward.groupBy("node").agg(F.min("to").alias("_m"))
        inward = outward.join(least.hint("merge"), "node").filter("to != _m").select(F.col("to").alias("node"), F.col("_m").alias("to"))
        now, before = stored(inward.unionByName(least.withColumnRenamed("_m", "to")).distinct(), "links"), mark
    roots = now.select(F.col("to").alias("node")).unionByName(
        given.filter("node = to").select("node").join(now.hint("merge"), "node", "left_anti")).distinct()
    return now.withColumnRenamed("to", "component").unionByName(roots.withColumn("component", F.col("node")))


def _mark(links: DataFrame) -> tuple:
    """Count and checksum of a table of links, to see whether a round changed it."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())
