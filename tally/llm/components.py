"""Connected components of a large set of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.spread import join_spread


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; ``component`` is the smallest node reachable.

    Each step maps a node to the first of itself and its neighbours, in an order drawn anew each time, and
    replaces the nodes of all links by what they map to. That about halves even long chains; it ends when no
    link is left. Every step is written to the checkpoint folder. Links with a null end are ignored.
    """
    links = links.where("a <> b").distinct().checkpoint()
    result = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    step = 0
    while not links.isEmpty():
        step += 1

        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(step), node).alias("rank"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        to = both.groupBy("a").agg(F.min(ranked("b")).alias("best")).select(F.col("a").alias("old"), F.least(ranked("a"), "best")["node"].alias("to")).checkpoint()
        result = (
            result.join(to, result["component"] == to["old"], "left")
            .select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        )
        links = (
            links.join(to, links["a"] == to["old"]).select(F.col("to").alias("a"), "b")
            .join(to, F.col("b") == to["old"]).select("a", F.col("to").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
    smallest = result.groupBy("component").agg(F.min("node").alias("smallest"), F.count(F.lit(1)).alias("nodes")).checkpoint()
    return join_spread(result, smallest, ["component"], "nodes", by="node").select("node", F.col("smallest").alias("component"))
