"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node reachable from every linked node, as (``node``, ``component``).

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Nodes get random ranks (a hash that is one-to-one on longs). In each round every node joins the
    lowest-ranked of itself and its neighbours, and the links between joined nodes make the next, much
    smaller graph, so long chains and large stars end after about log(n) rounds. Every step is an
    aggregate combined before its shuffle, or a join whose large partitions Spark can split.
    """
    linked = scratch.save(links.filter("a <> b").select("a", "b").distinct())
    graph = linked.select(F.xxhash64("a").alias("x"), F.xxhash64("b").alias("y"))
    nodes = linked.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("label", F.xxhash64("node"))
    done = []
    while not graph.isEmpty():
        both = graph.union(graph.select("y", "x"))
        joined = scratch.save(both.groupBy("x").agg(F.least("x", F.min("y")).alias("to")))
        labels = labels.join(joined, labels["label"] == joined["x"], "left").select(
            "node", F.coalesce("to", "label").alias("label"))
        smaller = graph.join(joined.toDF("x", "p"), "x").join(joined.toDF("y", "q"), "y").filter("p <> q")
        graph = scratch.save(smaller.select(F.least("p", "q").alias("x"), F.greatest("p", "q").alias("y")).distinct())
        done.append(graph)
    labels = scratch.save(labels)
    scratch.drop(*done)
    # Written first, so that Spark knows its size and can split a large component on the other side of the join.
    least = scratch.save(labels.groupBy("label").agg(F.min("node").alias("component")))
    return labels.join(least, "label").select("node", "component")
