"""Connected components of a large undirected graph by alternating stars.

Every round links each node's larger neighbours to the smallest node it knows,
then does the same for its smaller neighbours. Chains collapse at a rate that
is logarithmic in their length, and no step holds the neighbours of one node
in memory: a hub is a grouped minimum and a join, both of which Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a long, b long)`` that is not the smallest of its component.

    ``root`` is the smallest node reachable. Repeated edges, loops and edges
    with a null end change nothing; without edges the result is empty.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "components",
    )
    before = None
    while before != (before := _summary(links)):
        links = stored(_small_star(_large_star(links)), "components")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def name_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, root, component_id)`` for each row of ``nodes (node long, smallest)``.

    ``component_id`` is the least ``smallest`` among all nodes that ``edges``
    connect with the node, itself included, and ``root`` the least of those nodes.
    """
    roots = connected_components(edges).withColumnRenamed("node", "_node")
    joined = nodes.join(roots, F.col("node") == F.col("_node"), "left").select(
        "node", "smallest", F.coalesce("root", "node").alias("root")
    )
    least = joined.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return joined.join(least, "root").select("node", "root", "component_id")


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()
