"""Near-duplicate vectors by cosine, found through one small-world graph per shard.

Vectors are compared within their label. Equal vectors meet as one node with a
count. The nodes of a label are dealt over shards of bounded size, each shard
gets a graph, and the nodes of every shard query the graphs of all shards of
their label. A link counts for both its ends, whichever side found it. What is
found is verified in double precision. A pair of shards returns each node's number of links and a forest that connects what is linked,
never the links themselves, so a group of near copies costs no more rows than
it has members.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.llm.components import name_components
from goldmart.llm.graph import Graph, build, linked_pairs, widened
from goldmart.llm.tables import stored


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(shard: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    vectors = _unit(np.stack(shard["vector"]).astype("f8"))
    nodes, copies = shard["node"].to_numpy(), shard["copies"].to_numpy()
    # The node is a hash of the vector: its order is random, and the same in every run.
    order = np.argsort(nodes)
    graph = widened(build(vectors[order].astype("f4")), min_cosine)
    data = pickle.dumps((nodes[order], copies[order], vectors[order], graph.layers, graph.width))
    return shard.iloc[:1][["label", "width", "shard"]].assign(graph=[data])


def _connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (the least member known of each element's set) after joining the sets of ``a`` and ``b``."""
    while (parent[a] != parent[b]).any():
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _search(pair: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between the nodes of two shards, or within one: a count for each node, and a forest over all."""
    alone = pair["shard"].iloc[0] == pair["other"].iloc[0]
    own, own_copies, own_vectors, *rest = pickle.loads(pair["graph"].iloc[0])
    ours = theirs = Graph(own_vectors.astype("f4"), *rest)
    nodes, copies, vectors = own, own_copies, own_vectors
    if not alone:
        nodes, copies, vectors, *rest = pickle.loads(pair["other_graph"].iloc[0])
        theirs = Graph(vectors.astype("f4"), *rest)
    every = np.unique(np.concatenate([own, nodes]))
    at_own, at_node = np.searchsorted(every, own), np.searchsorted(every, nodes)
    links, parent = np.zeros(len(every), np.int64), np.arange(len(every))
    for q, r in linked_pairs(ours, theirs, min_cosine - 1e-5):
        for part in range(0, len(q), 100_000):
            a, b = q[part : part + 100_000], r[part : part + 100_000]
            sure = (np.einsum("nd,nd->n", own_vectors[a], vectors[b]) >= min_cosine) & (own[a] != nodes[b])
            a, b = a[sure], b[sure]
            np.add.at(links, at_own[a], copies[b])
            if not alone:
                np.add.at(links, at_node[b], own_copies[a])
            parent = _connect(parent, at_own[a], at_node[b])
    told = (links > 0) | (parent != np.arange(len(every)))
    return pd.DataFrame({"node": every[told], "root": every[parent[told]], "links": links[told]})


def near_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.93,
    shard_rows: int = 16_384,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row.

    Rows are linked when their labels are equal and not null and the cosine of
    their vectors is at least ``min_cosine``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable, and ``kept``
    marks the row that has it. A vector that is null, zero, of another length or
    with a null or non-finite component links with nothing.

    A shard of ``shard_rows`` vectors must fit in a task. Each vector queries
    every shard of its label, so larger shards make fewer searches.
    """
    session = rows.sparkSession
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    vector = F.col(vector_col).cast("array<double>")
    linkable = F.col(label_col).isNotNull() & _usable(vector)
    marked = rows.select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        vector.alias("vector"),
        F.when(linkable, F.xxhash64(label_col, vector)).alias("node"),
    )
    nodes = marked.where("node is not null").groupBy("node", "label", F.size("vector").alias("width")).agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("smallest")
    )
    nodes = stored(nodes, "vectors")
    shards = nodes.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = nodes.join(shards, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))

    label_kind = rows.schema[label_col].dataType.simpleString()
    keys = ["label", "width", "shard"]
    graphs = dealt.select(*keys, "node", "copies", "vector").repartition(parts, *keys).groupBy(*keys)
    graphs = stored(graphs.applyInPandas(lambda s: _build(s, min_cosine), f"label {label_kind}, width int, shard int, graph binary"), "vectors")
    others = graphs.select("label", "width", F.col("shard").alias("other"), F.col("graph").alias("other_graph"))
    pairs = graphs.join(others, ["label", "width"]).where("shard <= other")
    found = pairs.repartition(parts, *keys, "other").groupBy(*keys, "other")
    found = stored(found.applyInPandas(lambda p: _search(p, min_cosine), "node long, root long, links long"), "vectors")

    components = name_components(nodes.select("node", "smallest"), found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "copies").join(components, "node").join(links, "node", "left")
    component = F.coalesce("component_id", "id")
    return marked.select("id", "node").join(named, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
