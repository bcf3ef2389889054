"""Distributed connected components for graphs too large for a single machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
rewire the edges until each component is a star rooted at its smallest node. Each step is an aggregation and a join,
so the edges of a high-degree node are never collected in one place. Between iterations, each task contracts the
edges in its own partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tallymill.llm.frames import aggregate_by_key
from tallymill.scratch import materialize

EDGES_PER_CONTRACTION = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null integer columns. Edge direction, self-loops and duplicate edges are ignored.
    """
    edges = edges.toDF("node", "root").hint("rebalance", "node")
    while True:
        edges = materialize(edges.mapInArrow(_contract_batches, "node long, root long"))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = aggregate_by_key(
        edges, "node", F.min("root").alias("lowest")
    ).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        aggregate_by_key(edges, "node", F.min("root").alias("lowest")), "node"
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").isEmpty()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_CONTRACTION:
            yield _contract(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Contract ``edges`` into one star per component, with each edge pointing to the component's smallest node."""
    nodes, endpoints = np.unique(
        np.r_[edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    nodes, endpoints, root = (
        nodes.astype(np.int64),
        endpoints.reshape(2, -1),
        np.arange(len(nodes)),
    )
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
