"""Compute the connected components of a graph without collecting its edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64

from tallyweir.runtime import materialize

EDGE_SCHEMA = "node bigint, parent bigint"

_NUM_SALTS = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that appears in an edge, with the smallest node in its component as ``root``.

    Each edge points from ``node`` to a smaller ``parent``. In each iteration, tasks contract their local edges into
    stars, then pointer jumping redirects every edge to its parent's smallest parent. This halves the tree depth and
    never adds edges. The centre of a large star is a hot key only in a partial aggregation and in a join that Spark
    splits when skewed. Each iteration is checkpointed, so losing an executor costs at most one iteration.

    Nodes may have any degree. Before the first iteration, edges are deduplicated and contracted with a salted partition
    key, which spreads a node's edges across many tasks that each reduce them to one.
    """
    edges = _contract_edges(edges.distinct(), pmod(xxhash64("parent"), lit(_NUM_SALTS)))
    while True:
        edges = materialize(_contract_edges(edges))
        endpoints = edges.select(
            explode(array("node", "parent")).alias("node"), "parent"
        )
        roots = materialize(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
        )
        if roots.filter("root < rival").isEmpty():
            return roots.drop("rival")
        edges_with_roots = edges.join(
            roots.select(col("node").alias("parent"), "root"), "parent"
        )
        edges = edges_with_roots.select("node", col("root").alias("parent"))


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each node's component. An isolated node is its own root."""
    return nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's component."""
    nodes_with_roots = with_roots(nodes, edges)
    component_ids = materialize(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_with_roots.join(component_ids, "root").drop("root")


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _contract_edges(edges: DataFrame, *salt: Column) -> DataFrame:
    return (
        edges.repartition("node", *salt)
        .sortWithinPartitions("node")
        .mapInArrow(_contract_partition, EDGE_SCHEMA)
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch into stars. The last node's edge is carried over, as it may have more in the next batch."""
    nodes = parents = np.empty(0, np.int64)
    for batch in batches:
        nodes, parents = star_edges(
            np.append(nodes[-1:], batch["node"]),
            np.append(parents[-1:], batch["parent"]),
        )
        yield pa.record_batch({"node": nodes[:-1], "parent": parents[:-1]})
    yield pa.record_batch({"node": nodes[-1:], "parent": parents[-1:]})
