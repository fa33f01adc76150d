"""Distributed connected components that avoid loading a node's entire neighbourhood into one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import lookup_join
from scoreloom.sources.scratch import materialize_to_scratch

EDGE_SCHEMA = "node long, root long"
EMPTY_EDGES = np.empty((0, 2), np.int64)


def connected_components(edges: DataFrame, task_links: int = 2**20) -> DataFrame:
    """Given (``node``, ``root``) edges, return one row per node with its component's minimum node as ``root``.

    Root nodes have no row of their own. Each iteration partitions edges by node, contracts them into stars in
    batches of about ``task_links`` edges, then repoints each edge to its root's root (pointer jumping). A node has
    at most one edge per earlier merge, so the centre of a large component does not become a hot key.
    """
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize_to_scratch(
            by_node.mapInArrow(
                lambda batches: _merge_sorted(batches, task_links), EDGE_SCHEMA
            )
        )
        if _has_converged(stars):
            return stars
        parents = materialize_to_scratch(
            stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        edges = lookup_join(stars, parents, ["root"]).select(
            "node", F.coalesce("above", "root").alias("root")
        )


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a minimal edge set with the same components, linking each node to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    return np.column_stack([nodes, nodes[roots]])[roots != np.arange(len(nodes))]


def edges_to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert an edge array to an Arrow record batch with ``node`` and ``root`` columns."""
    return pa.record_batch({"node": edges[:, 0], "root": edges[:, 1]})


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], task_links: int
) -> Iterator[pa.RecordBatch]:
    buffer = [EMPTY_EDGES]
    for batch in batches:
        buffer.append(
            np.column_stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        )
        if sum(map(len, buffer)) >= task_links:
            stars = compute_star_edges(np.concatenate(buffer))
            # Keep the last node buffered, since its edges may continue in the next batch.
            is_last_node = stars[:, 0] == buffer[-1][-1, 0]
            yield edges_to_record_batch(stars[~is_last_node])
            buffer = [stars[is_last_node]]
    yield edges_to_record_batch(compute_star_edges(np.concatenate(buffer)))


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    roles = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (member, as_node, as_root)"
    )
    role_counts = roles.groupBy("member").agg(
        (F.sum("as_node") + F.max("as_root")).alias("uses")
    )
    return role_counts.filter("uses > 1").count() == 0
