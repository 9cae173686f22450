"""Connected components, labelled by their smallest id, for graphs that are mostly shallow stars.

Each iteration redirects every edge to its target's smallest neighbour, which halves path lengths, and then
contracts edges within each partition. Edges are partitioned by their larger endpoint, so the edges of a very
large star stay spread over all tasks and do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import ForeignKey
from orderloom.session import ScratchSpace

_EDGE_BATCH_SIZE = 2**20


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return edges that link each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoints := roots[endpoints])[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"doc_id": nodes[is_leaf], "component_id": nodes[roots[is_leaf]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def label_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Given id pairs, return ``doc_id`` and ``component_id`` for every node except the smallest in each component."""
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS doc_id", "least(a, b) AS component_id"
    )
    while True:
        partitioned = edges.repartition("doc_id").sortWithinPartitions("doc_id")
        labels = scratch.write(
            partitioned.mapInArrow(_contract_edges, "doc_id long, component_id long")
        )
        endpoints = labels.selectExpr(
            "stack(2, doc_id, component_id, component_id, NULL) AS (node, parent)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.count("*").alias("edges")
        )
        # Once a component has converged to a star, a node that has a parent has no other edge.
        unconverged = scratch.write(nodes.filter("lowest IS NOT NULL AND edges > 1"))
        if unconverged.isEmpty():
            return labels
        min_parents = unconverged.selectExpr("node AS component_id", "lowest")
        joined = ForeignKey(labels, "component_id", "doc_id").join_parents(
            labels, min_parents, "left"
        )
        edges = joined.selectExpr(
            "doc_id", "coalesce(lowest, component_id) AS component_id"
        )
