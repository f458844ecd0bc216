"""Connected components of a graph whose edges mostly connect nodes with nearby ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint

CHUNK_EDGES = 2_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each `node` in `edges` with its `component`: the smallest node id reachable from it.

    `edges` has two bigint columns. Each pass sorts the edges, collapses bounded-size chunks
    independently, and links the roots of chunks that share a node. Only those edges enter the next
    pass, so even very long chains converge in two or three passes.
    """
    edges = edges.toDF("one", "other")
    labels = None
    while True:
        forest = checkpoint(_collapse_chunks(edges, chunk_edges))
        min_roots = Lookup(
            forest.groupBy("node").agg(F.expr("min(root) AS component")), ["node"]
        )
        labels = (
            min_roots.table if labels is None else _propagate_labels(labels, min_roots)
        )
        cross_chunk_edges = min_roots.join(forest).where("root != component")
        if cross_chunk_edges.isEmpty():
            return labels
        edges = cross_chunk_edges.selectExpr(
            "component AS one", "root AS other"
        ).distinct()


def _propagate_labels(labels: DataFrame, min_roots: Lookup) -> DataFrame:
    members = labels.selectExpr("node AS member", "component AS node")
    return min_roots.join(members, "left").selectExpr(
        "member AS node", "coalesce(component, node) AS component"
    )


def _collapse_chunks(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Return one row per chunk and `node`, with the smallest node reachable within that chunk as `root`."""

    def collapse_chunk(batches):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(nodes))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[src] != root[dst]
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def collapse_partition(batches):
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= chunk_edges:
                yield collapse_chunk(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield collapse_chunk(chunk)

    return edges.orderBy("one", "other").mapInArrow(
        collapse_partition, "node bigint, root bigint"
    )
