"""Connected components by iterative contraction, for graphs whose nodes are ids or grid points.

Edges are range-partitioned by node, each task contracts its partition to one node per local
component, and the remaining cross-partition edges form the next, much smaller graph. Because the
root node is chosen by hash, each iteration eliminates a constant fraction of the nodes even
without locality (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). The number of iterations does not depend on the graph's diameter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64
from pyspark.sql.types import StructType

from milepost.scale.joins import join_skewed
from milepost.session import checkpoint

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` has columns ``a`` and ``b``, both bigints or both structs of bigints. Direction and
    duplicates are ignored. Add a self-loop to include an isolated node.
    """
    graph = _to_undirected(edges)
    num_partitions = max(1, math.ceil(graph.count() / links_per_task))
    labels_by_iteration = []
    while num_partitions > 1:
        roots = checkpoint(
            _find_local_roots(graph.repartitionByRange(num_partitions, "a", "b"))
        )
        # Use the root from the partition with the node's outgoing edges, so the graph only shrinks.
        labels = roots.groupBy("node").agg(
            F.max(struct("at_home", "root"))["root"].alias("component")
        )
        labels_by_iteration.append(labels)
        unmerged_roots = roots.join(labels, "node").filter(
            col("root") != col("component")
        )
        graph = _to_undirected(unmerged_roots.selectExpr("root as a", "component as b"))
        num_partitions = math.ceil(graph.count() / links_per_task)
    if num_partitions:
        labels_by_iteration.append(
            _find_local_roots(graph.coalesce(1)).selectExpr("node", "root as component")
        )

    result = labels_by_iteration.pop()
    for labels in reversed(labels_by_iteration):
        component_mapping = result.selectExpr(
            "node as component", "component as merged"
        )
        result = join_skewed(labels, component_mapping, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return checkpoint(result)


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src``/``dst`` pair locally and return each node's smallest connected index.

    ``roots`` is a previous result, or ``arange(n)`` for nodes that have no edges yet.
    """
    roots = roots.copy()
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _to_undirected(edges: DataFrame) -> DataFrame:
    bidirectional_expr = "inline(array(struct(a, b), struct(b as a, a as b)))"
    return checkpoint(edges.selectExpr(bidirectional_expr).distinct())


def _find_local_roots(graph: DataFrame) -> DataFrame:
    node_type = graph.schema["a"].dataType
    schema = (
        StructType()
        .add("node", node_type)
        .add("root", node_type)
        .add("at_home", "boolean")
    )
    ranked = graph.withColumns({"a_rank": xxhash64("a"), "b_rank": xxhash64("b")})
    return ranked.mapInArrow(_contract_partition, schema)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the edges in one partition. The caller must bound the partition size."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("a", "b") for batch in batches]
    )
    ranks = pa.concat_arrays(
        [batch[name] for name in ("a_rank", "b_rank") for batch in batches]
    )
    fields = endpoints.flatten() if pa.types.is_struct(endpoints.type) else [endpoints]
    keys = np.vstack([column.to_numpy() for column in (*fields, ranks)])
    order = np.lexsort(keys)
    is_new_node = np.append(
        True, (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    )
    nodes = endpoints.take(order[is_new_node])
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[order] = is_new_node.cumsum() - 1
    src, dst = np.split(node_indices, 2)

    roots = union_find(np.arange(len(nodes)), src, dst)
    has_out_edges = np.bincount(src, minlength=len(nodes)) > 0
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "at_home": has_out_edges}
    )
