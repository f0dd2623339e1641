"""Exact near-duplicate clustering of embeddings, using tiled comparison in principal-axis order.

Distinct vectors are range-partitioned into blocks along their first principal axis. Two blocks form
a tile only if they are close enough on that axis to contain a link. Within a tile, dot products are
computed over the leading dimensions first. By Cauchy-Schwarz the remaining dimensions add at most
the product of the two suffix norms, so a pair is pruned as soon as its cosine similarity cannot
reach the threshold.

Each tile emits a link count and one spanning edge per vector instead of all its pairs. If vectors
are spread evenly in all directions, few tiles can be skipped and the cost becomes quadratic.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    floor,
    lit,
    sequence,
)

from milepost.llm.arrays import counts_to_offsets
from milepost.llm.frames import (
    get_parallelism,
    deduplicate_by_id,
    smallest_linked,
    uniform,
)
from milepost.llm.vectors import (
    to_scaled_matrix,
    is_finite,
    compute_principal_axes,
    normalize_rows,
)
from milepost.scale.components import union_find
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet

VALUES_PER_BLOCK = 2_000_000

# Number of equal-width bins (slabs) along the first axis, from -1 to 1.
_SLABS = 256
# Number of rows and columns per matrix multiplication.
_SUBTILE_SIZE = 512
# Above this fraction of candidate pairs, a dense matrix product is cheaper than gathering them.
_DENSITY_THRESHOLD = 1 / 32


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (smallest
    id in the connected component) and ``kept``. Identical vectors are linked. Vectors that are
    null, empty or zero, or contain null or non-finite values, are never linked. Shorter vectors
    are zero-padded. Rows with a null id are dropped; for duplicate ids the greatest vector is used.
    """
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    valid = df.filter(is_finite("embedding") & exists("embedding", lambda x: x != 0))
    distinct = checkpoint_to_parquet(
        valid.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    count, n_dims = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    axes = compute_principal_axes(distinct, n_dims or 1)
    target_blocks = math.ceil(math.sqrt(4 * get_parallelism(df)))
    block_size = max(
        1, min(values_per_block // len(axes), math.ceil(count / target_blocks))
    )

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _link_tile(tile.sort_by("is_second"), key[0] == key[1], axes, threshold)

    tiles = _assign_tiles(distinct, axes[:, 0], threshold, block_size).groupBy(
        "first", "second"
    )
    tile_links = checkpoint_to_parquet(
        tiles.applyInArrow(compare_tile, "node long, n_links long, root long")
    )
    degrees = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = smallest_linked(tile_links.selectExpr("node as a", "root as b"))
    linked = distinct.join(degrees.join(components, "node"), "node", "left")

    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("component_id", "node", "vec_id")
    return join_skewed(df, linked, "embedding", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _assign_tiles(
    vectors: DataFrame, axis: np.ndarray, threshold: float, block_size: int
) -> DataFrame:
    """Replicate each vector to every tile that pairs its block with a block it could link to."""

    @arrow_udf("int")
    def assign_slab(embeddings: pa.Array) -> pa.Array:
        projection = normalize_rows(to_scaled_matrix(embeddings, len(axis))) @ axis
        return pa.array(
            ((projection + 1) * _SLABS / 2).clip(0, _SLABS - 1).astype(np.int32)
        )

    binned = vectors.withColumn("slab", assign_slab("embedding"))
    slab_counts = dict(binned.groupBy("slab").count().collect())
    sizes = np.array([slab_counts.get(slab, 0) for slab in range(_SLABS)])
    offsets = counts_to_offsets(sizes)
    slabs = np.arange(_SLABS)
    radius = int(math.sqrt(max(2 - 2 * threshold, 0)) * _SLABS / 2) + 2

    def lookup_by_slab(values: np.ndarray) -> Column:
        return expr(f"array({', '.join(f'{value}L' for value in values)})[slab]")

    # Spread a skewed slab across as many blocks as it needs.
    position = lookup_by_slab(offsets) + floor(uniform("node") * lookup_by_slab(sizes))
    min_block = offsets[(slabs - radius).clip(min=0)] // block_size
    max_block = (offsets[(slabs + radius + 1).clip(max=_SLABS)] - 1) // block_size
    paired = binned.withColumn("block", floor(position / block_size)).withColumn(
        "other", explode(sequence(lookup_by_slab(min_block), lookup_by_slab(max_block)))
    )
    return paired.selectExpr(
        "least(block, other) as first",
        "greatest(block, other) as second",
        "block > other as is_second",
        "node",
        "copies",
        "embedding",
    )


def _link_tile(
    tile: pa.Table, is_diagonal: bool, axes: np.ndarray, threshold: float
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    split = int((~tile["is_second"].to_numpy()).sum())
    comparator = _TileComparator(
        to_scaled_matrix(tile["embedding"], len(axes)), axes, threshold
    )
    n_links = np.zeros(len(nodes), dtype=np.int64)
    root = np.arange(len(nodes))
    for rows, columns in _iter_subtiles(split, len(nodes), is_diagonal):
        a, b = comparator.links(rows, columns)
        if len(a):
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            root = union_find(root, a, b)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[root]}).filter(
        n_links > 0
    )


def _iter_subtiles(
    split: int, size: int, is_diagonal: bool
) -> Iterator[tuple[slice, slice]]:
    for row in range(0, split, _SUBTILE_SIZE):
        for column in range(row if is_diagonal else split, size, _SUBTILE_SIZE):
            yield slice(row, min(row + _SUBTILE_SIZE, split)), slice(
                column, min(column + _SUBTILE_SIZE, size)
            )


class _TileComparator:
    """Compares a tile's vectors in stages: a quarter, half, then all of the dimensions."""

    def __init__(self, matrix: np.ndarray, axes: np.ndarray, threshold: float):
        self.matrix = matrix
        self.norms = np.linalg.norm(matrix, axis=1)
        self.threshold = threshold
        # Upper bounds are single precision, so leave a margin to avoid pruning a true match.
        self.cutoff = threshold - (len(axes) + 8) * float(np.finfo(np.float32).eps)
        rotated = (normalize_rows(matrix) @ axes).astype(np.float32)
        stage_offsets = [0, math.ceil(len(axes) / 4), math.ceil(len(axes) / 2)]
        # Each stage holds its own dimensions followed by the norm of the remaining ones.
        self.stages = [
            np.column_stack(
                [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
            )
            for start, end in pairwise(stage_offsets)
        ]

    def links(self, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique index pairs in a subtile that meet the similarity threshold."""
        upper_bounds = self.stages[0][rows] @ self.stages[0][columns].T
        candidates = np.flatnonzero(upper_bounds >= self.cutoff)
        a, b = np.divmod(candidates, upper_bounds.shape[1])
        a = a + rows.start
        b = b + columns.start
        bound = upper_bounds.ravel()[candidates]
        if len(candidates) > _DENSITY_THRESHOLD * upper_bounds.size:
            dot_products = (self.matrix[rows] @ self.matrix[columns].T).ravel()[
                candidates
            ]
        else:
            for previous, stage in pairwise(self.stages):
                bound = (
                    bound
                    - previous[a, -1] * previous[b, -1]
                    + np.vecdot(stage[a], stage[b])
                )
                is_candidate = bound >= self.cutoff
                a = a[is_candidate]
                b = b[is_candidate]
                bound = bound[is_candidate]
            dot_products = np.vecdot(self.matrix[a], self.matrix[b])
        is_linked = (a < b) & (
            dot_products / (self.norms[a] * self.norms[b]) >= self.threshold
        )
        return a[is_linked], b[is_linked]
