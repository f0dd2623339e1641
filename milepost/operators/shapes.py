"""Trace geometry: simplification for map display and deviation from the planned route.

Spark splits the traces into chunks of bounded size, and NumPy does the planar geometry per chunk.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    min_by,
    size,
    struct,
    transform,
    when,
)

from milepost.functions.geo import (
    METRES_PER_DEGREE,
    has_coordinates,
    project_onto_segment,
)
from milepost.operators.routes import segments_to_edges, with_segments
from milepost.operators.traces import HAS_POSITION
from milepost.scale.evaluation import computed_once
from milepost.scale.groups import Group, map_groups
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint_to_parquet

_SAMPLES_PER_BLOCK = 256
_EDGES_PER_BOX = 16


def simplify(
    samples: DataFrame, tolerance_m: float = 10.0, samples_per_piece: int = 20_000
) -> DataFrame:
    """Simplify each trace to within ``tolerance_m`` using the Douglas-Peucker algorithm.

    For an oversized trip, the first recursion levels run as aggregations until every chunk fits in
    a task, so chunk boundaries are samples that the algorithm would keep anyway. Each level is one
    pass over the oversized chunks, and a spiral trace needs about two levels per turn.
    """
    positions = (
        samples.where(HAS_POSITION)
        .select("trip_id", "sample_no", "lat", "lon")
        .distinct()
    )
    trip_stats = positions.groupBy("trip_id").agg(
        min_by("lat", "sample_no").alias("first_lat"),
        F.min("sample_no").alias("piece"),
        count("*").alias("size"),
    )
    pending = join_skewed(positions, trip_stats, "trip_id")
    fits_in_task = col("size") <= max(samples_per_piece, 2)
    chunks = []
    while True:
        pending = checkpoint_to_parquet(pending)
        chunks.append(pending.where(fits_in_task))
        if pending.where(~fits_in_task).isEmpty():
            break
        pending = _split_pieces(pending.where(~fits_in_task), tolerance_m)

    def simplify_traces(traces: list[Group]) -> pd.DataFrame:
        simplified = []
        for _, trace in traces:
            points_deg = np.column_stack([trace["lat"], trace["lon"]])
            points_m = points_deg * metres_per_degree(trace["first_lat"].to_numpy())
            simplified.append(trace[_douglas_peucker_mask(points_m, tolerance_m)])
        return pd.concat(simplified)[["trip_id", "sample_no", "lat", "lon"]]

    all_chunks = reduce(DataFrame.unionByName, chunks)
    return map_groups(
        all_chunks,
        ["trip_id", "piece"],
        ["sample_no"],
        simplify_traces,
        positions.schema,
    ).distinct()


def compute_route_offsets(samples: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute ``offset_m``, each sample's minimum distance in metres from its planned route."""
    block = floor(col("sample_no") / _SAMPLES_PER_BLOCK).alias("block")
    blocks = (
        samples.where(HAS_POSITION)
        .groupBy("trip_id", block)
        .agg(collect_set(struct("sample_no", "lat", "lon")).alias("fixes"))
    )
    edges = F.filter(
        segments_to_edges(col("segments")),
        lambda edge: has_coordinates(edge["a"]) & has_coordinates(edge["b"]),
    )
    edge_coords = transform(
        edges,
        lambda edge: array(
            *(edge[end][axis] for end in "ab" for axis in ("lat", "lon"))
        ),
    )
    routes = (
        with_segments(plans)
        .transform(computed_once, "edges", flatten(edge_coords))
        .select("trip_id", "edges")
        .where(size("edges") > 0)
    )
    return join_skewed(blocks, routes, "trip_id").mapInArrow(
        _compute_block_offsets, "trip_id bigint, sample_no bigint, offset_m double"
    )


def route_deviation(
    samples: DataFrame, plans: DataFrame, off_route_m: float = 50.0
) -> DataFrame:
    """Summarize each trip's deviation from its plan, including the first off-route sample."""
    is_off_route = col("offset_m") > off_route_m
    return (
        compute_route_offsets(samples, plans)
        .groupBy("trip_id")
        .agg(
            count("*").alias("n_samples"),
            avg("offset_m").alias("mean_offset_m"),
            F.max("offset_m").alias("max_offset_m"),
            count_if(is_off_route).alias("n_off_route"),
            F.min(when(is_off_route, col("sample_no"))).alias("first_off_sample"),
        )
    )


def metres_per_degree(lat: np.ndarray) -> np.ndarray:
    """Return the length of a degree of latitude and of longitude at each given latitude."""
    return METRES_PER_DEGREE * np.stack(
        [np.ones_like(lat), np.cos(np.radians(lat))], axis=-1
    )


def project_onto_edges(
    points: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its edge ``a``-``b`` and its fractional position along it."""
    ab, ap = b - a, points - a
    squared_length = (ab * ab).sum(axis=-1)
    fraction = (ap * ab).sum(axis=-1) / np.where(squared_length > 0, squared_length, 1)
    fraction = fraction.clip(0, 1)
    return np.linalg.norm(ap - fraction[..., None] * ab, axis=-1), fraction


def _split_pieces(samples: DataFrame, tolerance_m: float) -> DataFrame:
    """Reduce each chunk to its endpoints if within tolerance, else split at its farthest sample."""
    key = ["trip_id", "piece"]
    sample_no = col("sample_no")
    position = struct("sample_no", "lat", "lon")
    endpoints = samples.groupBy(*key).agg(
        F.min(position).alias("a"), F.max(position).alias("b")
    )
    offset, _ = project_onto_segment(position, col("a"), col("b"), col("first_lat"))
    farthest_sample = min_by(sample_no, struct(-offset, sample_no))
    split_points = (
        join_skewed(samples, endpoints, key)
        .groupBy(*key)
        .agg(
            when(F.max(offset) > tolerance_m, farthest_sample).alias("cut"),
            F.max(sample_no).alias("last"),
        )
    )
    chunk_ids_sql = """filter(array(
        if(sample_no <= cut or cut is null and sample_no in (piece, last), piece, null),
        if(sample_no >= cut, cut, null)), piece -> piece is not null)"""
    reassigned = join_skewed(samples, split_points, key).withColumn(
        "piece", explode(expr(chunk_ids_sql))
    )
    chunks = checkpoint_to_parquet(reassigned.drop("cut", "last", "size"))
    return join_skewed(chunks, chunks.groupBy(*key).agg(count("*").alias("size")), key)


def _douglas_peucker_mask(points: np.ndarray, tolerance: float) -> np.ndarray:
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[[0, -1]] = True
    stack = [(0, len(points) - 1)]
    while stack:
        first, last = stack.pop()
        distances, _ = project_onto_edges(
            points[first + 1 : last], points[first], points[last]
        )
        if distances.size and distances.max() > tolerance:
            farthest = first + 1 + distances.argmax()
            keep_mask[farthest] = True
            stack += [(first, farthest), (farthest, last)]
    return keep_mask


def _compute_block_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = []
        for positions, edges in zip(batch["fixes"], batch["edges"]):
            points = np.column_stack(
                [positions.values.field(axis) for axis in ("lat", "lon")]
            )
            offsets.append(
                _nearest_edge_distances(
                    points, edges.values.to_numpy().reshape(-1, 2, 2)
                )
            )
        yield pa.record_batch(
            {
                "trip_id": batch["trip_id"].take(batch["fixes"].value_parent_indices()),
                "sample_no": batch["fixes"].flatten().field("sample_no"),
                "offset_m": np.concatenate(offsets),
            }
        )


def _nearest_edge_distances(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return exact distances to the nearest edge, using bounding boxes to prune the search."""
    padding = [(0, -len(edges) % _EDGES_PER_BOX), (0, 0), (0, 0)]
    edges_by_box = np.pad(edges, padding, mode="edge").reshape(-1, _EDGES_PER_BOX, 2, 2)
    query_points = points[:, None]
    scale = metres_per_degree(points[:, 0])[:, None]
    nearest_in_box = query_points.clip(
        edges_by_box.min(axis=(1, 2)), edges_by_box.max(axis=(1, 2))
    )
    lower_bound = np.linalg.norm((nearest_in_box - query_points) * scale, axis=-1)
    upper_bound = np.linalg.norm(
        (edges_by_box[:, 0, 0] - query_points) * scale, axis=-1
    ).min(axis=1, keepdims=True)

    point_idx, box_idx = np.nonzero(lower_bound <= upper_bound)
    a, b = (
        (edges_by_box[box_idx, :, end] - query_points[point_idx]) * scale[point_idx]
        for end in (0, 1)
    )
    min_distances = np.full(len(points), np.inf)
    np.minimum.at(
        min_distances, point_idx, project_onto_edges(np.zeros(2), a, b)[0].min(axis=1)
    )
    return min_distances
