"""Map matching: find the most likely connected sequence of known road edges for each trace.

This follows the hidden Markov model of Newson and Krumm, "Hidden Markov Map Matching Through Noise
and Sparseness" (2009). The emission cost is based on a sample's distance from its edge, and the
transition cost is the difference between the road distance and the great-circle distance. Among the
sequences with the fewest breaks (transitions between disconnected roads), the cheapest is chosen.

A grid join finds each sample's candidate edges. Shortest paths between their junctions are then
computed once for all trips, regardless of length. Traces are split into blocks by rank, and Viterbi
decoding propagates costs across block boundaries, so no task holds a whole trip or the whole network.

Candidates and their transitions far outnumber the samples, so they are expanded only within the
task for their block, and only those that remain viable are stored and shuffled.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    cos,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    radians,
    sequence,
    size,
    struct,
)

from milepost.functions.geo import (
    EARTH_RADIUS_KM,
    METRES_PER_DEGREE,
    haversine_km,
    interpolate,
    has_coordinates,
    to_microdegrees,
    project_onto_segment,
    is_valid_point,
    point,
    flatten_point,
)
from milepost.functions.vehicle import MAX_PLAUSIBLE_KMH, is_speeding
from milepost.scale.components import connected_components
from milepost.scale.decoding import viterbi_decode, find_viable_states
from milepost.scale.joins import join_skewed
from milepost.scale.paths import compute_shortest_path_costs
from milepost.scale.proximity import with_cell, with_nearby_cells
from milepost.scale.timeline import Timeline, sum_per_key, running_sum
from milepost.session import release, checkpoint_to_parquet, get_shuffle_partitions

# Greater than 1, so that cutting a corner never outweighs the cost of leaving the nearest edge.
_OFFSET_WEIGHT = 1.2
# Penalty for a break, in metres. It exceeds the length of any detour.
_BREAK_COST = 2.0**24
# Costs are quantized to this unit, so that sums do not depend on the order of addition.
_COST_UNIT = 2.0**-20
# Nearly all paths are only a few edges long, so one task can handle many searches.
_PATHS_PER_TASK = 50_000
# A small shuffle input expands into many candidates, which adaptive query execution cannot predict.
_SAMPLES_PER_TASK = 50_000

_ENDPOINT_COLUMNS = ("from_lat", "from_lon", "to_lat", "to_lon")
_NODE = "struct<lat bigint, lon bigint>"
_POINT = "struct<lat double, lon double>"
_PATH_REQUESTS_SCHEMA = f"trip bigint, part bigint, origin {_NODE}, destination {_NODE}"
_STEPS_SCHEMA = f"""trip_id bigint, block bigint, sample_no bigint,
    candidates array<struct<a {_POINT}, b {_POINT}, fraction double, offset_m double>>,
    costs array<double>, ways array<double>"""


def match_traces(
    samples: DataFrame,
    roads: DataFrame,
    radius_m: float = 50.0,
    samples_per_block: int = 512,
) -> DataFrame:
    """Return one row per sample with a position, snapped to an edge of ``roads`` within the radius.

    The edge runs from ``from_lat``, ``from_lon`` to ``to_lat``, ``to_lon``. Its nearest point,
    ``road_lat``, ``road_lon``, is ``offset_m`` from the sample. ``road_m`` is the shortest road
    distance from the previous matched sample; it is null for the first match and when no road
    connects the two. Samples out of range of every known road, such as GPS outliers, have
    ``matched`` set to false and do not affect other samples.

    ``roads`` must contain distinct edges from ``a`` to ``b``. Extra columns are passed through.
    """
    join_keys = ["trip_id", "sample_no"]
    roads = checkpoint_to_parquet(roads)
    position = col("here")
    gps_points = samples.select(*join_keys, point("lat", "lon").alias("here"))
    gps_points = gps_points.filter(has_coordinates(position)).distinct()
    valid_points = gps_points.filter(is_valid_point(position)).dropna(subset=join_keys)
    steps = _build_viterbi_steps(valid_points, roads, radius_m, samples_per_block)
    matches = steps.join(viterbi_decode(steps), join_keys).selectExpr(
        *join_keys,
        "candidates[state] as edge",
        "ways[previous_state * n_states + state] as road_m",
    )
    matches = matches.select(
        *join_keys, "edge.a", "edge.b", "edge.fraction", "edge.offset_m", "road_m"
    )
    if attribute_columns := _road_attribute_columns(roads):
        matches = join_skewed(matches, roads, ["a", "b"])
    snapped = interpolate(col("a"), col("b"), col("fraction"))
    return gps_points.join(
        matches.withColumn("snapped", snapped), join_keys, "left"
    ).select(
        *join_keys,
        col("snapped").isNotNull().alias("matched"),
        *attribute_columns,
        *flatten_point("a", "from"),
        *flatten_point("b", "to"),
        *flatten_point("snapped", "road"),
        "offset_m",
        "road_m",
    )


def compute_road_speeds(samples: DataFrame, roads: DataFrame) -> DataFrame:
    """Aggregate speed statistics for each road edge over the samples matched to it."""
    join_keys = ["trip_id", "sample_no"]
    valid_speeds = samples.filter(col("speed").between(0, MAX_PLAUSIBLE_KMH))
    return (
        match_traces(samples, roads)
        .filter("matched")
        .join(
            valid_speeds.select(*join_keys, "speed", "speed_limit").distinct(),
            join_keys,
        )
        .groupBy(*_ENDPOINT_COLUMNS, *_road_attribute_columns(roads))
        .agg(
            count_distinct("trip_id").alias("n_trips"),
            count("*").alias("n_samples"),
            avg("speed").alias("mean_speed"),
            avg((col("speed") == 0).cast("int")).alias("stopped_share"),
            avg(is_speeding().cast("int")).alias("speeding_share"),
        )
    )


def _road_attribute_columns(roads: DataFrame) -> list[str]:
    return roads.drop("a", "b").columns


def _build_viterbi_steps(
    gps_points: DataFrame, roads: DataFrame, radius_m: float, samples_per_block: int
) -> DataFrame:
    """Build a :func:`viterbi_decode` step for each sample that has an edge within the radius."""
    spacing_km = 2 * radius_m / 1000
    road_cells = checkpoint_to_parquet(
        _index_roads_by_cell(_with_connected_components(roads), spacing_km)
    )
    within_radius = (col("cell") == col("road_cell")) & (
        _snap_to_edge()["offset_m"] <= radius_m
    )
    nearby_points = with_cell(gps_points, col("here"), spacing_km).join(
        road_cells, within_radius, "semi"
    )
    nearby_points = checkpoint_to_parquet(nearby_points)
    n_partitions = max(
        get_shuffle_partitions(gps_points.sparkSession),
        nearby_points.count() // _SAMPLES_PER_TASK,
    )
    block_cells = checkpoint_to_parquet(
        _group_by_block_and_cell(
            _assign_blocks(nearby_points, samples_per_block), road_cells, radius_m
        )
    )
    release(road_cells)
    release(nearby_points)

    candidates = _find_candidate_edges(
        block_cells.repartition(n_partitions, "trip_id", "block"), radius_m
    )
    blocks = candidates.groupBy("trip_id", "block")
    path_requests = checkpoint_to_parquet(
        blocks.applyInArrow(_build_path_requests, _PATH_REQUESTS_SCHEMA)
    )
    path_costs = _with_shortest_path_costs(path_requests, roads).repartition(
        n_partitions, "trip", "part"
    )
    scored_steps = blocks.cogroup(path_costs.groupBy("trip", "part")).applyInArrow(
        _compute_transition_costs, _STEPS_SCHEMA
    )
    steps = checkpoint_to_parquet(
        scored_steps.withColumn("n_states", size("candidates"))
    )
    release(block_cells)
    release(path_requests)
    return steps


def _index_roads_by_cell(roads: DataFrame, spacing_km: float) -> DataFrame:
    """Return one row per edge and ``road_cell`` that could contain a sample near that edge."""
    # Interpolate points at most two radii apart along each edge, so every nearby sample finds it.
    a, b = col("a"), col("b")
    edge_points = (
        roads.withColumn("gaps", floor(haversine_km(a, b) / spacing_km) + 1)
        .withColumn("mark", explode(sequence(lit(0), "gaps")))
        .select(
            a, b, "area", interpolate(a, b, col("mark") / col("gaps")).alias("mark")
        )
    )
    cells = with_nearby_cells(edge_points, col("mark"), spacing_km)
    return cells.select(a, b, "area", col("cell").alias("road_cell")).distinct()


def _snap_to_edge() -> dict[str, Column]:
    """Project ``here`` onto the edge ``a``-``b``, returning its offset and fraction along it."""
    position = col("here")
    offset, fraction = project_onto_segment(
        position, col("a"), col("b"), position["lat"]
    )
    return {"offset_m": offset, "fraction": fraction}


def _assign_blocks(gps_points: DataFrame, samples_per_block: int) -> DataFrame:
    """Add a 1-based ``block``. Later blocks start with a copy of the preceding sample."""
    ranked = Timeline(gps_points, ["trip_id"], ["sample_no"]).scan(
        gps_points, place=running_sum(lit(1)), places=sum_per_key(lit(1))
    )
    rank = col("place")
    current_block, next_sample_block = (
        ceil(n / samples_per_block) for n in (rank, least(rank + 1, "places"))
    )
    return ranked.select(
        *gps_points.columns,
        explode(sequence(current_block, next_sample_block)).alias("block"),
    )


def _group_by_block_and_cell(
    gps_points: DataFrame, road_cells: DataFrame, radius_m: float
) -> DataFrame:
    """Group points by block and cell, with the ``edges`` overlapping their padded bounding box."""
    position = col("here")
    margin_degrees = (radius_m + 1) / METRES_PER_DEGREE
    margins = {
        "lat": margin_degrees,
        "lon": margin_degrees / cos(radians(position["lat"])),
    }
    block_cells = gps_points.groupBy("trip_id", "block", "cell").agg(
        collect_list(struct("sample_no", position)).alias("fixes"),
        point(
            *(F.min(position[axis] - margin) for axis, margin in margins.items())
        ).alias("low"),
        point(
            *(F.max(position[axis] + margin) for axis, margin in margins.items())
        ).alias("high"),
    )
    edges_by_cell = road_cells.groupBy(col("road_cell").alias("cell")).agg(
        collect_list(struct("a", "b", "area")).alias("edges")
    )

    def overlaps(edge: Column, axis: str) -> Column:
        endpoints = edge["a"][axis], edge["b"][axis]
        return (greatest(*endpoints) >= col("low")[axis]) & (
            least(*endpoints) <= col("high")[axis]
        )

    edges = F.filter(
        "edges", lambda edge: overlaps(edge, "lat") & overlaps(edge, "lon")
    )
    joined = join_skewed(block_cells, edges_by_cell, "cell")
    return joined.select("trip_id", "block", "fixes", edges.alias("edges"))


def _find_candidate_edges(block_cells: DataFrame, radius_m: float) -> DataFrame:
    """Return one row per block, sample and edge within the radius of that sample."""
    return (
        block_cells.select("trip_id", "block", "edges", inline("fixes"))
        .select("trip_id", "block", "sample_no", "here", inline("edges"))
        .withColumns({**_snap_to_edge(), "lot": F.hash("a", "b", "here")})
        .filter(col("offset_m") <= radius_m)
    )


def _build_weighted_links(roads: DataFrame) -> DataFrame:
    """Build links between junctions in microdegrees, weighted by their length in metres."""
    a, b = col("a"), col("b")
    links = roads.select(
        to_microdegrees(a), to_microdegrees(b), 1000 * haversine_km(a, b)
    )
    return links.toDF("a", "b", "cost")


def _with_connected_components(roads: DataFrame) -> DataFrame:
    """Return each edge with its connected component ID as ``area``."""
    components = connected_components(_build_weighted_links(roads).drop("cost")).toDF(
        "node", "area"
    )
    edges = roads.select("a", "b", to_microdegrees(col("a")).alias("node"))
    return join_skewed(edges, components, "node").drop("node")


def _with_shortest_path_costs(path_requests: DataFrame, roads: DataFrame) -> DataFrame:
    """Add the ``cost`` of the shortest path between ``origin`` and ``destination``."""
    forward_links = _build_weighted_links(roads).filter("a != b")
    links = forward_links.union(forward_links.select("b", "a", "cost"))
    costs = compute_shortest_path_costs(
        links, path_requests, pairs_per_task=_PATHS_PER_TASK
    )
    return join_skewed(path_requests, costs, ["origin", "destination"])


class _CandidateBlock:
    """A block's candidates, sorted by sample and edge. Points are complex numbers, lat + i lon.

    ``samples`` holds each candidate's sample index, and ``junctions`` holds the indices of its
    endpoints in ``nodes``.
    """

    def __init__(self, candidates: pa.Table):
        endpoints = np.array(
            [_to_complex_coordinates(candidates[endpoint]) for endpoint in "ab"]
        )
        sample_numbers = candidates["sample_no"].to_numpy()
        order = np.lexsort((endpoints[1], endpoints[0], sample_numbers))
        self.rows = candidates.take(order)
        self.ends = endpoints[:, order]
        _, self.firsts, self.samples, self.counts = np.unique(
            sample_numbers[order],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        self.nodes, junctions = np.unique(
            (self.ends * 1e6).round(), return_inverse=True
        )
        self.junctions = junctions.reshape(2, -1)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Encode a junction pair as an integer key, ignoring order as roads are bidirectional."""
        return np.minimum(a, b) * len(self.nodes) + np.maximum(a, b)


def _build_path_requests(candidates: pa.Table) -> pa.Table:
    """Return the pairs of distinct, connected junctions that a block's transitions may use."""
    block = _CandidateBlock(candidates)
    n_nodes = len(block.nodes)
    samples, junctions = np.divmod(
        np.unique(block.samples * n_nodes + block.junctions), n_nodes
    )
    src, dst = _consecutive_run_pairs(np.bincount(samples))
    pairs = np.array(
        np.divmod(np.unique(block.pair(junctions[src], junctions[dst])), n_nodes)
    )
    components = np.empty(n_nodes, complex)
    components[block.junctions] = _to_complex_coordinates(block.rows["area"])
    pairs = pairs[
        :, (pairs[0] != pairs[1]) & (components[pairs[0]] == components[pairs[1]])
    ]

    key_columns = (
        pa.repeat(candidates[name][0], pairs.shape[1]) for name in ("trip_id", "block")
    )
    endpoints = (
        pa.StructArray.from_arrays(np.int64([nodes.real, nodes.imag]), ["lat", "lon"])
        for nodes in block.nodes[pairs]
    )
    return pa.table(
        [*key_columns, *endpoints], ["trip", "part", "origin", "destination"]
    )


def _compute_transition_costs(candidates: pa.Table, known_ways: pa.Table) -> pa.Table:
    """Return each sample's viable candidates with incoming transition costs and road distances."""
    block = _CandidateBlock(candidates)
    src, dst = _consecutive_run_pairs(block.counts)
    road_distances = _compute_road_distances(known_ways, block, src, dst)
    gps_points = _to_complex_coordinates(block.rows["here"])[block.firsts]
    direct_distances = _great_circle_metres(gps_points[:-1], gps_points[1:])[
        block.samples[src]
    ]
    transition_costs = np.where(
        np.isinf(road_distances), _BREAK_COST, np.abs(road_distances - direct_distances)
    )
    n_overlap = int(candidates["block"][0].as_py() > 1)
    if not n_overlap:
        # A trip may start on any candidate of its first sample.
        initial_states = np.arange(block.counts[0])
        src = np.append(initial_states, src)
        dst = np.append(initial_states, dst)
        road_distances = np.append(np.full(len(initial_states), np.inf), road_distances)
        transition_costs = np.append(np.zeros(len(initial_states)), transition_costs)
    offsets, hashes = (block.rows[name].to_numpy() for name in ("offset_m", "lot"))
    costs = _OFFSET_WEIGHT * offsets[dst] + transition_costs
    # Add a tiny deterministic penalty per candidate to break ties between equal-cost sequences.
    costs = ((costs / _COST_UNIT).round() + hashes[dst] % 1024) * _COST_UNIT

    steps = block.samples[dst]
    costs_by_step = np.split(costs, np.flatnonzero(np.diff(steps)) + 1)
    cost_matrices = [
        step_costs.reshape(-1, n)
        for step_costs, n in zip(costs_by_step, block.counts[n_overlap:])
    ]
    state_mask = np.append(
        np.ones(block.firsts[n_overlap], bool), find_viable_states(cost_matrices)
    )
    transition_mask = state_mask[src] & state_mask[dst]
    edges = block.rows.select(["a", "b", "fraction", "offset_m"]).filter(state_mask)
    list_columns = {
        "candidates": (
            edges.to_struct_array().combine_chunks(),
            block.samples[state_mask],
        ),
        "costs": (costs[transition_mask], steps[transition_mask]),
        "ways": (
            pa.array(
                road_distances[transition_mask],
                mask=np.isinf(road_distances[transition_mask]),
            ),
            steps[transition_mask],
        ),
    }
    scored_steps = block.rows.select(["trip_id", "block", "sample_no"]).take(
        block.firsts
    )
    for name, (values, samples) in list_columns.items():
        list_offsets = samples.searchsorted(np.arange(len(scored_steps) + 1))
        scored_steps = scored_steps.append_column(
            name, pa.ListArray.from_arrays(list_offsets, values)
        )
    return scored_steps.slice(n_overlap)


def _consecutive_run_pairs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in the Cartesian product of each run with the next run."""
    run_starts = run_lengths.cumsum() - run_lengths
    pair_counts = run_lengths[:-1] * run_lengths[1:]
    run_ids = np.repeat(np.arange(len(pair_counts)), pair_counts)
    src, dst = np.divmod(
        np.arange(len(run_ids)) - (pair_counts.cumsum() - pair_counts)[run_ids],
        run_lengths[1:][run_ids],
    )
    return src + run_starts[run_ids], dst + run_starts[1:][run_ids]


def _compute_road_distances(
    path_costs: pa.Table, block: _CandidateBlock, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return road distances from candidates ``src`` to ``dst``, or infinity if unreachable."""
    endpoints = (
        block.nodes.searchsorted(_to_complex_coordinates(path_costs[endpoint]))
        for endpoint in ("origin", "destination")
    )
    # Append a sentinel greater than every pair key to keep searchsorted results in bounds.
    pair_keys = np.append(block.pair(*endpoints), len(block.nodes) ** 2)
    order = pair_keys.argsort()
    pair_keys = pair_keys[order]
    costs = np.append(path_costs["cost"].to_numpy(), np.inf)[order]

    snapped = block.ends[0] + block.rows["fraction"].to_numpy() * (
        block.ends[1] - block.ends[0]
    )
    endpoint_distances = _great_circle_metres(snapped, block.ends)
    road_distances = np.full(len(src), np.inf)
    src_junctions = block.junctions.take(src, axis=1)
    dst_junctions = block.junctions.take(dst, axis=1)
    for src_end, dst_end in product((0, 1), repeat=2):
        lookup_keys = block.pair(src_junctions[src_end], dst_junctions[dst_end])
        indices = pair_keys.searchsorted(lookup_keys)
        junction_distances = np.where(
            pair_keys[indices] == lookup_keys, costs[indices], np.inf
        )
        junction_distances[src_junctions[src_end] == dst_junctions[dst_end]] = 0
        road_distances = np.minimum(
            road_distances,
            endpoint_distances[src_end][src]
            + endpoint_distances[dst_end][dst]
            + junction_distances,
        )
    same_edge = (src_junctions == dst_junctions).all(axis=0)
    road_distances[same_edge] = _great_circle_metres(
        snapped[src[same_edge]], snapped[dst[same_edge]]
    )
    return road_distances


def _to_complex_coordinates(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lat, lon = (axis.to_numpy(zero_copy_only=False) for axis in points.flatten())
    return lat + 1j * lon


def _great_circle_metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the great-circle distance in metres, using the haversine formula."""
    a, b = a * (np.pi / 180), b * (np.pi / 180)
    cos_lat_product = np.cos(a.real) * np.cos(b.real)
    haversine = (
        np.sin((b - a).real / 2) ** 2 + cos_lat_product * np.sin((b - a).imag / 2) ** 2
    )
    return 2000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))
