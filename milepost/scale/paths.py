"""Exact shortest paths for many origin-destination pairs in a road network.

Most trips are short relative to the network, so origins are grouped by map tile and each task
searches only the edges in that tile and its eight neighbours. A result is final if it is found
before the search first leaves those tiles, because any path that leaves them costs more. The
remaining pairs are retried with larger tiles.

A neighbourhood's edges are counted before it is sent to a task. If they exceed the limit, the
search falls back to join-based Bellman-Ford, relaxing one frontier at a time until convergence.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from milepost.functions.geo import point
from milepost.functions.nulls import null_to_zero
from milepost.scale.components import connected_components
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint

MAX_EDGES_PER_TASK = 500_000
PAIRS_PER_TASK = 256

# Tile widths as powers of two, in microdegrees. The smallest is about 15 km, and a 3x3
# neighbourhood of the largest covers every possible node.
_TILE_BITS = range(17, 64, 2)

_NODE_TYPE = "struct<lat bigint, lon bigint>"
_SEARCH_RESULT_SCHEMA = (
    f"origin {_NODE_TYPE}, destination {_NODE_TYPE}, cost double, outcome string"
)
_SETTLED = "settled"
_TOO_NARROW = "too narrow"
_TOO_CROWDED = "too crowded"


def compute_shortest_path_costs(
    edges: DataFrame,
    pairs: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return the minimum ``cost`` for each distinct ``origin`` and ``destination`` with a path.

    ``edges`` contains directed edges from ``a`` to ``b`` with a positive ``cost``. Nodes are points
    in microdegrees. The cost from a node to itself is 0.
    """
    edges = checkpoint(edges.groupBy("a", "b").agg(F.min("cost").alias("cost")))
    outcome = col("outcome")
    pending_pairs = pairs.select("origin", "destination").distinct()
    attempts = []
    for bits in _TILE_BITS:
        attempt = _search_by_tile(
            edges, pending_pairs, bits, max_edges_per_task, pairs_per_task
        )
        attempts.append(checkpoint(attempt))
        pending_pairs = (
            attempts[-1].filter(outcome == _TOO_NARROW).select("origin", "destination")
        )
        if pending_pairs.isEmpty():
            break

    results = reduce(DataFrame.unionByName, attempts)
    costs = results.filter("cost is not null").drop("outcome")
    fallback_pairs = results.filter(outcome == _TOO_CROWDED).select(
        "origin", "destination"
    )
    if fallback_pairs.isEmpty():
        return costs
    return costs.unionByName(
        _bellman_ford(edges, _filter_connected_pairs(edges, fallback_pairs))
    )


def dijkstra(
    adjacency: Mapping[Any, list[tuple[Any, float]]], origin: Any
) -> Iterator[tuple]:
    """Run Dijkstra's algorithm locally, yielding each reachable node and its cost, lowest first."""
    queue, visited = [(0.0, origin)], set()
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in visited:
            visited.add(node)
            yield node, cost
            for neighbour, edge_cost in adjacency.get(node, ()):
                if neighbour not in visited:
                    heapq.heappush(queue, (cost + edge_cost, neighbour))


def _search_by_tile(
    edges: DataFrame, pairs: DataFrame, bits: int, max_edges: int, pairs_per_task: int
) -> DataFrame:
    def get_tile(node_col: str) -> Column:
        return point(
            *(shiftright(f"{node_col}.{axis}", bits) for axis in ("lat", "lon"))
        )

    lat, lon = col("tile.lat"), col("tile.lon")
    neighbourhood = array(
        *(point(lat + dlat, lon + dlon) for dlat, dlon in product((-1, 0, 1), repeat=2))
    )
    pairs = pairs.withColumn("tile", get_tile("origin"))
    nearby_tiles = (
        pairs.select("tile").distinct().withColumn("home", explode(neighbourhood))
    )
    nearby_edges = join_skewed(
        edges.withColumn("home", get_tile("a")), nearby_tiles, "home"
    )

    # Salt hot tiles by origin to distribute them across several tasks.
    tiles = checkpoint(
        pairs.groupBy("tile")
        .agg(ceil(count("*") / pairs_per_task).alias("shares"))
        .join(nearby_edges.groupBy("tile").count(), "tile", "left")
        .select("tile", "shares", (null_to_zero("count") <= max_edges).alias("fits"))
    )
    pairs = join_skewed(pairs, tiles, "tile")
    salt = pmod(xxhash64("origin"), "shares").alias("share")
    salted_pairs = pairs.filter("fits").select("tile", salt, "origin", "destination")
    all_salts = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    salted_edges = join_skewed(nearby_edges, tiles.filter("fits"), "tile").select(
        col("tile").alias("centre"), all_salts, "a", "b", "cost"
    )
    results = (
        salted_pairs.groupBy("tile", "share")
        .cogroup(salted_edges.groupBy("centre", "share"))
        .applyInArrow(
            lambda tile_pairs, tile_edges: _search_tile(tile_pairs, tile_edges, bits),
            _SEARCH_RESULT_SCHEMA,
        )
    )
    fallback_pairs = pairs.filter("not fits").select(
        "origin", "destination", lit(_TOO_CROWDED).alias("outcome")
    )
    return results.unionByName(fallback_pairs, allowMissingColumns=True)


def _search_tile(pairs: pa.Table, edges: pa.Table, bits: int) -> pa.Table:
    adjacency = defaultdict(list)
    destinations_by_origin = defaultdict(set)
    for src, dst, cost in zip(
        _to_node_tuples(edges["a"]),
        _to_node_tuples(edges["b"]),
        edges["cost"].to_pylist(),
    ):
        adjacency[src].append((dst, cost))
    for origin, destination in zip(
        _to_node_tuples(pairs["origin"]), _to_node_tuples(pairs["destination"])
    ):
        destinations_by_origin[origin].add(destination)

    results = []
    for origin, destinations in destinations_by_origin.items():
        outcome = _SETTLED
        for node, cost in dijkstra(adjacency, origin):
            if node in destinations:
                destinations.remove(node)
                results.append((origin, node, cost, _SETTLED))
            if any(
                abs((coord >> bits) - (origin_coord >> bits)) > 1
                for coord, origin_coord in zip(node, origin)
            ):
                outcome = _TOO_NARROW
            if outcome == _TOO_NARROW or not destinations:
                break
        results += [(origin, unreached, None, outcome) for unreached in destinations]

    node_type = pa.struct({"lat": pa.int64(), "lon": pa.int64()})
    fields = {
        "origin": node_type,
        "destination": node_type,
        "cost": "double",
        "outcome": "string",
    }
    return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))


def _to_node_tuples(column: pa.ChunkedArray) -> list[tuple[int, int]]:
    return list(zip(*(axis.to_pylist() for axis in column.flatten())))


def _filter_connected_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop pairs in different components, which would trigger a search of the whole network."""
    components = connected_components(edges.select("a", "b"))
    for endpoint in ("origin", "destination"):
        pairs = join_skewed(
            pairs, components.toDF(endpoint, f"{endpoint}_area"), endpoint, "left"
        )
    connected_pairs = pairs.filter(
        "origin_area = destination_area or origin = destination"
    )
    return checkpoint(connected_pairs.select("origin", "destination"))


def _bellman_ford(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Run Bellman-Ford from all origins at once, relaxing only edges from newly improved nodes."""
    targets = pairs.withColumnRenamed("destination", "node")
    path_costs = pairs.selectExpr(
        "origin", "origin as node", "0d as cost", "true as improved"
    )
    path_costs = path_costs.distinct()
    while not path_costs.filter("improved").isEmpty():
        # Once all of an origin's destinations are reached, higher-cost paths can be pruned.
        upper_bounds = (
            targets.join(path_costs, ["origin", "node"], "left")
            .groupBy("origin")
            .agg(F.max(coalesce("cost", lit(float("inf")))).alias("bound"))
        )
        candidates = (
            path_costs.filter("improved")
            .selectExpr("origin", "node as a", "cost as so_far")
            .join(upper_bounds, "origin")
            .join(edges, "a")
            .filter("so_far + cost < bound")
            .selectExpr(
                "origin", "b as node", "so_far + cost as cost", "true as improved"
            )
        )
        best = F.min(struct("cost", "improved")).alias("best")
        merged = path_costs.withColumn("improved", lit(False)).unionByName(candidates)
        path_costs = checkpoint(
            merged.groupBy("origin", "node")
            .agg(best)
            .select("origin", "node", "best.*")
        )
    target_costs = targets.join(path_costs, ["origin", "node"])
    return target_costs.selectExpr("origin", "node as destination", "cost")
