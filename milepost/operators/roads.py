"""The known road network: a road map plus the edges that appear only in planned routes.

A road is a straight, undirected edge between the points ``a`` and ``b``. Points are rounded to a
microdegree, and edges connect where they share an endpoint. Edges that cross without sharing one
are treated as bridges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, least, struct

from milepost.functions.geo import to_microdegrees, is_valid_point, point
from milepost.operators.routes import explode_route_edges
from milepost.scale.joins import join_skewed

_ENDPOINT_ALIASES = {"from": "a", "to": "b"}


def get_known_roads(road_map: DataFrame, plans: DataFrame) -> DataFrame:
    """Combine :func:`get_mapped_roads` with all planned edges. ``edge_id`` is null if unmapped."""
    return get_mapped_roads(road_map).join(get_planned_roads(plans), ["a", "b"], "full")


def get_planned_roads(plans: DataFrame) -> DataFrame:
    """Return the distinct edges of all plans."""
    return _normalize_edges(explode_route_edges(plans).select("a", "b")).distinct()


def get_mapped_roads(road_map: DataFrame) -> DataFrame:
    """Return the distinct edges of a road map, with ``edge_id``, ``street`` and ``posted_limit``.

    Edges with a missing coordinate are dropped; :func:`fill_missing_coordinates` may recover them.
    Duplicate edges are resolved by keeping the smallest ``edge_id``.
    """
    attributes = struct("edge_id", "street", col("speed_limit").alias("posted_limit"))
    endpoints = (
        point(f"{end}_lat", f"{end}_lon").alias(name)
        for end, name in _ENDPOINT_ALIASES.items()
    )
    edges = _normalize_edges(road_map.select(*endpoints, attributes.alias("edge")))
    return (
        edges.groupBy("a", "b")
        .agg(F.min("edge").alias("edge"))
        .select("a", "b", "edge.*")
    )


def fill_missing_coordinates(road_map: DataFrame) -> DataFrame:
    """Fill missing endpoint coordinates from other edges that share the same node."""
    endpoints = (
        struct(
            col(f"{e}_node").alias("node"), point(f"{e}_lat", f"{e}_lon").alias("place")
        )
        for e in _ENDPOINT_ALIASES
    )
    valid_endpoints = road_map.select(inline(array(*endpoints))).filter(
        is_valid_point(col("place"))
    )
    nodes = valid_endpoints.groupBy("node").agg(F.min("place"))
    edges = road_map
    for end in _ENDPOINT_ALIASES:
        filled_cols = {
            f"{end}_{x}": coalesce(f"{end}_{x}", f"place.{x}") for x in ("lat", "lon")
        }
        edges = join_skewed(
            edges, nodes.toDF(f"{end}_node", "place"), f"{end}_node", "left"
        )
        edges = edges.withColumns(filled_cols).drop("place")
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Round both endpoints and put the smaller first, so that an edge equals its reverse."""
    a, b = col("a"), col("b")
    endpoints = [to_microdegrees(a), to_microdegrees(b)]
    return (
        edges.filter(is_valid_point(a) & is_valid_point(b))
        .withColumns({"a": least(*endpoints), "b": greatest(*endpoints)})
        .withColumns({e: point(col(e)["lat"] / 1e6, col(e)["lon"] / 1e6) for e in "ab"})
    )
