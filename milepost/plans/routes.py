"""Planned routes and the road network derived from them."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.geo import flatten_point
from milepost.jobs.routes import store_routes
from milepost.operators import network, routes
from milepost.session import new_scratch_path
from milepost.sources.inputs import load, load_for_parsing


def plan_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plan's addresses, store its route, and return its outcome and totals."""
    scratch_dir = new_scratch_path(spark, "routes")
    plans = _load_route_plans(spark, data_dir)
    responses = load(spark, data_dir, "geocode_replies")
    return store_routes(
        plans, responses, f"{scratch_dir}/routes", f"{scratch_dir}/quarantine"
    ).drop("segments")


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate per address from the saved geocoder responses."""
    return routes.build_address_book(load(spark, data_dir, "geocode_replies"))


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive waypoint pairs with their coordinates and straight-line distance."""
    return routes.route_legs(
        _load_route_plans(spark, data_dir), geocode_addresses(spark, data_dir)
    )


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode router responses into ordered segments with speed, stop flag and endpoints."""
    return routes.explode_route_segments(_load_route_plans(spark, data_dir)).select(
        "trip_id",
        "segment_no",
        "leg_no",
        "street",
        "speed_kmh",
        "is_stop",
        "n_points",
        *flatten_point("start", "start"),
        *flatten_point("end", "end"),
    )


def edge_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split routes into straight edges with travel times, reducing speed after each stop."""
    return _build_edge_schedule(spark, data_dir).select(
        "trip_id",
        "edge_no",
        *flatten_point("a", "from"),
        *flatten_point("b", "to"),
        "length_km",
        "is_stop",
        "speed_kmh",
        "travel_s",
        "arrival_s",
    )


def densify_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate scheduled routes into points about 0.1 seconds apart."""
    return routes.densify(_build_edge_schedule(spark, data_dir))


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each junction in the combined road network with its service area."""
    return network.find_service_areas(_load_route_plans(spark, data_dir))


def fastest_known_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest path between each plan's endpoints, using the roads from all plans."""
    return network.find_fastest_paths(_load_route_plans(spark, data_dir))


def _load_route_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "route_plans")


def _build_edge_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.schedule_edges(
        routes.explode_route_edges(_load_route_plans(spark, data_dir))
    )
