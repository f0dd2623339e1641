"""Planned routes: parse saved geocoder and router responses into segments, edges and timed points.

Each trip has one plan holding one response, so the response size bounds the work per trip.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bool_and,
    col,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from milepost.functions.clock import SECONDS_PER_HOUR
from milepost.functions.geo import (
    first_point,
    haversine_km,
    interpolate,
    last_point,
    parse_degrees,
    point,
    route_hash,
    flatten_point,
    to_coordinates,
)
from milepost.functions.nulls import null_to_empty_array, null_to_zero
from milepost.functions.vehicle import is_stop_maneuver, segment_speed
from milepost.scale.evaluation import computed_once
from milepost.scale.joins import join_skewed
from milepost.schemas import ROUTER_RESPONSE_SCHEMA
from milepost.session import get_shuffle_partitions
from milepost.sources import documents

DEFAULT_SPEED_KMH = 60.0

_POINTS_PER_BLOCK = 10_000


def build_address_book(responses: DataFrame) -> DataFrame:
    """Return one coordinate per address: the first candidate of its latest valid response."""

    def get_first_candidate_field(name: str) -> Column:
        return try_variant_get("doc", f"$[0].{name}", "string")

    lookups = documents.with_document(responses, "body").select(
        "address",
        "lookup_id",
        *(
            parse_degrees(get_first_candidate_field(axis)).alias(axis)
            for axis in ("lat", "lon")
        ),
        get_first_candidate_field("display_name").alias("display_name"),
    )
    is_valid = col("lat").isNotNull() & col("lon").isNotNull()
    valid_result = when(is_valid, struct("lookup_id", "lat", "lon", "display_name"))
    return (
        lookups.groupBy("address")
        .agg(
            F.max(valid_result).alias("latest"),
            count("*").alias("n_replies"),
            count_if(~is_valid).alias("n_failed"),
        )
        .select("address", "latest.*", "n_replies", "n_failed")
    )


def get_geocoded_addresses(address_book: DataFrame) -> DataFrame:
    """Return the successfully geocoded addresses, with their coordinates as ``place``."""
    return address_book.filter("lat is not null").select(
        "address", point("lat", "lon").alias("place")
    )


def geocode_waypoints(plans: DataFrame, address_book: DataFrame) -> DataFrame:
    """Return one row per waypoint, numbered by ``stop_no``. ``place`` is null if not geocoded."""
    waypoints = plans.select(
        "trip_id", posexplode("waypoints").alias("stop_no", "address")
    )
    return join_skewed(
        waypoints, get_geocoded_addresses(address_book), "address", "left"
    )


def route_legs(plans: DataFrame, address_book: DataFrame) -> DataFrame:
    """Pair each waypoint with the next, adding both coordinates and the great-circle distance."""
    trip_window = Window.partitionBy("trip_id").orderBy("stop_no")
    return (
        geocode_waypoints(plans, address_book)
        .withColumn("next", lead(struct("address", "place")).over(trip_window))
        .filter("next is not null")
        .select(
            "trip_id",
            col("stop_no").alias("leg_no"),
            col("address").alias("from_address"),
            col("next.address").alias("to_address"),
            *flatten_point("place", "from"),
            *flatten_point("next.place", "to"),
            haversine_km(col("place"), col("next.place")).alias("direct_km"),
        )
    )


def with_segments(plans: DataFrame) -> DataFrame:
    """Replace the router response with the ordered ``segments`` of its first route.

    A segment is one step of the route. The array is null unless the response is valid JSON with
    the code 'Ok' and a route.
    """

    def build_segment(step: Column, leg_no: Column) -> Column:
        metres = null_to_zero(step["distance"])
        seconds = null_to_zero(step["duration"])
        return struct(
            leg_no.alias("leg_no"),
            step["name"].alias("street"),
            metres.alias("metres"),
            seconds.alias("seconds"),
            segment_speed(metres, seconds).alias("speed_kmh"),
            is_stop_maneuver(step["maneuver"]["type"]).alias("is_stop"),
            to_coordinates(null_to_empty_array(step["geometry"]["coordinates"])).alias(
                "points"
            ),
        )

    def build_leg_segments(leg: Column, leg_no: Column) -> Column:
        return transform(
            null_to_empty_array(leg["steps"]), lambda step: build_segment(step, leg_no)
        )

    route = get("fields.routes", 0)
    segments = when(
        (col("fields.code") == "Ok") & route.isNotNull(),
        flatten(transform(null_to_empty_array(route["legs"]), build_leg_segments)),
    )
    return (
        documents.with_fields(plans, "body", ROUTER_RESPONSE_SCHEMA)
        .transform(computed_once, "segments", segments)
        .drop("body", "fields", "well_formed")
    )


def planned_km(segments: Column) -> Column:
    """Return the route length in kilometres, as reported by the router."""
    return _array_sum(segments["metres"]) / 1000


def planned_seconds(segments: Column) -> Column:
    """Return the route duration in seconds, as reported by the router."""
    return _array_sum(segments["seconds"])


def stop_count(segments: Column) -> Column:
    """Return the number of stops along a route."""
    return size(array_remove(segments["is_stop"], False)).cast("bigint")


def segments_to_edges(segments: Column) -> Column:
    """Split segments into edges from ``a`` to ``b``. Only a segment's first edge can be a stop."""

    def build_edges(segment: Column) -> Column:
        points = segment["points"]
        return transform(
            F.slice(points, 2, size(points)),
            lambda end, i: struct(
                get(points, i).alias("a"),
                end.alias("b"),
                (segment["is_stop"] & (i == 0)).alias("is_stop"),
                segment["speed_kmh"].alias("segment_kmh"),
            ),
        )

    return flatten(transform(segments, build_edges))


def explode_route_segments(plans: DataFrame) -> DataFrame:
    """Return one row per segment, numbered across legs, with its ``start`` and ``end`` points."""
    points = col("points")
    return (
        with_segments(plans)
        .select("trip_id", posexplode("segments").alias("segment_no", "segment"))
        .select("trip_id", "segment_no", "segment.*")
        .withColumns(
            {
                "n_points": size(points),
                "start": first_point(points),
                "end": last_point(points),
            }
        )
    )


def explode_route_edges(plans: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive points within a segment, numbered along the trip."""
    return (
        with_segments(plans)
        .select(
            "trip_id",
            posexplode(segments_to_edges(col("segments"))).alias("edge_no", "edge"),
        )
        .select("trip_id", "edge_no", "edge.*")
    )


def schedule_edges(
    edges: DataFrame, default_kmh: float = DEFAULT_SPEED_KMH
) -> DataFrame:
    """Add each edge's length, speed, and travel, arrival and departure times.

    Accelerating from a stop takes two edges: one at a third of cruising speed, then one at half.
    """
    trip_window = Window.partitionBy("trip_id").orderBy("edge_no")
    cruising_kmh = when(col("segment_kmh") > 0, col("segment_kmh")).otherwise(
        default_kmh
    )
    speed_divisor = (
        when(col("is_stop"), 3).when(lag("is_stop").over(trip_window), 2).otherwise(1)
    )
    cumulative_window = trip_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        edges.withColumn("length_km", haversine_km(col("a"), col("b")))
        .withColumn("speed_kmh", cruising_kmh / speed_divisor)
        .withColumn("travel_s", col("length_km") / col("speed_kmh") * SECONDS_PER_HOUR)
        .withColumn("arrival_s", F.sum("travel_s").over(cumulative_window))
        .withColumn("departure_s", lag("arrival_s", 1, 0.0).over(trip_window))
    )


def densify(schedule: DataFrame, interval_seconds: float = 0.1) -> DataFrame:
    """Interpolate points along each scheduled edge, including both endpoints.

    An edge's ``step_km`` values sum to its length. Edges are first split into blocks of points and
    repartitioned evenly, so even an edge that takes days is expanded in parallel and in bounded
    memory.
    """
    steps = col("steps")
    block_start = col("block_start")
    point_no = col("point_no")
    fraction = point_no / steps
    position = interpolate(col("a"), col("b"), fraction)
    block_indices = sequence(
        block_start, least(block_start + (_POINTS_PER_BLOCK - 1), steps)
    )
    return (
        schedule.withColumn(
            "steps", greatest(floor(col("travel_s") / interval_seconds), lit(1))
        )
        .withColumn(
            "block_start", explode(sequence(lit(0), steps, lit(_POINTS_PER_BLOCK)))
        )
        .repartition(
            get_shuffle_partitions(schedule.sparkSession),
            "trip_id",
            "edge_no",
            block_start,
        )
        .withColumn("point_no", explode(block_indices))
        .select(
            "trip_id",
            "edge_no",
            point_no.cast("int"),
            *(position[axis].alias(axis) for axis in ("lat", "lon")),
            (col("departure_s") + fraction * col("travel_s")).alias("offset_s"),
            when(point_no == 0, 0.0)
            .otherwise(col("length_km") / steps)
            .alias("step_km"),
        )
    )


def prepare_routes(plans: DataFrame, address_book: DataFrame) -> DataFrame:
    """Return each plan's ``outcome`` and, if that is 'ok', its endpoints, totals and segments."""
    endpoints = (
        geocode_waypoints(plans, address_book)
        .groupBy("trip_id")
        .agg(
            bool_and(col("place").isNotNull()).alias("all_located"),
            min_by("place", "stop_no").alias("origin"),
            max_by("place", "stop_no").alias("destination"),
        )
    )
    segments = col("segments")
    outcome = (
        when(size(null_to_empty_array(col("waypoints"))) < 2, "too_few_waypoints")
        .when(~col("all_located"), "not_geocoded")
        .when(segments.isNull(), "no_route")
        .otherwise("ok")
    )
    points = flatten(segments["points"])
    route_id = when(
        size(points) > 0, route_hash(first_point(points), last_point(points))
    )
    route = struct(
        *flatten_point("origin", "from"),
        *flatten_point("destination", "to"),
        size(segments).cast("bigint").alias("n_segments"),
        stop_count(segments).alias("n_stops"),
        planned_km(segments).alias("distance_km"),
        planned_seconds(segments).alias("duration_s"),
        route_id.alias("route_hash"),
        segments,
    )
    return (
        with_segments(plans)
        .join(endpoints, "trip_id", "left")
        .select(
            "trip_id",
            outcome.alias("outcome"),
            when(outcome == "ok", route).alias("route"),
        )
        .select("trip_id", "outcome", "route.*")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
