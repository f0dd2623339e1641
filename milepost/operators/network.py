"""Build and query the road network graph formed by all planned routes.

A junction is an endpoint of a route segment, identified by its position in microdegrees.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by

from milepost.functions.geo import has_coordinates, to_microdegrees
from milepost.operators.routes import explode_route_segments
from milepost.scale.components import connected_components
from milepost.scale.joins import join_skewed
from milepost.scale.paths import compute_shortest_path_costs
from milepost.session import checkpoint


def build_road_links(plans: DataFrame) -> DataFrame:
    """Build a link from junction ``a`` to ``b`` for each segment with coordinates at both ends."""
    start, end = col("start"), col("end")
    return (
        explode_route_segments(plans)
        .filter(has_coordinates(start) & has_coordinates(end))
        .select(
            "trip_id",
            "segment_no",
            "seconds",
            to_microdegrees(start).alias("a"),
            to_microdegrees(end).alias("b"),
        )
    )


def find_service_areas(plans: DataFrame) -> DataFrame:
    """Return each junction with its degree and service area (connected component).

    An area is identified by its minimum junction.
    """
    bidirectional_expr = "inline(array(struct(a, b), struct(b as a, a as b)))"
    links = checkpoint(
        build_road_links(plans).selectExpr(bidirectional_expr).distinct()
    )
    degrees = links.groupBy(col("a").alias("node")).agg(
        count_if(col("a") != col("b")).alias("degree")
    )
    components = connected_components(links)
    areas = components.groupBy("component").agg(
        F.min("node").alias("area"), count("*").alias("area_size")
    )
    return join_skewed(components.join(degrees, "node"), areas, "component").selectExpr(
        "node.lat as lat_e6",
        "node.lon as lon_e6",
        "area.lat as area_lat_e6",
        "area.lon as area_lon_e6",
        "area_size",
        "degree",
    )


def find_fastest_paths(plans: DataFrame) -> DataFrame:
    """Return each trip's planned duration and minimum travel time over the roads of all plans."""
    links = checkpoint(build_road_links(plans))
    trips = links.groupBy("trip_id").agg(
        min_by("a", "segment_no").alias("origin"),
        max_by("b", "segment_no").alias("destination"),
        F.sum("seconds").alias("planned_s"),
    )
    roads = links.filter("seconds > 0").selectExpr("a", "b", "seconds as cost")
    trip_costs = join_skewed(
        trips,
        compute_shortest_path_costs(roads, trips),
        ["origin", "destination"],
        "left",
    )
    return trip_costs.selectExpr("trip_id", "planned_s", "cost as fastest_s")
