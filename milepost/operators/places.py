"""Spatial analysis of vehicle positions: heat maps, site visits, stop clusters and proximity."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    max_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)

from milepost.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    hour_of_day,
    window_end,
)
from milepost.functions.geo import is_valid_point, point, flatten_point
from milepost.functions.nulls import is_true
from milepost.functions.vehicle import VALUABLE, is_speeding
from milepost.operators.episodes import first_seq, follows_within, build_device_timeline
from milepost.operators.summaries import WINDOW_SECONDS
from milepost.scale.components import connected_components
from milepost.scale.intervals import IntervalIndex
from milepost.scale.joins import join_skewed
from milepost.scale.proximity import with_cell, join_within_distance
from milepost.scale.timeline import next_row, previous
from milepost.session import checkpoint

# Factor by which the radius grows in each round of the nearest-neighbour search.
_RING_GROWTH = 4


def filter_valid_positions(telemetry: DataFrame) -> DataFrame:
    """Return the reports with a valid latitude and longitude."""
    return telemetry.filter(is_valid_point(col("pos")))


def build_traffic_grid(
    telemetry: DataFrame, cells_per_degree: int = 1_000
) -> DataFrame:
    """Aggregate report counts, vehicle counts and speed statistics by grid cell and hour of day."""
    return (
        filter_valid_positions(telemetry)
        .filter("speed is not null")
        .withColumn("cell", _grid_cell(cells_per_degree))
        .groupBy(*flatten_point("cell", "cell"), hour_of_day("ts").alias("hour_of_day"))
        .agg(
            count("*").alias("n_reports"),
            count_distinct("dev_id").alias("n_devices"),
            avg("speed").alias("mean_speed"),
            count_if(col("speed") == 0).alias("n_stopped"),
            count_if(is_speeding()).alias("n_speeding"),
        )
    )


def site_visits(
    telemetry: DataFrame,
    sites: DataFrame,
    radius_m: float = 50,
    max_gap_seconds: float = 600,
) -> DataFrame:
    """Sessionize each vehicle's reports into continuous site visits.

    ``sites`` must have ``address`` and ``place`` columns. Each report is assigned to the nearest
    site within the radius, with ties broken by the smallest address.
    """
    reports = filter_valid_positions(telemetry).select(
        "seq", "dev_id", "ts", "speed", "pos"
    )
    distinct_sites = sites.groupBy("place").agg(F.min("address").alias("address"))
    nearest_sites = (
        join_within_distance(reports, "pos", distinct_sites, "place", radius_m / 1000)
        .groupBy("seq")
        .agg(F.min(struct("distance_km", "address"))["address"].alias("address"))
    )
    timeline = build_device_timeline(reports)
    enriched_reports = timeline.settle(
        reports.drop("pos").join(nearest_sites, "seq", "left")
    )
    site_reports = timeline.scan(
        enriched_reports, before=previous("ts", "address")
    ).filter("address is not null")
    is_same_visit = follows_within(max_gap_seconds) & col("address").eqNullSafe(
        col("before.address")
    )
    return (
        timeline.runs(site_reports, starts=~is_same_visit)
        .groupBy(first_seq(), "dev_id", "address")
        .agg(
            F.min("ts").alias("entered_at"),
            F.max("ts").alias("left_at"),
            count("*").alias("n_reports"),
            bool_or(is_true(col("speed") == 0)).alias("halted"),
        )
    )


def detect_encounters(
    telemetry: DataFrame,
    radius_m: float = 100,
    window_seconds: int = WINDOW_SECONDS,
    skew_threshold: int = 500,
) -> DataFrame:
    """Find pairs of vehicles whose last positions in the same window are within the radius.

    Only vehicles in the same window and grid neighbourhood are compared. A neighbourhood with
    more than ``skew_threshold`` vehicles, such as a depot, is split across multiple tasks.
    """
    positions = checkpoint(
        filter_valid_positions(telemetry)
        .groupBy("dev_id", window_end("ts", window_seconds).alias("ts_unix"))
        .agg(max_by("pos", struct("ts", "seq")).alias("pos"))
    )
    left = positions.selectExpr("ts_unix", "dev_id as dev_a", "pos as here")
    right = positions.selectExpr("ts_unix", "dev_id as dev_b", "pos as there")
    return (
        join_within_distance(
            left, "here", right, "there", radius_m / 1000, ["ts_unix"], skew_threshold
        )
        .filter("dev_a < dev_b")
        .groupBy("dev_a", "dev_b")
        .agg(
            count("*").alias("n_windows"),
            F.min("ts_unix").alias("first_unix"),
            F.max("ts_unix").alias("last_unix"),
            (F.min("distance_km") * 1000).alias("min_distance_m"),
        )
    )


def nearest_vehicles(
    telemetry: DataFrame,
    k: int = 3,
    radius_km: float = 5.0,
    max_age_seconds: int = SECONDS_PER_DAY,
    density_threshold: int = 200,
) -> DataFrame:
    """Find the ``k`` nearest other vehicles to each cargo alarm by last known position.

    A position is valid until the vehicle's next report, for at most ``max_age_seconds``, so this
    is a point-in-interval join with a distance condition. If any cell has more than
    ``density_threshold`` vehicles, the search starts with a small radius and expands in rounds.
    Only alarms with fewer than ``k`` neighbours continue, so dense areas resolve at a small radius.
    """
    reports = filter_valid_positions(telemetry)
    report_time = unix_micros("ts")
    alarms = checkpoint(
        reports.filter((col("device_type") == VALUABLE) & col("sensors.alarm")).select(
            col("seq").alias("alarm_seq"),
            struct("dev_id", report_time.alias("time"), "pos").alias("scene"),
        )
    )
    index = IntervalIndex(longest=max_age_seconds * MICROS_PER_SECOND)
    interval_start = col("since")
    interval_end = col("until")
    valid_until = least(
        unix_micros("next.ts") - 1, report_time + max_age_seconds * MICROS_PER_SECOND
    )
    position_intervals = checkpoint(
        build_device_timeline(reports)
        .scan(reports, next=next_row("ts"))
        .select("dev_id", "pos", report_time.alias("since"), valid_until.alias("until"))
        .filter(interval_start <= interval_end)
        .withColumn(
            "period", explode(index.periods_of_interval(interval_start, interval_end))
        )
    )

    distance_window = Window.partitionBy("scene").orderBy("distance_km", "dev_id")
    alarm_time = col("scene.time")

    def find_neighbours(query_points: DataFrame, search_radius_km: float) -> DataFrame:
        probes = query_points.withColumn(
            "period", explode(index.periods_of_instant(alarm_time))
        )
        return (
            join_within_distance(
                position_intervals,
                "pos",
                probes,
                "scene.pos",
                search_radius_km,
                on=["period"],
            )
            .filter(
                alarm_time.between(interval_start, interval_end)
                & (col("dev_id") != col("scene.dev_id"))
            )
            .select(
                "scene",
                row_number().over(distance_window).alias("place"),
                "dev_id",
                "distance_km",
                timestamp_micros(interval_start).alias("seen_at"),
            )
            .filter(col("place") <= k)
        )

    pending_queries = alarms.select("scene").distinct()
    results = []
    for search_radius_km in _compute_inner_radii(
        position_intervals, radius_km, density_threshold
    ):
        neighbours = checkpoint(find_neighbours(pending_queries, search_radius_km))
        resolved_queries = neighbours.filter(col("place") == k).select("scene")
        results.append(neighbours.join(resolved_queries, "scene", "semi"))
        pending_queries = pending_queries.join(resolved_queries, "scene", "anti")
    results.append(find_neighbours(pending_queries, radius_km))
    return join_skewed(alarms, reduce(DataFrame.unionByName, results), "scene").drop(
        "scene"
    )


def find_stop_clusters(
    telemetry: DataFrame, cells_per_degree: int = 10_000, min_reports: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells where vehicles stop, keying each cluster by its minimum cell."""
    stops = checkpoint(
        filter_valid_positions(telemetry)
        .filter("speed = 0")
        .groupBy(_grid_cell(cells_per_degree).alias("node"), "dev_id")
        .agg(
            count("*").alias("n"),
            F.sum("pos.lat").alias("lat"),
            F.sum("pos.lon").alias("lon"),
        )
    )
    dense_cells = (
        stops.groupBy("node").agg(F.sum("n").alias("n")).filter(col("n") >= min_reports)
    )
    # Links are undirected, so each cell only needs itself and four of its eight neighbours.
    lat, lon = col("node.lat"), col("node.lon")
    offsets = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    neighbour_cells = array(
        *(
            point(lat + lat_offset, lon + lon_offset)
            for lat_offset, lon_offset in offsets
        )
    )
    links = dense_cells.select(
        col("node").alias("a"), explode(neighbour_cells).alias("b")
    ).join(dense_cells.select(col("node").alias("b")), "b", "semi")
    return (
        stops.join(connected_components(links), "node")
        .groupBy("component")
        .agg(
            *(F.min("node")[axis].alias(f"cell_{axis}") for axis in ("lat", "lon")),
            count_distinct("node").alias("n_cells"),
            F.sum("n").alias("n_reports"),
            count_distinct("dev_id").alias("n_devices"),
            *(
                (F.sum(axis) / F.sum("n")).alias(f"center_{axis}")
                for axis in ("lat", "lon")
            ),
        )
        .drop("component")
    )


def _compute_inner_radii(
    positions: DataFrame, radius_km: float, density_threshold: int
) -> list[float]:
    """Return ascending search radii below ``radius_km``. Higher peak density yields more radii."""
    cells = with_cell(positions, col("pos"), radius_km).groupBy("cell")
    max_vehicles_per_cell = (
        cells.agg(approx_count_distinct("dev_id").alias("n")).agg(F.max("n")).first()[0]
    )
    n_radii = math.ceil(
        math.log((max_vehicles_per_cell or 1) / density_threshold, _RING_GROWTH)
    )
    return [radius_km / _RING_GROWTH**exponent for exponent in range(n_radii, 0, -1)]


def _grid_cell(cells_per_degree: int) -> Column:
    return point(
        *(floor(col(f"pos.{axis}") * cells_per_degree) for axis in ("lat", "lon"))
    )
