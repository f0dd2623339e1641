"""Derive distance, motion state, consumption and device reports from raw GPS traces.

Traces are ordered by ``sample_no``, because a receiver's clock can stall or move backwards.
Samples are deduplicated. Very long trips are split like any other hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from milepost.functions.clock import MICROS_PER_SECOND, seconds_between
from milepost.functions.geo import (
    first_point,
    haversine_km,
    interpolate,
    has_coordinates,
    last_point,
    point,
)
from milepost.functions.nulls import null_to_zero
from milepost.functions.vehicle import consumption, motion_state
from milepost.operators.routes import planned_km, planned_seconds, with_segments
from milepost.scale.joins import join_skewed
from milepost.scale.throttle import throttle
from milepost.scale.timeline import (
    Timeline,
    next_row,
    last_non_null,
    previous,
    running_sum,
)
from milepost.schemas import SENSORS_TYPE

REPORT_TAG = "d"
PUBLISH_PERIOD_MS = 2_000
HARSH_ACCELERATION = 2.942  # m/s², which is 0.3 g

HAS_SPEED = "speed is not null"
HAS_POSITION = "lat is not null and lon is not null"


def build_trip_timeline(
    samples: DataFrame, *columns: str
) -> tuple[DataFrame, Timeline]:
    """Return deduplicated samples with the given columns, and a timeline ordering them per trip."""
    deduplicated = samples.select("trip_id", "sample_no", *columns).distinct()
    return deduplicated, Timeline(samples, ["trip_id"], ["sample_no"])


def with_step_distance(samples: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``step_km``: the distance from the last known position, or 0 if there is none."""
    position = point("lat", "lon")
    last_position = last_non_null(
        when(has_coordinates(position), position), include_current=False
    )
    step_km = null_to_zero(haversine_km(col("came_from"), position))
    return timeline.scan(samples, came_from=last_position).withColumn(
        "step_km", step_km
    )


def with_motion(samples: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``previous_speed`` (0 for a trip's first sample) and the motion ``status``."""
    status = motion_state(col("speed"), col("previous_speed"), col("next").isNull())
    return (
        timeline.scan(samples, before=previous("speed"), next=next_row("sample_no"))
        .withColumn("previous_speed", null_to_zero("before.speed"))
        .withColumn("status", status)
        .drop("before", "next")
    )


def with_consumption(motion_samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the registered ``device_type`` and the ``consumption`` to samples that have a status."""
    enriched = join_skewed(
        motion_samples, devices.select("dev_id", "device_type"), "dev_id", "left"
    )
    estimate = consumption(col("speed"), col("device_type"), col("status"))
    return enriched.withColumn("consumption", estimate)


def compute_step_distances(samples: DataFrame) -> DataFrame:
    """Compute the distance between consecutive positions and the cumulative trip distance."""
    trip_samples, timeline = build_trip_timeline(
        samples.filter(HAS_POSITION), "lat", "lon"
    )
    # Decimal sums are exact, so the cumulative distance cannot decrease where a trip is split.
    decimal_step = col("step_km").cast("decimal(38, 18)")
    return timeline.scan(
        with_step_distance(trip_samples, timeline), trip_km=running_sum(decimal_step)
    ).select("trip_id", "sample_no", "step_km", col("trip_km").cast("double"))


def classify_motion_states(samples: DataFrame) -> DataFrame:
    """Classify the motion state of each sample with a non-null speed."""
    motion_samples = with_motion(
        *build_trip_timeline(samples.filter(HAS_SPEED), "speed")
    )
    return motion_samples.select(
        "trip_id", "sample_no", "speed", "previous_speed", "status"
    )


def estimate_consumption(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate the consumption at each sample with a non-null speed."""
    motion_samples = with_motion(
        *build_trip_timeline(samples.filter(HAS_SPEED), "dev_id", "speed")
    )
    estimated = with_consumption(motion_samples, devices)
    return estimated.select("trip_id", "sample_no", "device_type", "consumption")


def interval_stats(column: str, zero_first: bool = False) -> Column:
    """Aggregate a column over a report's samples into a struct of avg, min, max and count.

    ``zero_first`` emulates firmware whose running mean treats the first sample as 0.
    """
    total = F.sum(column) - min_by(column, "sample_no") if zero_first else F.sum(column)
    return struct(
        (total / count("*")).alias("avg"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        count("*").alias("count"),
    )


def build_reports(
    samples: DataFrame,
    devices: DataFrame,
    period_ms: int = PUBLISH_PERIOD_MS,
    zero_first: bool = False,
) -> DataFrame:
    """Aggregate samples into reports whose column names match the payload fields.

    A sample triggers a report when the status changes or more than ``period_ms`` have passed since
    the last report. Samples in between contribute to the next report's distance and statistics.
    """
    columns = ("dev_id", "ts", "lat", "lon", "speed", "speed_limit")
    trip_samples, timeline = build_trip_timeline(samples.filter(HAS_SPEED), *columns)
    enriched = timeline.settle(
        with_step_distance(with_motion(trip_samples, timeline), timeline).drop(
            "came_from"
        )
    )
    status_changed = ~col("status").eqNullSafe(col("before.status"))
    with_previous = timeline.scan(enriched, before=previous("status"))
    throttled = throttle(
        timeline, with_previous, "ts", period_ms * 1000, forced=status_changed
    )

    reporting_sample = struct(
        "sample_no",
        "dev_id",
        "device_type",
        "ts",
        "status",
        "speed",
        "speed_limit",
        point("lat", "lon").alias("position"),
        col("consumption").alias("instant_consumption"),
    )
    return (
        with_consumption(throttled, devices)
        .groupBy("trip_id", "after")
        .agg(
            max_by(reporting_sample, "sample_no").alias("report"),
            interval_stats("speed", zero_first).alias("speed_stats"),
            interval_stats("consumption", zero_first).alias("consumption_stats"),
            F.sum("step_km").alias("delta_distance"),
        )
        .select(
            "trip_id", "report.*", "speed_stats", "consumption_stats", "delta_distance"
        )
    )


def reports_to_telemetry(
    reports: DataFrame, plans: DataFrame, devices: DataFrame
) -> DataFrame:
    """Enrich :func:`build_reports` output with route endpoints and device name for summarizing."""
    points = flatten("segments.points")
    endpoints = (
        with_segments(plans)
        .filter(size(points) > 0)
        .select(
            "trip_id",
            first_point(points).alias("route_start"),
            last_point(points).alias("route_end"),
        )
    )
    with_endpoints = join_skewed(reports, endpoints, "trip_id", "left")
    return (
        join_skewed(
            with_endpoints, devices.select("dev_id", "device_name"), "dev_id", "left"
        )
        .withColumns({"tag": lit(REPORT_TAG), "sensors": lit(None).cast(SENSORS_TYPE)})
        .withColumnRenamed("position", "pos")
    )


def count_harsh_driving_events(
    samples: DataFrame, threshold: float = HARSH_ACCELERATION
) -> DataFrame:
    """Count harsh acceleration and braking per trip, over sample pairs with increasing ``ts``."""
    trip_samples, timeline = build_trip_timeline(
        samples.filter("speed >= 0"), "ts", "speed"
    )
    elapsed = seconds_between("before.ts", "ts")
    acceleration = try_divide((col("speed") - col("before.speed")) / 3.6, elapsed)
    return (
        timeline.scan(trip_samples, before=previous("ts", "speed"))
        .filter(elapsed > 0)
        .groupBy("trip_id")
        .agg(
            count("*").alias("n_pairs"),
            count_if(acceleration > threshold).alias("n_harsh_accelerations"),
            count_if(acceleration < -threshold).alias("n_harsh_brakings"),
            F.max(acceleration).alias("max_acceleration"),
            F.min(acceleration).alias("min_acceleration"),
        )
    )


def compare_planned_to_driven(plans: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each trip's driven distance and duration with its route plan."""
    segments = col("segments")
    planned = with_segments(plans).select(
        "trip_id",
        lit(True).alias("has_plan"),
        planned_km(segments).alias("planned_km"),
        planned_seconds(segments).alias("planned_s"),
    )
    driven = (
        with_step_distance(*build_trip_timeline(samples, "ts", "lat", "lon"))
        .groupBy("trip_id")
        .agg(
            F.sum("step_km").alias("driven_km"),
            seconds_between(F.min("ts"), F.max("ts")).alias("driven_s"),
        )
    )
    presence = (
        when(col("has_plan").isNull(), "trace_only")
        .when(col("driven_s").isNull(), "plan_only")
        .otherwise("both")
    )
    return planned.join(driven, "trip_id", "full").select(
        "trip_id",
        presence.alias("presence"),
        "planned_km",
        "planned_s",
        "driven_km",
        "driven_s",
        try_divide("driven_s", "planned_s").alias("time_ratio"),
    )


def resample(
    samples: DataFrame, interval_seconds: int = 2, max_gap_seconds: float = 30
) -> DataFrame:
    """Resample positions to a fixed time grid, interpolating gaps up to ``max_gap_seconds``."""
    with_position = samples.filter(HAS_POSITION)
    positions_by_ts = with_position.groupBy("trip_id", "ts").agg(
        point(max_by("lat", "sample_no"), max_by("lon", "sample_no")).alias("place")
    )
    timeline = Timeline(with_position, ["trip_id"], ["ts"])

    interval_micros = interval_seconds * MICROS_PER_SECOND
    start = unix_micros("ts")
    end = unix_micros("next.ts")
    grid_time = col("moment")
    first_grid_time = start + pmod(-start, lit(interval_micros))
    fill_until = when(
        end - start <= max_gap_seconds * MICROS_PER_SECOND, end - 1
    ).otherwise(start)
    fraction = try_divide(grid_time - start, end - start)
    interpolated = interpolate(col("place"), col("next.place"), fraction)
    position = when(grid_time == start, col("place")).otherwise(interpolated)
    return (
        timeline.scan(positions_by_ts, next=next_row("ts", "place"))
        .filter(first_grid_time <= fill_until)
        .withColumn(
            "moment",
            explode(sequence(first_grid_time, fill_until, lit(interval_micros))),
        )
        .select(
            "trip_id",
            unix_seconds(timestamp_micros(grid_time)).alias("ts_unix"),
            *(position[axis].alias(axis) for axis in ("lat", "lon")),
            (grid_time != start).alias("interpolated"),
        )
    )
