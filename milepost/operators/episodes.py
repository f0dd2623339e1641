"""Episode detection over vehicle telemetry: trips, speeding, cargo events and position jumps.

Reports are ordered per device by ``(ts, seq)``. Redelivered reports are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from milepost.functions.clock import SECONDS_PER_HOUR, seconds_between
from milepost.functions.geo import (
    haversine_km,
    has_coordinates,
    is_valid_point,
    route_hash,
)
from milepost.functions.nulls import is_true, null_to_zero
from milepost.functions.vehicle import (
    ARRIVED,
    FOOD,
    MAX_PLAUSIBLE_KMH,
    VALUABLE,
    is_speeding,
    sensor_reading,
)
from milepost.scale.joins import join_skewed
from milepost.scale.quantiles import quantile, rank_by_key
from milepost.scale.timeline import Timeline, next_row, previous
from milepost.scale.trailing import with_rolling_aggregates
from milepost.session import checkpoint

COLD_CHAIN_LIMIT_C = 4.0


def build_device_timeline(reports: DataFrame) -> Timeline:
    """Build a timeline of reports keyed by device and ordered by ``(ts, seq)``."""
    return Timeline(reports, ["dev_id"], ["ts", "seq"])


def follows_within(seconds: float) -> Column:
    """Return whether the previous row (``before``) exists and is at most ``seconds`` older."""
    return is_true(seconds_between("before.ts", "ts") <= seconds)


def first_seq() -> Column:
    """Return the run identifier, which is the ``seq`` of the run's first report."""
    return col("run.seq").alias("first_seq")


def split_trips(telemetry: DataFrame, max_gap_seconds: float = 120) -> DataFrame:
    """Sessionize reports into trips, splitting on route changes or gaps over ``max_gap_seconds``."""
    start = col("route_start")
    end = col("route_end")
    valid_df = telemetry.filter(has_coordinates(start) & has_coordinates(end))
    timeline = build_device_timeline(valid_df)
    lagged_df = timeline.scan(valid_df, before=previous("ts", start, end))
    same_route = (start == col("before.route_start")) & (end == col("before.route_end"))
    endpoints = min_by(struct(start, end), struct("ts", "seq"))
    return (
        timeline.runs(lagged_df, starts=~(follows_within(max_gap_seconds) & same_route))
        .groupBy(first_seq(), "dev_id")
        .agg(
            route_hash(endpoints["route_start"], endpoints["route_end"]).alias(
                "route_hash"
            ),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_reports"),
            null_to_zero(F.sum("delta_distance")).alias("distance_km"),
            F.max("speed").alias("top_speed"),
            bool_or(col("status").eqNullSafe(ARRIVED)).alias("arrived"),
        )
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the minimum, median and 90th percentile duration of completed trips per route."""
    duration = seconds_between("started_at", "ended_at").alias("seconds")
    trip_durations = trips.filter("arrived").select(
        "route_hash", "dev_id", "first_seq", duration
    )
    completed_trips = checkpoint(trip_durations.filter("seconds > 0"))
    return (
        rank_by_key(completed_trips, ["route_hash"], "seconds", unique="first_seq")
        .groupBy("route_hash")
        .agg(
            count("*").alias("n_trips"),
            count_distinct("dev_id").alias("n_devices"),
            F.min("seconds").alias("min_s"),
            quantile("seconds", 0.5).alias("median_s"),
            quantile("seconds", 0.9).alias("p90_s"),
        )
    )


def detect_speeding_episodes(
    telemetry: DataFrame, max_gap_seconds: float = 10
) -> DataFrame:
    """Group consecutive speeding reports into episodes, with distance and maximum excess speed."""
    valid_df = telemetry.filter("speed is not null and speed_limit is not null")
    timeline = build_device_timeline(valid_df)
    lagged_df = timeline.scan(
        valid_df, before=previous("ts", is_speeding().alias("speeding"))
    )
    same_episode = follows_within(max_gap_seconds) & col("before.speeding")
    return (
        timeline.runs(lagged_df.filter(is_speeding()), starts=~same_episode)
        .groupBy(first_seq(), "dev_id")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_reports"),
            F.max(col("speed") - col("speed_limit")).alias("max_excess"),
            null_to_zero(F.sum("delta_distance")).alias("distance_km"),
        )
    )


def detect_cold_chain_excursions(
    telemetry: DataFrame,
    limit_c: float = COLD_CHAIN_LIMIT_C,
    max_gap_seconds: float = 60,
) -> DataFrame:
    """Find periods in which chilled cargo exceeded ``limit_c`` and compute their heat exposure.

    A reading lasts until the next one, or has zero duration if none follows within
    ``max_gap_seconds``.
    """
    readings = _get_temperature_readings(telemetry)
    timeline = build_device_timeline(readings)
    lag_lead_df = timeline.scan(
        readings, before=previous("ts", "temperature"), next=next_row("ts")
    )
    over_limit_df = lag_lead_df.filter(col("temperature") > limit_c)
    same_excursion = follows_within(max_gap_seconds) & (
        col("before.temperature") > limit_c
    )
    seconds_to_next = seconds_between("ts", "next.ts")
    duration = when(seconds_to_next <= max_gap_seconds, seconds_to_next).otherwise(0.0)
    hatch_open = col("sensors.rear_hatch_open") | col("sensors.front_hatch_open")
    return (
        timeline.runs(over_limit_df, starts=~same_excursion)
        .groupBy(first_seq(), "dev_id")
        .agg(
            F.min("ts").alias("started_at"),
            count("*").alias("n_readings"),
            F.max("temperature").alias("peak_temperature"),
            F.sum(duration).alias("warm_s"),
            F.sum(duration * (col("temperature") - limit_c)).alias("degree_seconds"),
            bool_or(is_true(hatch_open)).alias("hatch_opened"),
        )
    )


def compute_rolling_temperature(
    telemetry: DataFrame, window_seconds: float = 60
) -> DataFrame:
    """Compute the mean, min and max cargo temperature over a trailing window at each reading."""
    readings = _get_temperature_readings(telemetry).select(
        "seq", "dev_id", "ts", "temperature"
    )
    timestamp_stats = readings.groupBy("dev_id", "ts").agg(
        count("*").alias("n"),
        F.sum("temperature").alias("sum"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    )
    rolling_stats = with_rolling_aggregates(
        timestamp_stats,
        "dev_id",
        window_seconds,
        n_readings=(F.sum, "n"),
        total=(F.sum, "sum"),
        min_temperature=(F.min, "low"),
        max_temperature=(F.max, "high"),
    )
    mean = (col("total") / col("n_readings")).alias("mean_temperature")
    return join_skewed(readings, rolling_stats, ["dev_id", "ts"]).select(
        *readings.columns, "n_readings", mean, "min_temperature", "max_temperature"
    )


def cargo_incidents(
    telemetry: DataFrame, max_gap_seconds: float = 60, lookback_seconds: float = 30
) -> DataFrame:
    """Group alarm and collision reports from vehicles carrying valuables into incidents.

    Each incident includes the maximum speed in the preceding ``lookback_seconds``.
    """
    flagged_df = telemetry.filter(col("device_type") == VALUABLE).filter(
        "sensors.alarm or sensors.collision"
    )
    timeline = build_device_timeline(flagged_df)
    lagged_df = timeline.scan(flagged_df, before=previous("ts"))
    first_position = min_by("pos", struct("ts", "seq"))
    incidents = (
        timeline.runs(lagged_df, starts=~follows_within(max_gap_seconds))
        .groupBy(first_seq(), "dev_id")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            *(first_position[axis].alias(axis) for axis in ("lat", "lon")),
            count("*").alias("n_reports"),
            *(
                bool_or(is_true(f"sensors.{name}")).alias(name)
                for name in ("alarm", "collision")
            ),
            F.max("sensors.vibration").alias("max_vibration"),
        )
    )
    speeds = (
        join_skewed(telemetry, flagged_df.select("dev_id").distinct(), "dev_id", "semi")
        .groupBy("dev_id", "ts")
        .agg(F.max("speed").alias("speed"))
    )
    lookback_speeds = with_rolling_aggregates(
        speeds, "dev_id", lookback_seconds, "left", speed_before=(F.max, "speed")
    )
    return incidents.join(
        lookback_speeds.withColumnRenamed("ts", "started_at"), ["dev_id", "started_at"]
    ).select(*incidents.columns, "speed_before")


def detect_hatch_openings(telemetry: DataFrame) -> DataFrame:
    """Return each cargo hatch opening, its close time and whether the vehicle moved meanwhile."""
    hatches = create_map(
        lit("rear"),
        sensor_reading("rear_hatch_open"),
        lit("front"),
        sensor_reading("front_hatch_open"),
    )
    hatch_states = (
        telemetry.filter(col("device_type").isin(FOOD, VALUABLE))
        .select(
            "dev_id",
            "ts",
            "seq",
            "status",
            "speed",
            explode(hatches).alias("hatch", "open"),
        )
        .filter("open is not null")
    )
    timeline = Timeline(hatch_states, ["dev_id", "hatch"], ["ts", "seq"])
    is_open = col("open")
    was_open = is_true("before.open")
    lagged_df = timeline.scan(hatch_states, before=previous("open")).filter(
        is_open | was_open
    )
    return (
        timeline.runs(lagged_df, starts=~was_open)
        .groupBy("hatch", first_seq(), "dev_id")
        .agg(
            F.min("ts").alias("opened_at"),
            F.min(when(~is_open, col("ts"))).alias("closed_at"),
            bool_or(~was_open & col("status").eqNullSafe(ARRIVED)).alias("at_arrival"),
            bool_or(is_open & is_true(col("speed") > 0)).alias("moved"),
        )
    )


def detect_position_jumps(
    telemetry: DataFrame, max_speed_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Find devices that move implausibly fast, which indicates a faulty receiver or a shared ID.

    Report timestamps have one-second resolution, so each interval gets one second of tolerance.
    """
    valid_df = telemetry.filter(is_valid_point(col("pos")))
    distance_km = col("length_km")
    is_jump = (
        distance_km
        > max_speed_kmh * (seconds_between("before.ts", "ts") + 1) / SECONDS_PER_HOUR
    )
    return (
        build_device_timeline(valid_df)
        .scan(valid_df, before=previous("ts", "pos"))
        .filter("before is not null")
        .withColumn("length_km", haversine_km(col("before.pos"), col("pos")))
        .groupBy("dev_id")
        .agg(
            count("*").alias("n_moves"),
            count_if(is_jump).alias("n_jumps"),
            F.max(when(is_jump, distance_km)).alias("longest_jump_km"),
            F.min(when(is_jump, col("ts"))).alias("first_jump_at"),
        )
        .filter("n_jumps > 0")
    )


def _get_temperature_readings(telemetry: DataFrame) -> DataFrame:
    food_reports = telemetry.filter(col("device_type") == FOOD)
    return food_reports.select("*", "sensors.temperature").filter(
        "temperature is not null"
    )
