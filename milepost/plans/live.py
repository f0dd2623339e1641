"""Queries that replay the report archive through the streaming jobs and return their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from milepost.operators.summaries import from_stored
from milepost.operators.window_aggregates import PrevailingStatus
from milepost.session import new_scratch_path
from milepost.streaming import alerts, status, thinning, watermarks, windows
from milepost.streaming.replay import ReplayInput, rebuild

_ARRIVAL_COLUMNS = ("seq", "dev_id", "ingest_ts")
_SPEED_COLUMNS = ("speed", "speed_limit")
_ROUTE_COLUMNS = ("route_start", "route_end")


def stream_window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full arrival-time summaries, emitted once when the watermark closes each window."""
    columns = (
        "tag",
        "device_name",
        "device_type",
        "status",
        "delta_distance",
        "sensors",
    )
    stats_columns = ("speed_stats", "consumption_stats")
    reports = _build_feed_by_arrival_time(
        spark, data_dir, *columns, *stats_columns, *_SPEED_COLUMNS, *_ROUTE_COLUMNS
    )
    return from_stored(rebuild(windows.start_summaries, reports))


def stream_revised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time windows, updated whenever a late report arrives."""
    columns = (
        "ts",
        "device_type",
        "status",
        "delta_distance",
        *_SPEED_COLUMNS,
        *_ROUTE_COLUMNS,
    )
    result = rebuild(
        windows.start_revised_windows,
        _build_feed_by_seq(spark, data_dir, *columns),
        min_batches=3,
    )
    return result.select(
        "dev_id", "ts_unix", "route_hash", "count", "delta_sum", "is_pirate", "status"
    )


def stream_windows_with_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time windows, each emitted once, five seconds after it ends."""
    reports = _build_feed_by_arrival_time(
        spark, data_dir, "ts", "delta_distance", *_SPEED_COLUMNS
    )
    result = rebuild(windows.start_deadline_windows, reports)
    return result.select("dev_id", "ts_unix", "count", "delta_sum", "is_pirate")


def stream_low_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slowest active device and the number of windows closed per arrival-time tick."""
    windows_path = new_scratch_path(spark, "windows")
    watermark_log = rebuild(
        lambda reports, log_path, run: watermarks.start_low_watermark(
            reports, windows_path, run, log_path
        ),
        _build_feed_by_arrival_time(
            spark, data_dir, "ts", "delta_distance", *_SPEED_COLUMNS
        ),
    )
    return watermark_log.drop("tick")


def stream_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's most frequent status and second-highest speed with a custom aggregate."""
    job = partial(windows.start_window_aggregate, aggregate=PrevailingStatus())
    return rebuild(
        job, _build_feed_by_arrival_time(spark, data_dir, "status", "speed")
    ).drop("window_end")


def stream_route_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure route congestion (speed vs. limit) over five-minute windows sliding every minute."""
    result = rebuild(
        windows.start_route_speeds,
        _build_feed_by_seq(spark, data_dir, *_SPEED_COLUMNS, *_ROUTE_COLUMNS),
    )
    return result.select(
        "route_hash", "window_end", "n_reports", "mean_speed", "mean_ratio", "n_stopped"
    )


def stream_fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position, speed and status of each vehicle for the live map."""
    return rebuild(
        status.start_fleet_snapshot, ReplayInput(spark, data_dir, "telemetry")
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeding, alarm and collision alerts, at most one a minute per vehicle and kind."""
    reports = _build_feed_by_seq(
        spark, data_dir, "ts", "device_type", "sensors", *_SPEED_COLUMNS
    )
    return rebuild(alerts.start_alerts, reports)


def stream_thin_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the report stream to status changes and one report per publish period."""
    return rebuild(
        thinning.start_thinning,
        _build_feed_by_seq(spark, data_dir, "status", "delta_distance"),
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vehicles that stop reporting for over two minutes before arriving."""
    return rebuild(
        alerts.start_silence_alerts,
        _build_feed_by_arrival_time(spark, data_dir, "status"),
    )


def stream_alarm_then_disconnect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible tampering: cargo alarms followed by a disconnect within a minute."""
    reports = _build_feed_by_seq(spark, data_dir, "ts", "device_type", "sensors")
    events = ReplayInput(spark, data_dir, "connection_events", order=col("seq"))
    return rebuild(alerts.start_tamper_watch, reports, events)


def _build_feed_by_seq(
    spark: SparkSession, data_dir: str, *columns: str
) -> ReplayInput:
    return ReplayInput(
        spark, data_dir, "telemetry", col("seq"), (*_ARRIVAL_COLUMNS, *columns)
    )


def _build_feed_by_arrival_time(
    spark: SparkSession, data_dir: str, *columns: str
) -> ReplayInput:
    return ReplayInput(
        spark,
        data_dir,
        "telemetry",
        unix_micros("ingest_ts"),
        (*_ARRIVAL_COLUMNS, *columns),
    )
