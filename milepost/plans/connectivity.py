"""Broker connectivity queries: current status, sessions, uptime and connection problems."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from milepost.jobs import exports
from milepost.operators import connectivity
from milepost.session import new_scratch_path
from milepost.sources.inputs import load
from milepost.streaming.replay import ReplayInput, rebuild
from milepost.streaming.status import start_connectivity, start_device_listing


def track_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the connection log through the connectivity job and return the status table."""
    return rebuild(
        start_connectivity, ReplayInput(spark, data_dir, "connection_events")
    )


def list_devices_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the listing of all registered devices with their connection status."""
    devices = load(spark, data_dir, "devices")
    status = connectivity.get_device_status(_load_connection_events(spark, data_dir))
    listing = exports.export_device_listing(
        devices, status, new_scratch_path(spark, "listing")
    )
    return listing.select(*devices.columns, "status.*")


def live_device_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device listing after streaming the registry changes and the connection log."""
    devices = load(spark, data_dir, "devices")
    table_paths = {
        name: new_scratch_path(spark, name)
        for name in ("registry_table", "status_table")
    }
    listing = rebuild(
        partial(start_device_listing, seed=devices, **table_paths),
        ReplayInput(spark, data_dir, "registry_changes", order=col("change_id")),
        ReplayInput(spark, data_dir, "connection_events", order=col("seq")),
    )
    return listing.select(*devices.columns, "status.*")


def export_status_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status cache, read it back and return its entries."""
    path = new_scratch_path(spark, "status-cache")
    exports.export_status_cache(
        connectivity.get_device_status(_load_connection_events(spark, data_dir)), path
    )
    status_maps = connectivity.status_to_maps(exports.import_status_cache(spark, path))
    return status_maps.select("dev_id", explode("fields").alias("field", "field_value"))


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair connects with disconnects into sessions, tolerating missing and duplicate events."""
    return connectivity.build_sessions(_load_connection_events(spark, data_dir))


def daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds online per registered device and day."""
    return connectivity.daily_uptime(
        _load_connection_events(spark, data_dir), load(spark, data_dir, "devices")
    )


def online_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients concurrently connected to the broker, per minute."""
    return connectivity.count_online_clients(_load_connection_events(spark, data_dir))


def flapping_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that lose their connection at least three times within five minutes."""
    return connectivity.detect_flapping(_load_connection_events(spark, data_dir))


def reports_while_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports each device produced while offline and measure their delivery delay."""
    telemetry = load(spark, data_dir, "telemetry")
    return connectivity.summarize_offline_reports(
        telemetry, _load_connection_events(spark, data_dir)
    )


def _load_connection_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "connection_events")
