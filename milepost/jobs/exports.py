"""JSON exports for dashboards, caches and devices. The output directory must not already exist."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import connectivity, registry, summaries
from milepost.sources.files import JSON_OPTIONS


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per row and return the output read back as a DataFrame."""
    df.write.options(**JSON_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(path)


def export_summaries(stored: DataFrame, path: str) -> DataFrame:
    """Export each stored summary as a dashboard document, along with its key columns."""
    documents = summaries.with_summary_json(stored)
    return write_json(
        documents.select("dev_id", "ts", "route_hash", "kind", "summary_json"), path
    )


def export_device_listing(
    devices: DataFrame, status: DataFrame, path: str
) -> DataFrame:
    """Export every registered device with a nested ``status`` field."""
    return write_json(connectivity.build_nested_listing(devices, status), path)


def export_status_cache(status: DataFrame, path: str) -> DataFrame:
    """Export statuses in the status cache format: one string map per device."""
    return write_json(connectivity.status_to_maps(status), path)


def import_status_cache(spark: SparkSession, path: str) -> DataFrame:
    """Parse a status cache export into typed status records."""
    status_maps = spark.read.schema("dev_id string, fields map<string, string>").json(
        path
    )
    return connectivity.maps_to_status(status_maps)


def export_endpoints(
    devices: DataFrame,
    path: str,
    host: str,
    ports: Mapping[str, int] = registry.MQTT_PORTS,
) -> DataFrame:
    """Export the connection settings of every device, for each mode in ``ports``."""
    return write_json(registry.build_device_endpoints(devices, host, ports), path)
