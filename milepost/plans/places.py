"""Geospatial analytics on vehicle telemetry."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import places, routes
from milepost.sources.inputs import load


def traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reports, vehicles, speed and speeding by grid cell and hour of day."""
    return places.build_traffic_grid(load(spark, data_dir, "telemetry"))


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when vehicles enter and exit a 50-metre geofence around known addresses."""
    sites = routes.get_geocoded_addresses(
        routes.build_address_book(load(spark, data_dir, "geocode_replies"))
    )
    return places.site_visits(load(spark, data_dir, "telemetry"), sites)


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that were within 100 metres at the same time, such as convoys."""
    return places.detect_encounters(load(spark, data_dir, "telemetry"))


def nearest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three other vehicles nearest to each cargo alarm."""
    return places.nearest_vehicles(load(spark, data_dir, "telemetry"))


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicle stop locations to identify depots, delivery points and queues."""
    return places.find_stop_clusters(load(spark, data_dir, "telemetry"))
