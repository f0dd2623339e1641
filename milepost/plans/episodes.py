"""Trip segmentation and event detection over each vehicle's reports."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import episodes
from milepost.sources.inputs import load


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vehicle's reports into trips, with distance, duration and arrival status."""
    return episodes.split_trips(load(spark, data_dir, "telemetry"))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and 90th-percentile travel time per route."""
    return episodes.compute_travel_times(split_trips(spark, data_dir))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect speeding episodes, with their length and maximum excess speed."""
    return episodes.detect_speeding_episodes(load(spark, data_dir, "telemetry"))


def cold_chain_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when refrigerated cargo exceeded 4 °C, with their heat exposure."""
    return episodes.detect_cold_chain_excursions(load(spark, data_dir, "telemetry"))


def cargo_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alarms and collisions on valuables transports, with position and preceding speed."""
    return episodes.cargo_incidents(load(spark, data_dir, "telemetry"))


def hatch_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cargo hatch openings and whether the vehicle moved while the hatch was open."""
    return episodes.detect_hatch_openings(load(spark, data_dir, "telemetry"))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-minute rolling mean and range of the cargo temperature at each reading."""
    return episodes.compute_rolling_temperature(load(spark, data_dir, "telemetry"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with impossible position jumps, a sign of faulty receivers or shared IDs."""
    return episodes.detect_position_jumps(load(spark, data_dir, "telemetry"))
