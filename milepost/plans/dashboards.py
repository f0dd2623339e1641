"""Fleet and route metrics for dashboards."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import dashboards, sketches
from milepost.operators.history import filter_history
from milepost.session import new_scratch_path
from milepost.sources.inputs import load
from milepost.sources.layouts import Layout
from milepost.sources.tables import Table

CHART_START = datetime(2025, 3, 4, tzinfo=UTC)
CHART_END = datetime(2025, 3, 10, tzinfo=UTC)


def route_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CHART_START,
    end: datetime = CHART_END,
) -> DataFrame:
    """Return hourly metrics for the ten busiest routes in a time range."""
    summaries = filter_history(load(spark, data_dir, "summaries"), start, end)
    return dashboards.get_busiest_routes_by_hour(summaries)


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time span, distance, top speed and flagged windows per vehicle and route."""
    return dashboards.route_stats(load(spark, data_dir, "summaries"))


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoints, traffic and return route for each route hash."""
    return dashboards.build_route_catalog(load(spark, data_dir, "telemetry"))


def fleet_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet totals by day and vehicle type, with subtotals and a grand total."""
    return dashboards.build_daily_rollup(*_load_summaries_and_devices(spark, data_dir))


def speeding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten speeding vehicles per day and vehicle type."""
    return dashboards.speeding_leaderboard(
        *_load_summaries_and_devices(spark, data_dir)
    )


def consumption_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's consumption with vehicles of the same type on the same route."""
    return dashboards.consumption_vs_peers(
        *_load_summaries_and_devices(spark, data_dir)
    )


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each registered vehicle's connection status, last report, last position and distance."""
    input_names = ("devices", "telemetry", "connection_events")
    return dashboards.fleet_overview(
        *(load(spark, data_dir, name) for name in input_names)
    )


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active vehicle and route counts by merging stored hourly sketches."""
    sketch_table = Table(
        spark, new_scratch_path(spark, "digests"), Layout(key=("hour_start",))
    )
    sketch_table.upsert(
        sketches.build_hourly_sketches(load(spark, data_dir, "summaries"))
    )
    return sketches.estimate_active_fleet(sketch_table.read())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per vehicle type and speed limit."""
    return sketches.estimate_speed_percentiles(load(spark, data_dir, "telemetry"))


def _load_summaries_and_devices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "summaries"), load(spark, data_dir, "devices")
