"""Processing and analysis of recorded GPS traces."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.routes import store_reports
from milepost.operators import matching, roads, shapes, summaries, traces
from milepost.session import new_scratch_path
from milepost.sources.inputs import load, load_for_parsing


def samples_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate samples into stored reports, one per status change or publish interval."""
    devices = load(spark, data_dir, "devices")
    reports = store_reports(
        _load_gps_samples(spark, data_dir), devices, new_scratch_path(spark, "reports")
    )
    return reports.read().selectExpr(
        "trip_id",
        "sample_no",
        "dev_id",
        "ts",
        "status",
        "speed",
        "speed_stats.count as n_samples",
        *(
            f"{metric}_stats.{stat} as {stat}_{metric}"
            for metric in ("speed", "consumption")
            for stat in ("avg", "min", "max")
        ),
        "delta_distance",
    )


def traces_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ten-second summaries from raw traces to backfill trips with missing reports."""
    devices = load(spark, data_dir, "devices")
    reports = traces.build_reports(_load_gps_samples(spark, data_dir), devices)
    telemetry = traces.reports_to_telemetry(
        reports, _load_route_plans(spark, data_dir), devices
    )
    summarizable = telemetry.filter(summaries.is_summarizable())
    return summaries.summarize_windows(
        summarizable, order=("ts", "trip_id", "sample_no")
    )


def motion_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sample as accelerating, slowing, driving, stopped or arrived."""
    return traces.classify_motion_states(_load_gps_samples(spark, data_dir))


def sample_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption for each sample from speed, motion state and vehicle type."""
    return traces.estimate_consumption(
        _load_gps_samples(spark, data_dir), load(spark, data_dir, "devices")
    )


def step_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between consecutive positions and the cumulative distance per trip."""
    return traces.compute_step_distances(_load_gps_samples(spark, data_dir))


def harsh_driving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harsh acceleration and braking events per trip."""
    return traces.count_harsh_driving_events(_load_gps_samples(spark, data_dir))


def planned_vs_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's actual distance and duration with its route plan."""
    return traces.compare_planned_to_driven(
        _load_route_plans(spark, data_dir), _load_gps_samples(spark, data_dir)
    )


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each trip deviates from its planned route."""
    return shapes.route_deviation(
        _load_gps_samples(spark, data_dir), _load_route_plans(spark, data_dir)
    )


def resample_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample traces to aligned two-second intervals, filling short gaps."""
    return traces.resample(_load_gps_samples(spark, data_dir))


def simplify_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify traces for map display with a ten-metre tolerance."""
    return shapes.simplify(_load_gps_samples(spark, data_dir))


def map_match_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sample to its most likely edge, using roads from the map and all route plans."""
    road_edges = _load_road_network(spark, data_dir).select("a", "b", "edge_id")
    return matching.match_traces(_load_gps_samples(spark, data_dir), road_edges)


def road_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed speed on each road edge from map-matched traces."""
    return matching.compute_road_speeds(
        _load_gps_samples(spark, data_dir), _load_road_network(spark, data_dir)
    )


def _load_gps_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "gps_samples")


def _load_route_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "route_plans")


def _load_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.get_known_roads(
        load(spark, data_dir, "road_edges"), _load_route_plans(spark, data_dir)
    )
