"""Fleet dashboard tables built from stored summaries and the report archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from milepost.functions.clock import (
    SECONDS_PER_HOUR,
    period_start,
    seconds_between,
    utc_day,
)
from milepost.functions.geo import (
    haversine_km,
    has_coordinates,
    point,
    route_hash,
    flatten_point,
)
from milepost.functions.nulls import is_true, null_to_zero
from milepost.operators.connectivity import get_device_status
from milepost.scale.joins import join_skewed

UNKNOWN_TYPE = "unknown"
MAX_CLOCK_LEAD_SECONDS = 300


def route_stats(summaries: DataFrame) -> DataFrame:
    """Compute time span, distance, top speed and flagged window counts per vehicle and route."""
    return summaries.groupBy("dev_id", "route_hash").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("n_windows"),
        null_to_zero(F.sum("payload.count")).alias("n_reports"),
        _total_distance_km(),
        F.max("payload.max_speed").alias("top_speed"),
        count_if("payload.is_pirate").alias("speeding_windows"),
        count_if("payload.alarm").alias("alarm_windows"),
        count_if("payload.collision").alias("collision_windows"),
    )


def get_busiest_routes_by_hour(summaries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return hourly metrics for the ``top_n`` routes by window count, then ascending hash."""
    sort_key = struct((-col("count")).alias("rank"), "route_hash")
    top_routes = (
        summaries.groupBy("route_hash")
        .count()
        .orderBy(desc("count"), "route_hash")
        .limit(top_n)
        .agg(sort_array(collect_list(sort_key))["route_hash"].alias("routes"))
        .select(posexplode("routes").alias("index", "route_hash"))
    )
    return (
        summaries.join(broadcast(top_routes), "route_hash")
        .groupBy(
            "route_hash",
            period_start("ts", SECONDS_PER_HOUR).alias("hour_start"),
            (col("index") + 1).alias("route_rank"),
        )
        .agg(
            count("*").alias("n_windows"),
            count_distinct("dev_id").alias("n_devices"),
            _total_distance_km(),
            avg("payload.avg_speed").alias("mean_speed"),
        )
    )


def build_route_catalog(telemetry: DataFrame) -> DataFrame:
    """Return each route's hash, endpoints and traffic counts, and the hash of its return route."""
    start, end = col("start"), col("end")

    def fill_null_coords(point_col: str) -> Column:
        return point(null_to_zero(f"{point_col}.lat"), null_to_zero(f"{point_col}.lon"))

    routes = (
        telemetry.filter("route_start is not null and route_end is not null")
        .groupBy(
            fill_null_coords("route_start").alias("start"),
            fill_null_coords("route_end").alias("end"),
        )
        .agg(count("*").alias("n_reports"), count_distinct("dev_id").alias("n_devices"))
    )
    # At most two routes, outbound and return, share the same pair of endpoints.
    endpoint_window = Window.partitionBy(least(start, end), greatest(start, end))
    has_return = (count("*").over(endpoint_window) == 2) | (start == end)
    return routes.select(
        route_hash(start, end).alias("route_hash"),
        *flatten_point("start", "start"),
        *flatten_point("end", "end"),
        "n_reports",
        "n_devices",
        haversine_km(start, end).alias("direct_km"),
        when(has_return, route_hash(end, start)).alias("return_hash"),
    )


def build_daily_rollup(summaries: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate fleet totals by day and vehicle type, by each dimension alone, and overall."""
    enriched_df = _aggregate_by_device_day(summaries).join(devices, "dev_id", "left")
    grain = get(lit(["day_type", "day", "type", "all"]), grouping_id().cast("int"))
    totals = (
        enriched_df.fillna(UNKNOWN_TYPE, "device_type")
        .cube("utc_day", "device_type")
        .agg(
            grain.alias("grain"),
            count_distinct("dev_id").alias("n_devices"),
            *(F.sum(name).alias(name) for name in ("n_windows", "distance_km")),
            F.max("top_speed").alias("top_speed"),
            *(
                F.sum(name).alias(name)
                for name in ("speeding_windows", "incident_windows")
            ),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def speeding_leaderboard(
    summaries: DataFrame, devices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` registered vehicles by speeding windows for each day and vehicle type.

    Spark applies the limit within each task before the shuffle, so no group is shuffled in full.
    """
    rank_window = Window.partitionBy("utc_day", "device_type").orderBy(
        desc("speeding_windows"), "n_windows", "dev_id"
    )
    return (
        _aggregate_by_device_day(summaries)
        .filter("speeding_windows > 0")
        .join(devices.fillna(UNKNOWN_TYPE, "device_type"), "dev_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "utc_day",
            "device_type",
            "place",
            "dev_id",
            "device_name",
            "speeding_windows",
            "n_windows",
            "speeding_windows / n_windows as speeding_share",
        )
    )


def consumption_vs_peers(summaries: DataFrame, devices: DataFrame) -> DataFrame:
    """Compare each vehicle's distance-weighted consumption on a route to peers of the same type.

    Leave-one-out totals avoid a pairwise self-join. Each group is summed without its largest
    contribution, and every other vehicle replaces its own contribution with that one. This avoids
    catastrophic cancellation when one vehicle dominates the total.
    """
    group_keys = ["route_hash", "device_type"]
    vehicle_totals = (
        summaries.filter(
            "payload.delta_sum > 0 and payload.avg_consumption is not null"
        )
        .groupBy("dev_id", "route_hash")
        .agg(
            _total_distance_km(),
            expr("sum(payload.avg_consumption * payload.delta_sum) as used"),
        )
        .join(devices.filter("device_type is not null"), "dev_id")
    )
    measures = ("distance_km", "used")
    max_exprs = (
        expr(f"max(struct(abs({m}), dev_id, {m} as value)) as top_{m}")
        for m in measures
    )
    vehicle_totals = join_skewed(
        vehicle_totals, vehicle_totals.groupBy(*group_keys).agg(*max_exprs), group_keys
    )
    remainder_exprs = (
        expr(f"sum(if(dev_id = top_{m}.dev_id, 0, {m})) as rest_{m}") for m in measures
    )
    peer_totals = vehicle_totals.groupBy(*group_keys).agg(
        (count("*") - 1).alias("n_peers"), *remainder_exprs
    )
    peer_km, peer_usage = (
        f"rest_{m} + if(dev_id = top_{m}.dev_id, 0, top_{m}.value - {m})"
        for m in measures
    )
    return join_skewed(vehicle_totals, peer_totals, group_keys).selectExpr(
        "dev_id",
        *group_keys,
        "distance_km",
        "used / distance_km as consumption",
        "n_peers",
        f"if(n_peers > 0, try_divide({peer_usage}, {peer_km}), null) as peer_consumption",
    )


def build_fleet_snapshot(
    telemetry: DataFrame, max_lead_seconds: float = MAX_CLOCK_LEAD_SECONDS
) -> DataFrame:
    """Return the latest report for each vehicle. Supports batch and streaming input.

    Reports timestamped more than ``max_lead_seconds`` after ingestion are dropped, because they
    would otherwise mask subsequent updates for that vehicle.
    """
    state = struct("seq", "ts", "device_name", "status", "speed", "pos.lat", "pos.lon")
    return (
        telemetry.filter(seconds_between("ingest_ts", "ts") <= max_lead_seconds)
        .groupBy("dev_id")
        .agg(
            max_by(state, struct("ts", "seq")).alias("last"),
            count("*").alias("n_reports"),
        )
        .select("dev_id", "last.*", "n_reports")
    )


def fleet_overview(
    devices: DataFrame, telemetry: DataFrame, events: DataFrame
) -> DataFrame:
    """List registered vehicles with connection state, latest report and position, and distance."""
    sort_key = struct("ts", "seq")
    telemetry_stats = telemetry.groupBy("dev_id").agg(
        max_by(struct(col("ts").alias("last_ts"), "status", "speed"), sort_key).alias(
            "last"
        ),
        max_by("pos", when(has_coordinates(col("pos")), sort_key)).alias("pos"),
        count("*").alias("n_reports"),
        F.sum("delta_distance").alias("distance_km"),
    )
    return (
        devices.join(telemetry_stats, "dev_id", "left")
        .join(get_device_status(events), "dev_id", "left")
        .select(
            "dev_id",
            "device_name",
            is_true("connected").alias("connected"),
            "last.*",
            "pos.*",
            *(null_to_zero(name).alias(name) for name in ("n_reports", "distance_km")),
        )
    )


def _total_distance_km() -> Column:
    return null_to_zero(F.sum("payload.delta_sum")).alias("distance_km")


def _aggregate_by_device_day(summaries: DataFrame) -> DataFrame:
    """Pre-aggregate per vehicle and day so that hot keys do not skew the device registry join."""
    return summaries.groupBy(utc_day("ts").alias("utc_day"), "dev_id").agg(
        count("*").alias("n_windows"),
        _total_distance_km(),
        F.max("payload.max_speed").alias("top_speed"),
        count_if("payload.is_pirate").alias("speeding_windows"),
        count_if(col("payload.alarm") | col("payload.collision")).alias(
            "incident_windows"
        ),
    )
