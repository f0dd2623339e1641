"""Predict the remaining time of an active trip from its plan and its progress so far."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    flatten,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from milepost.functions.clock import SECONDS_PER_HOUR, seconds_between
from milepost.functions.geo import haversine_km, last_point, point
from milepost.functions.nulls import null_to_zero
from milepost.functions.vehicle import MAX_PLAUSIBLE_KMH
from milepost.models.linear import LinearModel
from milepost.operators.routes import (
    planned_km,
    planned_seconds,
    stop_count,
    with_segments,
)
from milepost.operators.traces import build_trip_timeline
from milepost.scale.joins import join_skewed
from milepost.scale.timeline import previous, running_sum

# To avoid leakage, features use only the plan, the current sample and earlier samples. The
# 60-second smoothing term keeps the pace close to the planned pace at the start of a trip.
FEATURES = {
    "plan_left_s": "planned_s * share_left",
    "paced_left_s": """planned_s * share_left
        * least((elapsed_s + 60) / (greatest(planned_s, 0) * (1 - share_left) + 60), 3)""",
    "left_km": "planned_km * share_left",
    "stops_left": "n_stops * share_left",
    "beeline_km": "least(to_destination_km, planned_km * share_left + 0.2)",
    "standing": "if(speed = 0, 1d, 0d)",
}


def build_training_examples(samples: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the features and ``remaining_s`` label for each sample of a trip with a usable plan."""
    gps_fixes, timeline = build_trip_timeline(samples, "ts", "lat", "lon", "speed")
    position = point("lat", "lon")
    step_s = greatest(seconds_between("before.ts", "ts"), lit(0.0))
    speed_kmh = when(col("speed").between(0, MAX_PLAUSIBLE_KMH), col("speed"))
    gps_step_km = haversine_km(col("before"), position)
    # Fall back to the speedometer on a GPS spike so the jump is not counted as distance driven.
    is_plausible = gps_step_km <= MAX_PLAUSIBLE_KMH * (step_s + 1) / SECONDS_PER_HOUR
    step_km = null_to_zero(
        when(is_plausible, gps_step_km).otherwise(speed_kmh * step_s / SECONDS_PER_HOUR)
    )
    with_previous = timeline.scan(gps_fixes, before=previous("ts", "lat", "lon"))
    progress = timeline.scan(
        with_previous, driven_km=running_sum(step_km), elapsed_s=running_sum(step_s)
    )

    segments = col("segments")
    routes = (
        with_segments(plans)
        .filter(segments.isNotNull())
        .select(
            "trip_id",
            planned_km(segments).alias("planned_km"),
            planned_seconds(segments).alias("planned_s"),
            stop_count(segments).alias("n_stops"),
            last_point(flatten(segments["points"])).alias("destination"),
        )
    )
    trips = routes.join(
        samples.groupBy("trip_id").agg(F.max("ts").alias("ended_at")), "trip_id"
    )
    remaining_fraction = greatest(1 - try_divide("driven_km", "planned_km"), lit(0.0))
    return (
        join_skewed(progress, trips, "trip_id")
        .withColumn("share_left", least(remaining_fraction, lit(1.0)))
        .withColumn("to_destination_km", haversine_km(position, col("destination")))
        .select(
            "trip_id",
            "sample_no",
            seconds_between("ts", "ended_at").alias("remaining_s"),
            *(expr(sql_expr).alias(name) for name, sql_expr in FEATURES.items()),
        )
    )


def fit(training_examples: DataFrame) -> LinearModel:
    """Fit the remaining-time model on :func:`build_training_examples` output for completed trips."""
    return LinearModel.fit(training_examples, list(FEATURES), "remaining_s")


def score(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted_s`` column to the output of :func:`build_training_examples`."""
    return examples.withColumn("predicted_s", greatest(model.prediction(), lit(0.0)))
