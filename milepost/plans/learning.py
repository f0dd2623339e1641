"""Queries that fit, save, reload and apply models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.models import arrival, cargo, consumption, profiles
from milepost.models.linear import LinearModel
from milepost.session import checkpoint, new_scratch_path
from milepost.sources.inputs import load, load_for_parsing

# One in this many reports or trips is held out of training for model evaluation.
HOLDOUT_MODULUS = 5


def consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual consumption for held-out reports."""
    examples = checkpoint(consumption.examples(load(spark, data_dir, "telemetry")))
    is_held_out = _is_held_out("seq")
    model_path = new_scratch_path(spark, "consumption-model")
    consumption.ConsumptionModel.fit(examples.filter(~is_held_out)).save(
        spark, model_path
    )
    scored = consumption.ConsumptionModel.load(spark, model_path).score(
        examples.filter(is_held_out)
    )
    return scored.selectExpr("seq", "instant_consumption as actual", "predicted")


def arrival_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual remaining time for held-out trips."""
    plans = load_for_parsing(spark, data_dir, "route_plans")
    examples = checkpoint(
        arrival.build_training_examples(load(spark, data_dir, "gps_samples"), plans)
    )
    is_held_out = _is_held_out("trip_id")
    model_path = new_scratch_path(spark, "arrival-model")
    arrival.fit(examples.filter(~is_held_out)).save(spark, model_path)
    scored = arrival.score(
        LinearModel.load(spark, model_path), examples.filter(is_held_out)
    )
    return scored.select("trip_id", "sample_no", "remaining_s", "predicted_s")


def driving_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles."""
    return profiles.cluster_driving_profiles(load(spark, data_dir, "telemetry"))


def cargo_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cold-chain reading against the normal range fitted on all readings."""
    readings = cargo.get_cold_chain_readings(load(spark, data_dir, "telemetry"))
    model_path = new_scratch_path(spark, "cargo-model")
    cargo.NormalRange.fit(readings).save(spark, model_path)
    return (
        cargo.NormalRange.load(spark, model_path).score(readings).drop(*cargo.READINGS)
    )


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % HOLDOUT_MODULUS == 0
