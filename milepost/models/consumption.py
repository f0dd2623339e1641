"""Consumption model: a baseline speed curve scaled by a factor per vehicle type and status."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    lower,
    min_by,
    struct,
    try_divide,
)

from milepost.functions.vehicle import MAX_PLAUSIBLE_KMH
from milepost.models.linear import LinearModel

# Idling dominates at low speed and drag at high speed.
_CURVE_FEATURES = {
    "crawl": "1 / greatest(speed, 1)",
    "drag": "ln(greatest(speed / 80, 1))",
}
# Ordered from most to least specific; a report uses the factor of the first matching grouping.
_GROUPINGS = (("device_type", "status"), ("device_type",), ("status",))
_MIN_GROUP_ROWS = 3


def examples(telemetry: DataFrame) -> DataFrame:
    """Return labeled examples from moving vehicles, deduplicated by device and timestamp."""
    record = struct("seq", "speed", "status", "device_type", "instant_consumption")
    return (
        telemetry.filter((col("speed") > 0) & (col("speed") <= MAX_PLAUSIBLE_KMH))
        .filter(
            "instant_consumption is not null and device_type is not null and status is not null"
        )
        .groupBy("dev_id", "ts")
        .agg(min_by(record, "seq").alias("first"))
        .select("first.*")
    )


@dataclass(frozen=True)
class ConsumptionModel:
    """A baseline curve and a lookup table of group factors.

    Device types are unvalidated text of unbounded cardinality, so the factors stay in a DataFrame.
    """

    curve: LinearModel
    factors: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Fit the curve on all rows, then a scaling factor per group, both by least squares."""
        features_df = _with_features(training_df)
        curve = LinearModel.fit(
            features_df, list(_CURVE_FEATURES), "instant_consumption"
        )
        baseline = curve.prediction()
        factor = try_divide(
            F.sum(baseline * col("instant_consumption")), F.sum(baseline * baseline)
        )
        factors = (
            features_df.withColumn("group", explode("groups"))
            .groupBy("group")
            .agg(F.round(factor, 6).alias("factor"), count("*").alias("n_rows"))
            .filter(col("n_rows") >= _MIN_GROUP_ROWS)
        )
        return cls(curve, factors)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        self.factors.write.parquet(f"{path}/factors")
        self.curve.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        reader = spark.read.schema("group string, factor double, n_rows bigint")
        return cls(LinearModel.load(spark, path), reader.parquet(f"{path}/factors"))

    def score(self, reports: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Unseen types and statuses fall back to broader groups."""
        features_df = _with_features(reports)
        factor_cols = [f"factor_{level}" for level in range(len(_GROUPINGS))]
        for level, name in enumerate(factor_cols):
            lookup_df = self.factors.select("group", col("factor").alias(name))
            features_df = features_df.withColumn("group", col("groups")[level]).join(
                lookup_df, "group", "left"
            )
        predicted = greatest(
            self.curve.prediction() * coalesce(*factor_cols, lit(1.0)), lit(0.0)
        )
        return features_df.select(*reports.columns, predicted.alias("predicted"))


def _with_features(reports: DataFrame) -> DataFrame:
    group_keys = (
        concat_ws("|", lit("+".join(columns)), *columns) for columns in _GROUPINGS
    )
    groups = array(*map(lower, group_keys))
    features = {name: expr(formula) for name, formula in _CURVE_FEATURES.items()}
    return reports.withColumns({"groups": groups, **features})
