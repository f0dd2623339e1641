"""Multivariate anomaly detection for temperature, humidity and pressure in cold-chain cargo."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from milepost.functions.nulls import is_true
from milepost.functions.vehicle import FOOD
from milepost.models.store import JsonPersistenceMixin

READINGS = ("temperature", "humidity", "pressure")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.266

# Relative standard deviations and correlation matrix eigenvalues below this are treated as zero.
_NOISE = 1e-12


def get_cold_chain_readings(telemetry: DataFrame) -> DataFrame:
    """Return food vehicle telemetry records in which all three readings are non-null."""
    food_telemetry = telemetry.filter(col("device_type") == FOOD)
    has_all_readings = " and ".join(f"{name} is not null" for name in READINGS)
    return food_telemetry.select(
        "seq", "dev_id", *(f"sensors.{n}" for n in READINGS)
    ).filter(has_all_readings)


@dataclass(frozen=True)
class NormalRange(JsonPersistenceMixin):
    """The mean and the population covariance of the readings."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, readings: DataFrame) -> Self:
        """Compute the mean and covariance in a single aggregation."""
        covariance_rows = (
            array(*(covar_pop(a, b) for b in READINGS)) for a in READINGS
        )
        return cls(
            *readings.agg(array(*map(avg, READINGS)), array(*covariance_rows)).first()
        )

    def score(
        self, readings: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Add ``score``, the squared Mahalanobis distance, and ``is_anomaly``.

        If the covariance matrix is singular, scores are null and no rows are flagged.
        """
        score = lit(None).cast("double")
        whitening = self._whitening()
        if whitening is not None:
            deviations = [col(name) - mean for name, mean in zip(READINGS, self.mean)]
            components = (
                sum(d * w for d, w in zip(deviations, row))
                for row in whitening.tolist()
            )
            score = sum(F.pow(component, 2) for component in components)
        scored = readings.withColumn("score", score)
        return scored.withColumn("is_anomaly", is_true(col("score") > threshold))

    def _whitening(self) -> np.ndarray | None:
        """Return the whitening matrix, or None if the covariance matrix is singular.

        Uses the correlation matrix so the decomposition does not depend on the readings' units.
        """
        covariance = np.array(self.covariance, dtype=float)
        stddev = np.sqrt(covariance.diagonal())
        if not (stddev > _NOISE * np.abs(np.array(self.mean, dtype=float))).all():
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddev, stddev)
        )
        if eigenvalues.min() < _NOISE:
            return None
        return (eigenvectors / np.sqrt(eigenvalues)).T / stddev
