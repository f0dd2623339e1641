"""Approximate fleet metrics from fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from milepost.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

_DISTINCT_COUNT_COLUMNS = {"devices": "dev_id", "routes": "route_hash"}
_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}


def build_hourly_sketches(summaries: DataFrame) -> DataFrame:
    """Build hourly HyperLogLog sketches of the active vehicles and routes."""
    # The sketch skips empty strings, so values are hashed first.
    sketches = (
        hll_sketch_agg(xxhash64(column), _REGISTER_BITS).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return summaries.groupBy(
        period_start("ts", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(count("*").alias("n_windows"), *sketches)


def estimate_active_fleet(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct vehicles and routes per hour, day and overall."""
    periods = create_map(
        lit("hour"),
        col("hour_start"),
        lit("day"),
        period_start("hour_start", SECONDS_PER_DAY),
        lit("all"),
        lit(None),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_windows").alias("n_windows"),
            *(
                hll_sketch_estimate(hll_union_agg(n)).alias(f"approx_{n}")
                for n in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def estimate_speed_percentiles(telemetry: DataFrame, band_kmh: int = 10) -> DataFrame:
    """Estimate the p50, p85 and p99 moving speeds per vehicle type and speed limit band."""
    limit_band = (floor(col("speed_limit") / band_kmh) * band_kmh).alias("limit_band")
    percentiles = percentile_approx(
        "speed", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        telemetry.filter(
            "speed > 0 and device_type is not null and speed_limit is not null"
        )
        .groupBy("device_type", limit_band)
        .agg(
            count("*").alias("n_reports"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )
