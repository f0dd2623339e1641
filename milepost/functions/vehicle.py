"""Vehicle business rules: speeding, motion, consumption, cargo sensors and identifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    log,
    sha2,
    substring,
    try_divide,
    when,
)

from milepost.functions.nulls import is_true, null_to_zero

FOOD = "food"
VALUABLE = "valuable"
ARRIVED = "arrived"

# Sentinel device id for unparseable records; it never identifies a real vehicle.
UNKNOWN_DEVICE = "unknown"

SPEEDING_MARGIN_KMH = 10
MAX_PLAUSIBLE_KMH = 300
STEADY_SPEED_TOLERANCE = 0.05

# Consumption multipliers by vehicle type and by motion state. Unlisted vehicle types default to 0.
TYPE_FACTORS = {
    "valuable": 1.3,
    "food": 1.1,
    "private_transport": 1.0,
    "public_transport": 1.8,
}
MOTION_FACTORS = {"accelerating": 1.3, "slowing": 0.5}

# Sensors installed on each type of cargo vehicle.
SENSORS_BY_TYPE = {
    FOOD: (
        "temperature",
        "humidity",
        "pressure",
        "rear_hatch_open",
        "front_hatch_open",
    ),
    VALUABLE: (
        "alarm",
        "vibration",
        "collision",
        "rear_hatch_open",
        "front_hatch_open",
    ),
}

# Routing maneuvers that require a vehicle to stop.
STOP_MANEUVERS = ("turn", "roundabout", "end_of_road")


def is_speeding(
    speed: str = "speed",
    limit: str = "speed_limit",
    margin: float = SPEEDING_MARGIN_KMH,
) -> Column:
    """Check whether the speed exceeds the limit plus the margin; false if either column is null."""
    return is_true(col(speed) > col(limit) + margin)


def sensor_reading(name: str) -> Column:
    """Return a report's sensor reading, or null if the vehicle type does not have that sensor."""
    supported_types = [
        device_type
        for device_type, sensors in SENSORS_BY_TYPE.items()
        if name in sensors
    ]
    return when(col("device_type").isin(supported_types), col(f"sensors.{name}"))


def motion_state(
    speed: Column,
    prev_speed: Column,
    is_last: Column,
    tolerance: float = STEADY_SPEED_TOLERANCE,
) -> Column:
    """Classify motion as arrived, stopped, driving, accelerating or slowing."""
    speed_changed = F.abs(speed - prev_speed) > tolerance * speed
    return (
        when(is_last, ARRIVED)
        .when(speed == 0, "stopped")
        .when(~speed_changed, "driving")
        .when(speed > prev_speed, "accelerating")
        .otherwise("slowing")
    )


def consumption(
    speed: Column,
    device_type: Column,
    status: Column,
    type_factors: Mapping[str, float] = TYPE_FACTORS,
) -> Column:
    """Estimate instantaneous consumption: high at low speed, lowest near 80 km/h and 0 at rest."""
    drag = when(speed >= 80, 5 * log(speed / 80)).otherwise(0.0)
    factor = _lookup_factor(device_type, type_factors, 0.0) * _lookup_factor(
        status, MOTION_FACTORS, 1.0
    )
    is_moving = (speed > 0) & ~status.eqNullSafe(ARRIVED)
    return when(
        is_moving, (5 + try_divide(lit(60.7), speed) + drag) * factor
    ).otherwise(0.0)


def segment_speed(metres: Column, seconds: Column) -> Column:
    """Return the speed in km/h over a route segment, or 0 if the duration is not positive."""
    return null_to_zero(when(seconds > 0, try_divide(metres, seconds) * 3.6))


def is_stop_maneuver(maneuver: Column) -> Column:
    """Check whether a maneuver type requires the vehicle to stop."""
    return is_true(maneuver.isin(*STOP_MANEUVERS))


def derive_device_id(request_id: Column) -> Column:
    """Derive a deterministic device id from a registration request, so retries get the same id."""
    return concat(lit("trk-"), substring(sha2(request_id.cast("string"), 256), 1, 16))


def _lookup_factor(
    name: Column, factors: Mapping[str, float], default: float
) -> Column:
    cases = (when(name == key, value) for key, value in factors.items())
    return coalesce(*cases, lit(default))
