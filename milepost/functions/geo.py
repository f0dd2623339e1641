"""Coordinates, distances and route identifiers. A point is a ``struct<lat, lon>`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    concat_ws,
    cos,
    get,
    greatest,
    hypot,
    least,
    lit,
    named_struct,
    radians,
    sha2,
    sin,
    sqrt,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
)

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111_195.0

_DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def point(lat: Column | str, lon: Column | str) -> Column:
    """Build a point struct from latitude and longitude columns."""
    return named_struct(lit("lat"), lat, lit("lon"), lon)


def flatten_point(point_col: str, prefix: str) -> list[Column]:
    """Flatten a point column into ``<prefix>_lat`` and ``<prefix>_lon``."""
    return [
        col(f"{point_col}.{axis}").alias(f"{prefix}_{axis}") for axis in ("lat", "lon")
    ]


def has_coordinates(position: Column) -> Column:
    """Check whether both coordinates of a point are non-null."""
    return position["lat"].isNotNull() & position["lon"].isNotNull()


def is_valid_point(position: Column) -> Column:
    """Check whether latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return position["lat"].between(-90.0, 90.0) & position["lon"].between(-180.0, 180.0)


def haversine_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = sin(radians(b["lon"] - a["lon"]) / 2)
    cos_lat_product = cos(radians(a["lat"])) * cos(radians(b["lat"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # Floating-point error can push the haversine slightly outside [0, 1]; abs avoids NaN from sqrt.
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def interpolate(a: Column, b: Column, fraction: Column) -> Column:
    """Linearly interpolate, in degrees, the point at ``fraction`` from ``a`` to ``b``."""
    return point(
        a["lat"] + (b["lat"] - a["lat"]) * fraction,
        a["lon"] + (b["lon"] - a["lon"]) * fraction,
    )


def project_onto_segment(
    position: Column, a: Column, b: Column, ref_lat: Column
) -> tuple[Column, Column]:
    """Return a point's distance in metres to segment ``a``-``b`` and its fraction along it.

    Both are computed in the local tangent plane at latitude ``ref_lat``.
    """
    lon_scale = cos(radians(ref_lat))
    dy = b["lat"] - a["lat"]
    dx = (b["lon"] - a["lon"]) * lon_scale
    y = position["lat"] - a["lat"]
    x = (position["lon"] - a["lon"]) * lon_scale
    unclamped_fraction = try_divide(y * dy + x * dx, dy * dy + dx * dx)
    fraction = least(greatest(unclamped_fraction, lit(0.0)), lit(1.0))
    return METRES_PER_DEGREE * hypot(y - fraction * dy, x - fraction * dx), fraction


def from_lon_lat(pair: Column) -> Column:
    """Convert a GeoJSON ``[lon, lat]`` pair to a point."""
    return point(get(pair, 1), get(pair, 0))


def to_coordinates(pairs: Column) -> Column:
    """Convert GeoJSON LineString coordinates to an array of points."""
    return transform(pairs, from_lon_lat)


def first_point(points: Column) -> Column:
    """Return the first point in an array, or null if there is none."""
    return get(points, 0)


def last_point(points: Column) -> Column:
    """Return the last point in an array, or null if there is none."""
    return try_element_at(points, lit(-1))


def to_microdegrees(position: Column) -> Column:
    """Round a point to integer microdegrees so it can be used as a key."""
    return point(
        *(F.round(position[axis] * 1e6).cast("bigint") for axis in ("lat", "lon"))
    )


def parse_degrees(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def route_hash(start: Column, end: Column) -> Column:
    """Return a directed route's id: the first 16 hex digits of the SHA-256 of ``lat,lon;lat,lon``.

    Null coordinates are treated as 0.0.
    """

    def format_point(position: Column) -> Column:
        degrees = (
            coalesce(position[axis], lit(0.0)).cast("string") for axis in ("lat", "lon")
        )
        return concat_ws(",", *degrees)

    return substring(
        sha2(concat_ws(";", format_point(start), format_point(end)), 256), 1, 16
    )
