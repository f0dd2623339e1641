"""Distance joins implemented as equi-joins on a spatial grid.

Cells are cubes in earth-centred Cartesian space. A chord is never longer than its arc, so the
cells around a point cover everything within the radius, even at the poles and across the
antimeridian. Cell size is a fixed multiple of the radius, which keeps the candidate count
proportional to the true matches. A hot cell is an ordinary skewed join key that AQE splits.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    cos,
    desc,
    explode,
    floor,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    xxhash64,
)

from milepost.functions.geo import EARTH_RADIUS_KM, haversine_km
from milepost.session import get_shuffle_partitions

_AXES = ("_x", "_y", "_z")
_RADII_PER_CELL = 3
# With cells of at least this size, three 21-bit cell indices fit into one integer.
_MIN_CELL_KM = 0.01
_MAX_HOT_CELLS = 100_000


def with_cell(df: DataFrame, position: Column, radius_km: float) -> DataFrame:
    """Add a ``cell`` column with the id of the grid cell containing ``position``."""
    cell = _pack_cell_id(*(floor(axis) for axis in _AXES))
    return (
        _with_cartesian_coords(df, position, radius_km)
        .withColumn("cell", cell)
        .drop(*_AXES)
    )


def with_nearby_cells(df: DataFrame, position: Column, radius_km: float) -> DataFrame:
    """Explode each row into one per ``cell`` within the radius of ``position`` (at most eight)."""
    margin = radius_km / _cell_size_km(radius_km) + 1e-6
    bounds = [(floor(col(axis) - margin), floor(col(axis) + margin)) for axis in _AXES]
    cells = array_distinct(
        array(*(_pack_cell_id(*corner) for corner in product(*bounds)))
    )
    return (
        _with_cartesian_coords(df, position, radius_km)
        .withColumn("cell", explode(cells))
        .drop(*_AXES)
    )


def join_within_distance(
    left: DataFrame,
    left_pos_col: str,
    right: DataFrame,
    right_pos_col: str,
    radius_km: float,
    on: Sequence[str] = (),
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join rows that match on the ``on`` columns and are within the radius, adding ``distance_km``.

    The right side is replicated to its nearby cells, so it should be the smaller one.

    When both sides are concentrated in the same cells, a small input produces many pairs, which AQE
    cannot predict. Pass ``rows_per_salt`` to salt those cells, with that many left rows per task.
    """
    left_pos = col(left_pos_col)
    right_pos = col(right_pos_col)
    left = with_cell(left, left_pos, radius_km)
    right = with_nearby_cells(right, right_pos, radius_km)
    keys = ["cell", *on]
    if rows_per_salt:
        left, right = _salt_hot_cells(left, right, keys, rows_per_salt)
        keys.append("_share")
    return (
        left.join(right, keys)
        .withColumn("distance_km", haversine_km(left_pos, right_pos))
        .filter(col("distance_km") <= radius_km)
        .drop("cell", "_share")
    )


def _salt_hot_cells(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    hot_cells = (
        left.groupBy(xxhash64(*keys).alias("_crowd"))
        .count()
        .filter(col("count") > rows_per_salt)
    )
    top_cells = hot_cells.orderBy(desc("count"), "_crowd").limit(_MAX_HOT_CELLS)
    salt_counts = broadcast(
        top_cells.select("_crowd", ceil(col("count") / rows_per_salt).alias("_shares"))
    )
    num_salts = coalesce("_shares", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_crowd", xxhash64(*keys)).join(
            salt_counts, "_crowd", "left"
        )
        return joined.withColumn("_share", salt).drop("_crowd", "_shares")

    row_salt = pmod(xxhash64(*left.columns), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    # An explicit partition count prevents AQE from coalescing the salted partitions.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return add_salt(left, row_salt).repartition(
        num_partitions, *keys, "_share"
    ), add_salt(right, explode(all_salts))


def _cell_size_km(radius_km: float) -> float:
    return max(_RADII_PER_CELL * radius_km, _MIN_CELL_KM)


def _with_cartesian_coords(
    df: DataFrame, position: Column, radius_km: float
) -> DataFrame:
    scale = EARTH_RADIUS_KM / _cell_size_km(radius_km)
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return df.select(
        *((scale * value).alias(axis) for axis, value in zip(_AXES, unit_vector)), "*"
    )


def _pack_cell_id(x: Column, y: Column, z: Column) -> Column:
    return x * (1 << 42) + y * (1 << 21) + z
