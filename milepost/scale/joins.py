"""Lookup joins that stay eligible for skew handling by adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join where ``df`` may be skewed on the join key.

    Spark broadcasts the lookup if it is small enough. Otherwise AQE splits skewed partitions, but
    only if both sides come directly from a shuffle and nothing downstream relies on their
    partitioning. A lookup that was just aggregated by the key violates that condition, sending the
    hot key to a single task. Joining on a synthetic key ensures the condition always holds.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_key = struct(*keys)
    keys_not_null = " and ".join(f"{name} is not null" for name in keys)
    keyed_lookup = (
        lookup.filter(keys_not_null).withColumn("_join_key", join_key).drop(*keys)
    )
    return (
        df.withColumn("_join_key", join_key)
        .join(keyed_lookup, "_join_key", how)
        .drop("_join_key")
    )
