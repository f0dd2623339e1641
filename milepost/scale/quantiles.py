"""Exact per-key quantiles without loading all of a key's values into one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from milepost.scale.timeline import Timeline, sum_per_key, running_sum


def rank_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    unique: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Rank the rows for each key by ``value_col``, for use with :func:`quantile`.

    ``unique`` is the tie-breaker column. ``like`` is an optional, cheaper DataFrame used to detect
    hot keys.
    """
    one = lit(1)
    by_value = Timeline(df if like is None else like, keys, [value_col, unique])
    return by_value.scan(df, _rank=running_sum(one), _size=sum_per_key(one))


def quantile(value_col: str, q: float) -> Column:
    """Aggregate ranked rows to the value at position ``q * (n - 1)``, interpolating linearly."""
    position = q * (col("_size") - 1)
    row_index = col("_rank") - 1
    lower = F.max(when(row_index == floor(position), col(value_col)))
    upper = F.max(when(row_index == ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))
