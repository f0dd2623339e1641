"""Rolling sum, min and max over a trailing time window, at a constant cost per row.

Spark's sliding window frame sends a whole key to one task and recomputes the aggregate for every
frame. This module buckets time into blocks of the window length, so every frame is a suffix of one
block plus a prefix of the next. Both parts are running aggregates, and a task needs only two
blocks of a key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
    when,
)

from milepost.functions.clock import MICROS_PER_SECOND

_COMBINE = {F.sum: lambda a, b: coalesce(a + b, a, b), F.min: least, F.max: greatest}


def with_rolling_aggregates(
    df: DataFrame,
    key_col: str,
    window_seconds: float,
    closed: str = "right",
    **aggregates: tuple[Callable[[Column], Column], str],
) -> DataFrame:
    """Add aggregates, such as ``total=(F.sum, "n")``, over the last ``window_seconds`` of ``ts``.

    ``df`` must be pre-aggregated to one row per key and ``ts``, so that duplicate timestamps
    cannot skew a block. ``closed`` selects the inclusive end of the window: "right" includes the
    row's own timestamp, "left" includes the window start.
    """
    current_end, previous_end = {"right": (0, -1), "left": (-1, 0)}[closed]
    block_window = Window.partitionBy(key_col, "_block")
    current_window = block_window.orderBy("_phase").rangeBetween(
        Window.unboundedPreceding, current_end
    )
    previous_window = block_window.orderBy(desc("_phase")).rangeBetween(
        Window.unboundedPreceding, previous_end
    )
    from_previous_block = col("_lent")

    def aggregate_over_frame(
        agg_func: Callable[[Column], Column], column: str
    ) -> Column:
        return _COMBINE[agg_func](
            agg_func(when(~from_previous_block, col(column))).over(current_window),
            agg_func(when(from_previous_block, col(column))).over(previous_window),
        )

    window_micros = round(window_seconds * MICROS_PER_SECOND)
    ts_micros = unix_micros("ts")
    offset = pmod(ts_micros, lit(window_micros))
    return (
        df.withColumn("_lent", explode(lit([False, True])))
        .withColumns(
            {
                "_phase": offset,
                "_block": ts_micros
                - offset
                + when(from_previous_block, window_micros).otherwise(0),
            }
        )
        .withColumns(
            {
                name: aggregate_over_frame(*aggregate)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(~from_previous_block)
        .drop("_lent", "_phase", "_block")
    )
