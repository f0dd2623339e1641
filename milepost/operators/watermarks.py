"""Event-time windows closed by a low watermark across active devices, and the watermark log.

Arrival time is bucketed into ticks of the same length as the windows. A device's progress is its
maximum event time, with each report capped at its arrival time so that a clock running ahead cannot
close windows early. After each tick the watermark advances to the minimum progress of all active
devices, minus the allowed out-of-order delay. A report is late if its window ends at or before the
previous tick's watermark.

All ticks in a batch are computed together, from one aggregate per device, tick and window.
Single-partition sorts only see one row per tick or window end, regardless of fleet size.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from milepost.functions.clock import window_end
from milepost.functions.nulls import is_true, null_to_zero
from milepost.functions.vehicle import is_speeding
from milepost.operators.summaries import LATENESS_SECONDS, WINDOW_SECONDS
from milepost.scale.joins import join_skewed
from milepost.session import checkpoint

IDLE_SECONDS = 120


@dataclass(frozen=True)
class Patience:
    """Allowed out-of-order delay, idle timeout and window duration, in seconds."""

    disorder: int = LATENESS_SECONDS
    idle: int = IDLE_SECONDS
    """A device that has not reported for this long no longer holds back the watermark."""
    window: int = WINDOW_SECONDS

    def __post_init__(self) -> None:
        if self.disorder < 0 or self.idle <= 0 or self.window <= 0:
            raise ValueError(
                "idle time and window must be positive, and the disorder at least 0"
            )


class BatchResult(NamedTuple):
    """The outputs of processing one batch of reports."""

    log: DataFrame
    """Per completed tick: row count, active device count, slowest device and watermark."""
    windows: DataFrame
    """The finalized windows. ``closed`` is false for those flushed only by the end of input."""
    late: DataFrame
    """The late reports, with all their columns."""
    state: DataFrame
    """State for the next batch: each device's progress, the open windows and the open tick."""


class _Tick(NamedTuple):
    """The latest tick, which stays open because the next batch may add rows to it."""

    tick: int | None = None
    n_rows: int = 0
    n_late: int = 0
    previous: int | None = None
    watermark: int | None = None

    @classmethod
    def of(cls, df: DataFrame) -> "_Tick":
        """Build a tick from a DataFrame with at most one row."""
        return cls(*(df.first() or ()))

    def share(self, counter_name: str) -> Column:
        """Return the carried-over count on this tick's row, and 0 on all other rows."""
        return when(col("tick") == self.tick, getattr(self, counter_name)).otherwise(0)


def advance_watermark(
    reports: DataFrame,
    state: DataFrame | None = None,
    config: Patience = Patience(),
    is_last: bool = True,
) -> BatchResult:
    """Process the next batch of reports in arrival order, or by default a whole table at once.

    Results do not depend on batch boundaries. A report received after a later tick has started is
    assigned to that tick. With ``is_last``, the last tick and all windows are finalized.
    """

    def read_state(field: str) -> list[DataFrame]:
        return (
            [] if state is None else [state.dropna(subset=field).select(f"{field}.*")]
        )

    open_tick = _Tick() if state is None else _Tick.of(*read_state("open_tick"))
    tick = greatest(window_end("ingest_ts", config.window), lit(open_tick.tick))
    time_buckets = {"tick": tick, "ts_unix": window_end("ts", config.window)}
    partials = checkpoint(
        reports.withColumns(time_buckets)
        .groupBy("dev_id", *time_buckets)
        .agg(
            count("*").alias("count"),
            F.sum(null_to_zero("delta_distance")).alias("delta_sum"),
            bool_or(is_speeding()).alias("is_pirate"),
            F.max(unix_seconds(least("ts", "ingest_ts"))).alias("progress"),
        )
    )
    activity = _union_by_name(
        partials.select("dev_id", "tick", "progress", "count"), *read_state("device")
    )
    ticks = checkpoint(_compute_tick_watermarks(activity, open_tick, config))

    is_late = is_true(col("ts_unix") <= col("previous"))
    with_watermark = join_skewed(partials, ticks.select("tick", "previous"), "tick")
    late_counts = (
        with_watermark.filter(is_late)
        .groupBy("tick")
        .agg(F.sum("count").alias("n_late"))
    )
    ticks = ticks.join(late_counts, "tick", "left")
    ticks = checkpoint(
        ticks.withColumn("n_late", null_to_zero("n_late") + open_tick.share("n_late"))
    )
    last_tick_df = ticks.filter("is_newest").select(*_Tick._fields)
    last_tick = _Tick.of(last_tick_df)

    windows = _union_by_name(
        with_watermark.filter(~is_late), *read_state("window")
    ).groupBy("dev_id", "ts_unix")
    sums = (F.sum(name).alias(name) for name in ("count", "delta_sum"))
    is_closed = is_true(
        col("ts_unix") <= (last_tick.watermark if is_last else last_tick.previous)
    )
    windows = windows.agg(
        *sums, bool_or("is_pirate").alias("is_pirate"), is_closed.alias("closed")
    )
    windows = checkpoint(windows)

    devices = activity.groupBy("dev_id").agg(
        *(F.max(name).alias(name) for name in ("tick", "progress"))
    )
    next_state = {
        "device": devices,
        "window": windows.filter("not closed"),
        "open_tick": last_tick_df,
    }
    bucketed = reports.select(
        struct("*").alias("report"), "ts", "ingest_ts"
    ).withColumns(time_buckets)
    return BatchResult(
        _build_tick_log(
            ticks if is_last else ticks.filter("not is_newest"),
            windows.filter("closed"),
        ),
        windows if is_last else windows.filter("closed"),
        join_skewed(bucketed, ticks.filter("n_late > 0"), "tick")
        .filter(is_late)
        .select("report.*"),
        _union_by_name(
            *(df.select(struct("*").alias(field)) for field, df in next_state.items())
        ),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _compute_tick_watermarks(
    activity: DataFrame, open_tick: _Tick, config: Patience
) -> DataFrame:
    """Return each non-empty tick with its ``watermark`` and the ``previous`` watermark."""
    per_device = Window.partitionBy("dev_id").orderBy("tick")
    # A device's progress stays valid until its next report or the idle timeout.
    valid_until = least(lead("tick").over(per_device), col("tick") + config.idle) - 1
    active_device_ticks = (
        activity.groupBy("dev_id", "tick")
        .agg(F.max("progress").alias("progress"), F.sum("count").alias("count"))
        .withColumns(
            {"progress": F.max("progress").over(per_device), "until": valid_until}
        )
        .withColumn("since", greatest("tick", lit(open_tick.tick)))
        .filter("since <= until")
        .withColumnRenamed("tick", "heard")
        .withColumn("tick", explode(sequence("since", "until", lit(config.window))))
    )
    n_new_rows = null_to_zero(expr("sum(if(heard = tick, count, 0))"))
    ticks = active_device_ticks.groupBy("tick").agg(
        (n_new_rows + open_tick.share("n_rows")).alias("n_rows"),
        count("*").alias("n_active"),
        F.min(struct("progress", "dev_id")).alias("slowest"),
    )

    def compute_watermark(offset: int) -> Column:
        running_window = _global_window_spec("tick").rowsBetween(
            Window.unboundedPreceding, offset
        )
        candidate = F.max("slowest.progress").over(running_window) - config.disorder
        return greatest(candidate, lit(open_tick.previous))

    is_newest = lead("tick").over(_global_window_spec("tick")).isNull()
    watermark_columns = {
        "watermark": compute_watermark(0),
        "previous": compute_watermark(-1),
        "is_newest": is_newest,
    }
    return ticks.filter("n_rows > 0").withColumns(watermark_columns)


def _build_tick_log(ticks: DataFrame, closed_windows: DataFrame) -> DataFrame:
    """Build the watermark log, including the number of windows closed by each tick.

    The windows a tick closed sort just before its watermark, so their count is the difference
    between consecutive running totals.
    """
    counts_by_end = closed_windows.groupBy(col("ts_unix").alias("watermark")).count()
    running_total = null_to_zero(
        F.sum("count").over(_global_window_spec("watermark", "tick"))
    )
    with_totals = (
        _union_by_name(ticks, counts_by_end)
        .withColumn("so_far", running_total)
        .filter("tick is not null")
    )
    n_closed = col("so_far") - lag("so_far", 1, 0).over(
        _global_window_spec("watermark", "tick")
    )
    return with_totals.withColumn("n_closed", n_closed).selectExpr(
        "tick as tick_unix",
        "n_rows",
        "n_active",
        "slowest.dev_id as slowest_dev_id",
        "watermark as watermark_unix",
        "n_late",
        "n_closed",
    )


def _global_window_spec(*columns: str) -> WindowSpec:
    return Window.partitionBy(lit(0)).orderBy(*columns)
