"""Downsample a high-frequency report stream to status changes and one report per publish period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.nulls import null_to_zero
from milepost.operators.traces import PUBLISH_PERIOD_MS
from milepost.scale.throttle import throttle
from milepost.scale.timeline import Timeline, previous
from milepost.sources import layouts
from milepost.sources.tables import Table
from milepost.streaming.carryover import get_latest_per_key, start_with_carryover
from milepost.streaming.runtime import Run


def start_thinning(
    reports: DataFrame, path: str, run: Run, period_ms: int = PUBLISH_PERIOD_MS
) -> StreamingQuery:
    """Emit a report on a status change, or if it arrives over ``period_ms`` after the last emitted.

    Each emitted report includes the count and distance of the reports suppressed before it. Reports
    must arrive in ``seq`` order. Per-device state is the last emitted report plus one row that
    aggregates everything suppressed since.
    """
    stream_df = reports.select(
        "seq",
        "dev_id",
        "ingest_ts",
        "status",
        lit(1).cast("bigint").alias("n_merged"),
        null_to_zero("delta_distance").alias("delta_distance"),
    )

    def downsample(batch_df: DataFrame) -> DataFrame:
        timeline = Timeline(batch_df, ["dev_id"], ["seq"])
        lagged_df = timeline.scan(batch_df, before=previous("status"))
        status_changed = ~col("status").eqNullSafe(col("before.status"))
        report_struct = struct("seq", "ingest_ts", "status", "passes", "carried")
        return (
            throttle(
                timeline,
                lagged_df,
                "ingest_ts",
                period_ms * 1000,
                forced=status_changed,
            )
            .groupBy("dev_id", "after")
            .agg(
                max_by(report_struct, "seq").alias("closing"),
                *(F.sum(name).alias(name) for name in ("n_merged", "delta_distance")),
            )
            .select("dev_id", "closing.*", "n_merged", "delta_distance")
        )

    target = Table(reports.sparkSession, path, layouts.INGEST_TIME_LAYOUT)
    return start_with_carryover(
        stream_df,
        target,
        run,
        downsample,
        carry=lambda merged_df: get_latest_per_key(merged_df, "dev_id", "passes"),
    )
