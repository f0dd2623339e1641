"""Streaming job that uses a low watermark to retain reports from devices that are catching up."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds

from milepost.operators.watermarks import Patience, advance_watermark
from milepost.session import settings, run_concurrently
from milepost.sources.layouts import Layout
from milepost.sources.tables import WRITE_SETTINGS, Step, Table
from milepost.streaming.runtime import BufferedQuery, Output, Run, get_late_table, start


def start_low_watermark(
    reports: DataFrame,
    path: str,
    run: Run,
    log_path: str | None = None,
    late_path: str | None = None,
    config: Patience = Patience(),
) -> BufferedQuery:
    """Append each device-time window once, when the slowest active device has passed its end.

    The table at ``log_path`` (default ``<path>-log``) records which device is holding back the
    watermark at each tick. Late reports go to a late-data table. The state has one row per device
    and per open window. See :mod:`milepost.operators.watermarks` for the watermark semantics.
    """
    spark = reports.sparkSession
    target = Table(spark, path, Layout(time="ts"))
    log_table = Table(spark, log_path or f"{target.path}-log", Layout(time="tick"))
    late_table = get_late_table(target, late_path)
    state_table = Table(spark, f"{run.checkpoint}/open")

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        result = advance_watermark(
            batch_df,
            state_table.read() if state_table.exists() else None,
            config,
            step == run.end,
        )
        outputs = {
            target: result.windows.withColumn("ts", timestamp_seconds("ts_unix")),
            log_table: result.log.withColumn("tick", timestamp_seconds("tick_unix")),
            late_table: result.late,
        }
        # Apply the settings up front, or concurrent writes would revert each other's settings.
        with settings(batch_df.sparkSession, WRITE_SETTINGS):
            run_concurrently(
                spark,
                [partial(table.append, df, step) for table, df in outputs.items()],
            )
        # Save the state last, so that a retried batch starts from the same state.
        if step != run.end:
            state_table.replace(result.state, step)

    run.require_open(target)
    query = start(reports, run, Output(state_table.has, process_batch))
    return BufferedQuery(
        query,
        lambda: process_batch(
            spark.createDataFrame([], reports.schema).limit(0), run.end
        ),
    )
