"""Windowed aggregations buffered in Spark's state store and emitted by event-time timers.

The stream is pre-aggregated per window before the shuffle, so a hot device sends only a few rows
per input task. The state store holds only these partial aggregates. Once the watermark passes a
window's end, its partial aggregates are emitted, evicted, and merged as in a batch query.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from milepost.functions.clock import window_end
from milepost.session import settings
from milepost.sources.tables import Table
from milepost.streaming.runtime import (
    BufferedQuery,
    Run,
    Transform,
    append_to,
    get_late_table,
    start,
)

# Devices are hashed into this many state keys, since each key adds Python-JVM round trips.
# Existing checkpoints depend on this value.
_STATE_BUCKETS = 4_096
_MILLIS_PER_SECOND = 1_000

_PARTIAL_AGGREGATE_FIELDS = {
    "dev_id": StringType(),
    "ts_unix": LongType(),
    "part": BinaryType(),
}
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class WindowAggregation(NamedTuple):
    """A two-phase aggregation per device and window over the event-time column ``time``."""

    time: str
    seconds: int
    combine: Transform
    """Pre-aggregates rows without a shuffle into ``dev_id``, the window end ``ts_unix``, the event
    time reached by those rows (``clock``), and a binary partial aggregate ``part``."""
    finish: Transform
    """Merges all partial aggregates of each window into its final result."""


class _WindowBufferProcessor(StatefulProcessor):
    """Buffers a bucket's partial aggregates until their windows close. Late ones are dropped."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        state_schema = StructType()
        for name, data_type in _PARTIAL_AGGREGATE_FIELDS.items():
            state_schema.add(name, ArrayType(data_type))
        self._handle, self._held = handle, handle.getListState("held", state_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        for partials in rows:
            self._hold_open(partials[list(_PARTIAL_AGGREGATE_FIELDS)], timerValues)
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        if buffered := [
            pd.DataFrame(dict(zip(_PARTIAL_AGGREGATE_FIELDS, columns)))
            for columns in self._held.get()
        ]:
            self._held.clear()
            yield self._hold_open(pd.concat(buffered), timerValues)

    def _hold_open(
        self, partials: pd.DataFrame, timer_values: TimerValues
    ) -> pd.DataFrame:
        """Buffer open windows, register a timer for the earliest, and return the closed ones."""
        is_closed = (
            partials["ts_unix"] * _MILLIS_PER_SECOND
            <= timer_values.getCurrentWatermarkInMs()
        )
        if len(pending := partials[~is_closed]):
            self._held.appendValue(
                tuple(pending[name].tolist() for name in _PARTIAL_AGGREGATE_FIELDS)
            )
            self._handle.registerTimer(
                int(pending["ts_unix"].min()) * _MILLIS_PER_SECOND
            )
        return partials[is_closed]


def start_timed_windows(
    stream_df: DataFrame,
    aggregation: WindowAggregation,
    target: Table,
    run: Run,
    lateness_seconds: int,
    late_path: str | None = None,
) -> BufferedQuery:
    """Append each window once, when any device's event time is ``lateness_seconds`` past its end.

    A window closes regardless of its own device's progress, and its state is then evicted. Rows
    that arrive after it has closed are written to a late-data table with all their columns.
    """
    spark = stream_df.sparkSession
    # Spark drops late rows only if they still have the watermark column.
    partials_df = aggregation.combine(stream_df).withWatermark(
        "clock", f"{lateness_seconds} seconds"
    )
    bucketed_df = partials_df.select(
        *_PARTIAL_AGGREGATE_FIELDS,
        pmod(xxhash64("dev_id"), lit(_STATE_BUCKETS)).alias("lane"),
    )
    emitted_df = bucketed_df.groupBy("lane").transformWithStateInPandas(
        _WindowBufferProcessor(), bucketed_df.drop("lane").schema, "append", "eventTime"
    )

    def filter_emitted_or_late(batch_df: DataFrame) -> DataFrame:
        # On-time rows are already in the state store and need not be cached for the outputs.
        is_closed = col("ts_unix") * _MILLIS_PER_SECOND <= run.watermark_ms(
            batch_df.sparkSession
        )
        return batch_df.where(col("part").isNotNull() | is_closed)

    def finalize_windows(batch_df: DataFrame) -> DataFrame:
        return aggregation.finish(
            batch_df.where("part is not null").select(*_PARTIAL_AGGREGATE_FIELDS)
        )

    def select_late_rows(batch_df: DataFrame) -> DataFrame:
        return batch_df.where("part is null").select("row.*")

    def drain() -> None:
        if target.last_step(query.id) is not None:
            with settings(spark, _ROCKSDB_SETTINGS):
                target.append(
                    finalize_windows(read_partial_aggregates(spark, run)), run.end
                )

    run.require_open(target)
    window_end_col = window_end(aggregation.time, aggregation.seconds).alias("ts_unix")
    union_df = emitted_df.unionByName(
        stream_df.select(window_end_col, struct("*").alias("row")),
        allowMissingColumns=True,
    )
    outputs = append_to(target, finalize_windows), append_to(
        get_late_table(target, late_path), select_late_rows
    )
    with settings(spark, _ROCKSDB_SETTINGS):
        query = start(union_df, run, *outputs, prepare=filter_emitted_or_late)
    return BufferedQuery(query, drain)


def read_partial_aggregates(spark: SparkSession, run: Run) -> DataFrame:
    """Read the partial aggregates currently buffered in a job's state store."""
    with settings(spark, _ROCKSDB_SETTINGS):
        state_df = (
            spark.read.format("statestore")
            .option("stateVarName", "held")
            .load(run.checkpoint)
        )
    return state_df.select("list_element.*").select(
        inline(arrays_zip(*_PARTIAL_AGGREGATE_FIELDS))
    )
