"""User-defined aggregates over per-device windows, for both batch and streaming queries.

Rows are combined into partial aggregates on the map side. Only the partials are shuffled, and they
are merged one at a time, so no task has to hold a whole window in memory, even for a hot key.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, timestamp_micros, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.functions.clock import window_end
from milepost.operators.summaries import WINDOW_SECONDS, clamp_to_arrival_time

State = TypeVar("State")

# A task flushes its partial aggregates once it holds this many.
_MAX_OPEN_WINDOWS = 50_000
_RESULTS_PER_BATCH = 10_000


class WindowAggregate(ABC, Generic[State]):
    """Base class for custom aggregates. Results must not depend on row order or partitioning.

    States are pickled, so prefer small states of built-in types. ``add`` and ``merge`` may mutate
    their first argument, and must return the new state.
    """

    columns: Sequence[str]
    """The input columns passed to ``add``."""
    schema: str
    """The output record schema, as a DDL string."""

    @abstractmethod
    def empty(self) -> State:
        """Return the initial state of an empty window."""

    @abstractmethod
    def add(self, state: State, row: Mapping[str, Any]) -> State:
        """Add one row to the state. Nulls are passed as None."""

    @abstractmethod
    def merge(self, state: State, other: State) -> State:
        """Merge two partial states of the same window."""

    @abstractmethod
    def finish(self, state: State) -> Mapping[str, Any] | None:
        """Return the window's output record, or None to emit nothing."""


def aggregate_windows(
    reports: DataFrame,
    aggregate: WindowAggregate,
    time_column: str = "ingest_ts",
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Apply ``aggregate`` per ``dev_id`` and ``time_column`` window, which ends at ``ts_unix``."""
    return finalize_aggregates(
        compute_partial_aggregates(reports, aggregate, time_column, window_seconds),
        aggregate,
    )


def compute_partial_aggregates(
    reports: DataFrame,
    aggregate: WindowAggregate,
    time_column: str,
    window_seconds: int,
) -> DataFrame:
    """Compute the pickled state (``part``) and latest timestamp (``clock``) per task and window."""
    schema = StructType.fromDDL("dev_id string, ts_unix long, clock long, part binary")
    arrow_schema = to_arrow_schema(schema)

    def flush(windows: dict) -> pa.RecordBatch:
        rows = [
            (*key, max_ts, cloudpickle.dumps(state))
            for key, (max_ts, state) in windows.items()
        ]
        windows.clear()
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows = {}
        for batch in batches:
            for dev_id, end, ts, row in zip(*batch.to_pydict().values()):
                max_ts, state = windows.get((dev_id, end)) or (ts, aggregate.empty())
                windows[dev_id, end] = max(max_ts, ts), aggregate.add(state, row)
            if len(windows) >= _MAX_OPEN_WINDOWS:
                yield flush(windows)
        if windows:
            yield flush(windows)

    time_exprs = window_end(time_column, window_seconds), unix_micros(
        clamp_to_arrival_time(reports, time_column)
    )
    inputs = reports.dropna(subset=time_column).select(
        "dev_id", *time_exprs, struct(*aggregate.columns)
    )
    partials = inputs.toDF(*schema.names).mapInArrow(combine_partition, schema)
    return partials.withColumn("clock", timestamp_micros("clock"))


def finalize_aggregates(partials: DataFrame, aggregate: WindowAggregate) -> DataFrame:
    """Merge the output of :func:`compute_partial_aggregates` into each window's final record."""
    key_columns = ["dev_id", "ts_unix"]
    schema = StructType.fromDDL(f"dev_id string, ts_unix long, {aggregate.schema}")
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for window_key, group in groupby(rows, itemgetter(0, 1)):
            state = reduce(
                aggregate.merge, (cloudpickle.loads(pickled) for _, _, pickled in group)
            )
            if (record := aggregate.finish(state)) is not None:
                yield {**record, **dict(zip(key_columns, window_key))}

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = iter_records(batches)
        while chunk := list(islice(records, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    shuffled = (
        partials.select(*key_columns, "part")
        .repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
    )
    return shuffled.mapInArrow(finalize_partition, schema)


# The report count, the count and first seq per status, and the two highest distinct speeds.
_StatusAccumulator = tuple[int, dict[str, tuple[int, int]], list[float]]


class PrevailingStatus(WindowAggregate[_StatusAccumulator]):
    """Compute a window's most frequent status and its second-highest distinct speed.

    Ties go to the status seen first. The second-highest speed is robust to a single spike.
    Windows with no non-null status emit no record.
    """

    columns = ("seq", "status", "speed")
    schema = "n_reports long, n_statuses long, main_status string, n_main long, second_speed double"

    def empty(self) -> _StatusAccumulator:
        return 0, {}, []

    def add(
        self, state: _StatusAccumulator, row: Mapping[str, Any]
    ) -> _StatusAccumulator:
        statuses = {} if row["status"] is None else {row["status"]: (1, row["seq"])}
        return self.merge(
            state, (1, statuses, [] if row["speed"] is None else [row["speed"]])
        )

    def merge(
        self, state: _StatusAccumulator, other: _StatusAccumulator
    ) -> _StatusAccumulator:
        (n_reports, statuses, speeds), (
            other_n_reports,
            other_statuses,
            other_speeds,
        ) = (state, other)
        for status, (count, seq) in other_statuses.items():
            current_count, first_seq = statuses.get(status, (0, seq))
            statuses[status] = current_count + count, min(first_seq, seq)
        return (
            n_reports + other_n_reports,
            statuses,
            sorted({*speeds, *other_speeds})[-2:],
        )

    def finish(self, state: _StatusAccumulator) -> dict | None:
        n_reports, statuses, speeds = state
        if not statuses:
            return None
        *_, main_status = min(
            (-count, seq, status) for status, (count, seq) in statuses.items()
        )
        return {
            "n_reports": n_reports,
            "n_statuses": len(statuses),
            "main_status": main_status,
            "n_main": statuses[main_status][0],
            "second_speed": speeds[0] if len(speeds) == 2 else None,
        }
