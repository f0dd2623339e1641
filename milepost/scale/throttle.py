"""Per-key rate limiting: a row passes once enough time has elapsed since the last passing row.

Each passing row resets the timer, so the rule is a recurrence that window functions cannot
express. It can still be parallelized. A slice's final state depends only on which of its rows
passes first, so each slice of a hot key is summarized as a small lookup table from first to last
passing row. A sequential pass over these summaries gives every slice its exact initial state,
and all slices are then processed in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, unix_micros
from pyspark.sql.types import StructType

from milepost.functions.nulls import is_true
from milepost.scale.timeline import Timeline

_SLICE_SUMMARY_SCHEMA = """
    _owner bigint, _slice int,
    entries array<bigint>, exit_times array<bigint>, exit_ids array<bigint>"""


def throttle(
    timeline: Timeline, df: DataFrame, time_col: str, gap_micros: int, forced: Column
) -> DataFrame:
    """Add a ``passes`` flag and ``after``, the order value of the previous passing row.

    A row passes if it is the first for its key, if ``forced`` is true, or if its ``time_col`` is
    more than ``gap_micros`` after that of the last passing row. Timestamps may be out of order.
    The timeline must be ordered by a single integer column.
    """
    if gap_micros < 0:
        raise ValueError("the gap between passed rows cannot be negative")
    (order_col,) = timeline.order
    sliced_df = timeline.sliced(df).withColumns(
        {
            "_id": col(order_col).cast("long"),
            "_time": unix_micros(time_col),
            "_forced": is_true(forced),
        }
    )
    if timeline.is_split:
        sliced_df = timeline.receive(
            sliced_df, _compute_initial_states(timeline, sliced_df, gap_micros)
        )
    else:
        null_bigint = lit(None).cast("bigint")
        sliced_df = sliced_df.withColumns(
            {"_last_time": null_bigint, "_last_id": null_bigint}
        )

    partition_cols = (
        [*timeline.keys, timeline.slice] if timeline.is_split else timeline.keys
    )
    is_slice_start = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(order_col)) == 1
    )
    sorted_df = sliced_df.withColumn("_opens", is_slice_start).sortWithinPartitions(
        *partition_cols, order_col
    )
    schema = StructType(list(df.schema)).add("passes", "boolean").add("after", "long")
    return sorted_df.mapInArrow(
        partial(_flag_passing_rows, keep=df.columns, gap=gap_micros), schema
    )


def _compute_initial_states(
    timeline: Timeline, sliced_df: DataFrame, gap: int
) -> DataFrame:
    """Return the time and ID of the last passing row before each slice of a hot key."""
    group_cols = (
        timeline.key_hash.alias("_owner"),
        col(timeline.slice).alias("_slice"),
    )
    return (
        timeline.hot_rows(sliced_df)
        .select(*group_cols, "_id", "_time", "_forced")
        .groupBy("_owner", "_slice")
        .applyInArrow(lambda table: _summarize_slice(table, gap), _SLICE_SUMMARY_SCHEMA)
        .repartition("_owner")
        .sortWithinPartitions("_owner", "_slice")
        .mapInArrow(
            partial(_chain_slice_summaries, gap=gap),
            "_slice int, _last_time bigint, _last_id bigint",
        )
        .withColumnRenamed("_slice", timeline.slice)
    )


def _flag_passing_rows(
    batches: Iterator[pa.RecordBatch], keep: list[str], gap: int
) -> Iterator[pa.RecordBatch]:
    """Apply the rate limit to sorted slices, one Arrow batch at a time."""
    last_time = last_id = 0
    for batch in batches:
        ids, times, forced, is_slice_start = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("_id", "_time", "_forced", "_opens")
        )
        # Carry state into a slice or batch by prepending the previous passing row as a forced row.
        has_state = is_slice_start & batch["_last_id"].is_valid().to_numpy(
            zero_copy_only=False
        )
        insert_idx, states = np.flatnonzero(has_state), batch.filter(has_state)
        prev_ids, prev_times = (
            states[name].to_numpy() for name in ("_last_id", "_last_time")
        )
        if not is_slice_start[0]:
            insert_idx = np.append(0, insert_idx)
            prev_ids = np.append(last_id, prev_ids)
            prev_times = np.append(last_time, prev_times)
        ids = np.insert(ids, insert_idx, prev_ids)
        times = np.insert(times, insert_idx, prev_times)
        is_first = is_slice_start & ~has_state
        passes = _find_passing_rows(
            times, np.insert(forced | is_first, insert_idx, True), gap
        )

        last_pass_idx = np.maximum.accumulate(
            np.where(passes, np.arange(len(passes)), 0)
        )
        last_time = times[last_pass_idx[-1]]
        last_id = ids[last_pass_idx[-1]]
        input_idx = np.flatnonzero(
            np.insert(np.ones(len(batch), dtype=bool), insert_idx, False)
        )
        flagged = batch.select(keep).append_column(
            "passes", pa.array(passes[input_idx])
        )
        yield flagged.append_column(
            "after", pa.array(ids[last_pass_idx[input_idx - 1]], mask=is_first)
        )


def _find_passing_rows(times: np.ndarray, forced: np.ndarray, gap: int) -> np.ndarray:
    """Return a mask of passing rows, using pointer doubling on each row's next passing row."""
    unique_times, ranks = np.unique(times, return_inverse=True)
    segment_offsets = forced.cumsum() * (len(unique_times) + 1)
    thresholds = segment_offsets + np.searchsorted(
        unique_times, times + gap, side="right"
    )
    successor = np.append(
        np.searchsorted(np.maximum.accumulate(segment_offsets + ranks), thresholds),
        len(times),
    )
    passes = np.append(forced, True)
    while not passes[reached := successor[passes]].all():
        passes[reached] = True
        successor = successor[successor]
    return passes[:-1]


def _summarize_slice(table: pa.Table, gap: int) -> pa.Table:
    """Map each possible time of a slice's first passing row to the resulting last passing row."""
    table = table.sort_by("_id")
    forced_idx = np.flatnonzero(table["_forced"].to_numpy())
    tail = table.slice(forced_idx[-1]) if forced_idx.size else table
    # Unless forced, a row can pass only if its timestamp exceeds those of all preceding rows.
    times, row_idx = np.unique(
        np.maximum.accumulate(tail["_time"].to_numpy()), return_index=True
    )
    successor = np.searchsorted(times, times + gap, side="right")
    last_pass_idx = np.where(successor < times.size, successor, np.arange(times.size))
    while not np.array_equal(last_pass_idx, last_pass_idx[last_pass_idx]):
        last_pass_idx = last_pass_idx[last_pass_idx]

    if forced_idx.size:
        entry_times = [np.iinfo(np.int64).max]
        exit_idx = last_pass_idx[:1]
    else:
        is_run_end = np.append(last_pass_idx[:-1] != last_pass_idx[1:], True)
        entry_times = times[is_run_end]
        exit_idx = last_pass_idx[is_run_end]
    return pa.table(
        {
            "_owner": table["_owner"][:1],
            "_slice": table["_slice"][:1],
            "entries": [entry_times],
            "exit_times": [times[exit_idx]],
            "exit_ids": [tail["_id"].to_numpy()[row_idx[exit_idx]]],
        }
    )


def _chain_slice_summaries(
    batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[pa.RecordBatch]:
    """Propagate state through each key's sorted summaries to get each slice's initial state."""
    schema = pa.schema(
        {"_slice": pa.int32(), "_last_time": pa.int64(), "_last_id": pa.int64()}
    )
    key_hash = last_time = last_id = None
    for batch in batches:
        states = []
        for summary in batch.to_pandas().to_dict("records"):
            if summary["_owner"] != key_hash:
                key_hash = summary["_owner"]
                last_time = None
                last_id = None
            states.append(
                dict(zip(schema.names, (summary["_slice"], last_time, last_id)))
            )
            entry_times = summary["entries"]
            idx = (
                0
                if last_time is None
                else entry_times.searchsorted(last_time + gap, side="right")
            )
            if idx < entry_times.size:
                last_time = summary["exit_times"][idx]
                last_id = summary["exit_ids"][idx]
        yield pa.RecordBatch.from_pylist(states, schema)
