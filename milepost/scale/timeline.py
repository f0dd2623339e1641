"""Skew-tolerant ordered scans per key: lag, lead, running sums, as-of values and runs.

A window partitioned by device sends all rows of that device to one task. A :class:`Timeline`
uses a bounded sample to detect hot keys that are too large for one task, and range-partitions
their rows into slices. Each slice is scanned by its own task, and one summary row per slice
carries state across slice boundaries. A boundary can fall between any two rows in the ordering,
so even rows with identical timestamps can be split. Sampling affects only load balancing:
results are exact for any boundaries.

All rows are read and shuffled once. The summaries need a second read that filters on the hot
keys, so predicate pushdown limits it to their row groups when the table is sorted by key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    first,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from milepost.functions.clock import MICROSECOND_TIMESTAMP_FORMAT
from milepost.functions.nulls import null_to_zero
from milepost.scale.evaluation import computed_once
from milepost.session import checkpoint_to_parquet, get_shuffle_partitions

# Session setting: keys with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.milepost.minSliceRows"
MIN_SLICE_ROWS = 20_000

# These cap the sample, the boundary list and the broadcast slice summaries at any input size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 12
_SLICES_PER_TASK = 4
_LARGE_SLICE_ROWS = 2_000_000
# With more hot keys than this, the pushdown filter would skip too little data to justify its cost.
_MAX_NAMED_KEYS = 32

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
}
_TIMELINE_ID_COUNTER = count()
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """An order-dependent column, decomposed so that it can be computed per slice."""

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    """Computes the local result from the rows of one slice."""
    summary: Callable[[Column, Column], Column]
    """Aggregates a slice's values and their positions into a summary for other slices."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-in value from its key's slice summaries."""
    combine: Callable[[Column, Column], Column] = coalesce
    """Merges the local result with the carry-in value."""


def previous(*columns: Column | str) -> Scan:
    """Return a scan for the previous row's columns as a struct; null on a key's first row."""
    return Scan(struct(*columns), _lag, max_by, _lag)


def next_row(*columns: Column | str) -> Scan:
    """Return a scan for the next row's columns as a struct; null on a key's last row."""
    return Scan(struct(*columns), _lead, min_by, _lead)


def last_non_null(value: Column, include_current: bool = True) -> Scan:
    """Return a scan for the most recent non-null value (forward fill)."""
    return Scan(
        value,
        _window_aggregate(_last_value, _START, 0 if include_current else -1),
        lambda values, position: max_by(values, when(values.isNotNull(), position)),
        _window_aggregate(_last_value, _START, -1),
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        value,
        _window_aggregate(F.sum, _START, 0),
        lambda values, _: F.sum(values),
        _window_aggregate(F.sum, _START, -1),
        lambda local, received: local + null_to_zero(received),
    )


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum value over all preceding rows."""
    preceding_max = _window_aggregate(F.max, _START, -1)
    return Scan(
        value, preceding_max, lambda values, _: F.max(values), preceding_max, greatest
    )


def first_per_key(value: Column) -> Scan:
    """Return a scan for the value on each key's first row. The value must be non-null."""
    first_value = _window_aggregate(first, _START, 0)
    return Scan(value, first_value, min_by, first_value, _coalesce_carry_in)


def sum_per_key(value: Column) -> Scan:
    """Return a scan for the sum of a value over all rows of each key."""
    total = _window_aggregate(F.sum, _START, _END)
    return Scan(
        value, total, lambda values, _: F.sum(values), total, _coalesce_carry_in
    )


class Timeline:
    """A per-key row ordering, with hot keys split into slices.

    ``like`` is used only for sampling. It may be any cheap DataFrame whose key and order columns
    are distributed like those of the data to be scanned. ``order`` must be unique within a key.
    Without keys there is one global sequence, which is always split.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self.slice = f"_slice_{next(_TIMELINE_ID_COUNTER)}"
        self.key_hash = xxhash64(lit(0), *self.keys, *map(isnull, self.keys))
        self._position = struct(self.key_hash.alias("_key"), *self.order)
        self._cuts, self._cut_keys, self._hot_names = self._choose_cuts(like)

    @property
    def is_split(self) -> bool:
        """Whether any key is split into multiple slices."""
        return bool(self._cut_keys)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row belongs to a key that is split."""
        return self.key_hash.isin(set(self._cut_keys))

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of hot keys, using predicate pushdown where possible."""
        if 0 < len(self._hot_names) <= _MAX_NAMED_KEYS:
            df = df.filter(
                reduce(or_, map(col(self.keys[0]).eqNullSafe, self._hot_names))
            )
        return df.filter(self.is_hot)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column ``self.slice``: 0 for unsplit keys, else ascending in row order.

        Slice IDs are unique across hot keys.
        """
        if self.slice in df.columns:
            return df
        if not self.is_split:
            return df.withColumn(self.slice, lit(0))
        # Binary search the boundaries, one projection per step so that the generated code compiles.
        boundary_idx = col("_passed")
        position = col("_position")
        df = df.withColumns(
            {"_passed": when(self.is_hot, 0), "_position": self._position}
        )
        for bit in reversed(range(len(self._cut_keys).bit_length())):
            at_or_after = get(self._cuts, boundary_idx + ((1 << bit) - 1)) <= position
            df = df.withColumn(
                "_passed",
                when(at_or_after, boundary_idx + (1 << bit)).otherwise(boundary_idx),
            )
        is_same_key = get(self._cuts, boundary_idx - 1)["_key"] == position["_key"]
        slice_id = null_to_zero(2 * boundary_idx + when(is_same_key, 0).otherwise(1))
        return computed_once(df, self.slice, slice_id).drop("_passed", "_position")

    def receive(self, sliced_df: DataFrame, carry_in_df: DataFrame) -> DataFrame:
        """Broadcast join the carry-in state, one row per hot-key slice, to that slice's rows.

        There are fewer such slices than sampled rows, so the broadcast size is bounded.
        """
        return sliced_df.join(broadcast(carry_in_df), self.slice, "left")

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column for each named scan.

        The slice ID column is retained so that subsequent scans avoid another shuffle.
        """
        sliced_df = self.sliced(df)
        if not self.is_split:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return sliced_df.withColumns(
                {n: s.within(s.value, key_window) for n, s in scans.items()}
            )

        position = struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(self.slice)
        carry_in = struct(
            *(s.across(col(n), summary_window).alias(n) for n, s in scans.items())
        )
        carry_in_df = (
            self.hot_rows(sliced_df)
            .groupBy(self.slice, *self.keys)
            .agg(*(s.summary(s.value, position).alias(n) for n, s in scans.items()))
            .select(self.slice, carry_in.alias("_received"))
        )
        slice_window = Window.partitionBy(*self.keys, self.slice).orderBy(*self.order)
        scanned_df = sliced_df.withColumns(
            {n: s.within(s.value, slice_window) for n, s in scans.items()}
        )
        combined_cols = {
            n: s.combine(col(n), col("_received")[n]) for n, s in scans.items()
        }
        return (
            self.receive(scanned_df, carry_in_df)
            .withColumns(combined_cols)
            .select(*scanned_df.columns)
        )

    def runs(self, df: DataFrame, starts: Column) -> DataFrame:
        """Add ``run``: the order columns of the most recent row where ``starts`` was true."""
        return self.scan(df, run=last_non_null(when(starts, struct(*self.order))))

    def settle(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` if any key is split.

        Use in long chains of scans, since each scan reads its input twice when keys are split.
        """
        return checkpoint_to_parquet(df) if self.is_split else df

    def _choose_cuts(self, like: DataFrame) -> tuple[Column | None, list[int], list]:
        """Return a literal array of sorted boundaries, their key hashes and the hot key values."""
        spark = like.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
        )
        min_slice_rows = min_slice_rows if self.keys else 1
        total_rows = like.count()
        if total_rows <= min_slice_rows:
            return None, [], []

        target_slices = max(
            _SLICES_PER_TASK * get_shuffle_partitions(spark),
            total_rows // _LARGE_SLICE_ROWS,
        )
        num_slices = min(target_slices, _MAX_SLICES)
        rows_per_slice = max(min_slice_rows, -(-total_rows // num_slices))
        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        # Use the first key column for pushdown if its type supports pruning by file statistics.
        first_key_type = like.schema[self.keys[0]].dataType if self.keys else None
        supports_pushdown = isinstance(first_key_type, StringType | IntegralType)
        key_value = col(self.keys[0]) if supports_pushdown else lit(0)
        sample_df = (
            like.select(self._position.withField("_name", key_value).alias("position"))
            .sample(fraction=step / rows_per_slice, seed=0)
            .limit(2 * _SAMPLES_PER_SLICE * num_slices)
            .agg(sort_array(collect_list("position")).alias("sample"))
        )
        # Every step-th sampled row is a boundary if the row one step earlier has the same key.
        boundaries = F.filter(
            "sample",
            lambda row, i: (i % step == 0)
            & (get("sample", i - step)["_key"] == row["_key"]),
        )
        json_col = to_json(
            transform(boundaries, lambda x: x.dropFields("_name")),
            _JSON_TIMESTAMP_OPTIONS,
        )
        key_values = array_distinct(boundaries["_name"])
        boundaries_json, key_hashes, key_values = sample_df.select(
            json_col, boundaries["_key"], key_values
        ).first()
        boundaries_type = like.select(array(self._position)).schema[0].dataType
        boundaries_literal = from_json(
            lit(boundaries_json), boundaries_type, _JSON_TIMESTAMP_OPTIONS
        )
        return (
            sort_array(boundaries_literal),
            key_hashes,
            key_values if supports_pushdown else [],
        )


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _coalesce_carry_in(local: Column, received: Column) -> Column:
    return coalesce(received, local)


def _last_value(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _window_aggregate(
    aggregate: Callable[[Column], Column], start: int, end: int
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(window.rowsBetween(start, end))
