"""Compute which table partitions a batch touches, and which time slots within each.

An hour has 360 slots. In an hourly table, each directory name ends with a hexadecimal bitmask of
the slots it contains. A late-arriving row therefore only requires reading the few files for its
slot, rather than every file written since.
"""

from collections import Counter, defaultdict
from functools import cached_property
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    struct,
    timestamp_seconds,
)

from milepost.functions.clock import SECONDS_PER_HOUR, floor_epoch
from milepost.sources.layouts import Layout

SLOT_SECONDS = 10
# To avoid small files, a batch that covers more than an hour of a day with fewer rows per bucket
# than this is not split by hour. It is written to the whole-day partition, without a mask.
SPARSE_DAY_ROWS = 100_000
WHOLE_DAY = -1

_SLOTS = SECONDS_PER_HOUR // SLOT_SECONDS
_SLOTS_PER_WORD = 60
# Batches that span more time ranges than this are matched without a time filter.
_MAX_TIME_RANGES = 64


class Footprint:
    """The partitions and time slots touched by a batch.

    Computed by one aggregation, whose result size depends on the time covered, not the row count.
    """

    def __init__(self, df: DataFrame, layout: Layout):
        self._rows, self._layout = df, layout

    def partitions(self) -> list[str]:
        """Return the paths of the partitions that may contain the batch's keys."""
        return list(self._masks_by_path)

    def meets(self, partition: str, mask: str) -> bool:
        """Return whether a directory's slot mask overlaps the batch. An empty mask always does."""
        return not mask or bool(int(mask, 16) & self._masks_by_path[partition])

    def time_filter(self) -> Column:
        """Return a predicate covering all occupied slots, so that scans can skip row groups."""
        time_bounds = defaultdict(list)
        for word in self._words if self._layout.time else ():
            time_bounds[word.cell[: 1 + self._layout.hourly]] += [word.first, word.last]
        if not 0 < len(time_bounds) <= _MAX_TIME_RANGES:
            return lit(True)
        range_sql = "{0} >= timestamp_seconds({1}) and {0} < timestamp_seconds({2})"
        time_ranges = (
            (min(bounds), max(bounds) + SLOT_SECONDS) for bounds in time_bounds.values()
        )
        return expr(
            " or ".join(
                range_sql.format(self._layout.time, *time_range)
                for time_range in time_ranges
            )
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and ``_mask`` to ``df``, the batch or a subset of it."""
        df = df.withColumns(self._layout.divisions())
        if not self._layout.hourly:
            return df.withColumn("_mask", lit(""))
        if sparse_days := self._thin_days():
            date_literals = ", ".join(f"date'{day}'" for day in sparse_days)
            hour = expr(f"if(utc_day in ({date_literals}), {WHOLE_DAY}, utc_hour)")
            df = df.withColumn("utc_hour", hour)
        mask_rows = [
            (*partition, f"{mask:x}")
            for partition, mask in self._masks.items()
            if partition[0] not in sparse_days
        ]
        if not mask_rows:
            return df.withColumn("_mask", lit(""))
        partition_cols = list(self._layout.levels())
        mask_table = pa.table(
            list(map(list, zip(*mask_rows))), [*partition_cols, "_mask"]
        )
        joined_df = df.join(
            broadcast(df.sparkSession.createDataFrame(mask_table)),
            partition_cols,
            "left",
        )
        return joined_df.select(*df.columns, coalesce("_mask", lit("")).alias("_mask"))

    @cached_property
    def _words(self) -> list[Row]:
        timestamp = coalesce(self._layout.time or lit(None), timestamp_seconds(lit(0)))
        partition = struct(
            *(value.alias(name) for name, value in self._layout.divisions().items())
        )
        slot_sql = f"pmod(start div {SLOT_SECONDS}, {_SLOTS})"
        return (
            self._rows.select(
                partition.alias("cell"),
                floor_epoch(timestamp, SLOT_SECONDS).alias("start"),
            )
            .groupBy("cell", expr(f"{slot_sql} div {_SLOTS_PER_WORD} as word"))
            .agg(
                expr(
                    f"bit_or(shiftleft(1L, int({slot_sql} % {_SLOTS_PER_WORD}))) as bits"
                ),
                count("*").alias("n_rows"),
                F.min("start").alias("first"),
                F.max("start").alias("last"),
            )
            .collect()
        )

    @cached_property
    def _masks(self) -> dict[tuple, int]:
        if not self._layout.levels():
            return {(): 0}
        masks = defaultdict(int)
        for word in self._words:
            masks[tuple(word.cell)] |= word.bits << word.word * _SLOTS_PER_WORD
        return masks

    @cached_property
    def _masks_by_path(self) -> dict[str, int]:
        path_template = "/".join(f"{name}={{}}" for name in self._layout.levels())
        hourly_masks = self._masks if self._layout.hourly else ()
        daily_masks = (
            ((day, WHOLE_DAY, *bucket), 0) for day, _, *bucket in hourly_masks
        )
        return {
            path_template.format(*partition): mask
            for partition, mask in chain(self._masks.items(), daily_masks)
        }

    def _thin_days(self) -> set:
        row_counts = Counter()
        slot_counts = Counter()
        slot_bitmaps = defaultdict(int)
        for word in self._words:
            row_counts[word.cell[0]] += word.n_rows
            slot_bitmaps[*word.cell[:2], word.word] |= word.bits
        for (day, *_), bitmap in slot_bitmaps.items():
            slot_counts[day] += bitmap.bit_count()
        row_threshold = SPARSE_DAY_ROWS * max(self._layout.buckets, 1)
        return {
            day
            for day in row_counts
            if slot_counts[day] > _SLOTS and row_counts[day] < row_threshold
        }
