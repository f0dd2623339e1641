"""Key and partitioning definitions for the tables that the jobs maintain.

Within a file, rows are sorted by device and time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from milepost.functions.clock import hour_of_day, utc_day
from milepost.sources.files import JSON_OPTIONS

DEVICE_BUCKETS = 16
# Updating one device rewrites its entire bucket, so large fleets get more buckets of this size.
DEVICES_PER_BUCKET = 50_000


@dataclass(frozen=True)
class Layout:
    """A table's key columns, partitioning and storage options."""

    key: Sequence[str] = ()
    time: str | None = None
    """Timestamp column used to partition by UTC day. All versions of a key must share its value."""
    hourly: bool = False
    """Whether to also partition by hour and slot, so that streaming key lookups are cheap."""
    buckets: int = 0
    """Number of device buckets, or 0 for no bucketing."""
    keep: Sequence[str] = ()
    """Columns that keep their original value on upsert."""
    searched: Sequence[str] = ()
    """Columns with Bloom filters, so that point lookups can skip row groups."""
    file_format: str = "parquet"

    def is_per_device(self) -> bool:
        """Return whether the table is partitioned only by device bucket."""
        return bool(self.buckets) and not self.time

    def for_fleet(self, n_devices: int) -> "Layout":
        """Return a copy with enough buckets for a table with one row per device."""
        return replace(
            self, buckets=max(self.buckets, -(-n_devices // DEVICES_PER_BUCKET))
        )

    def bucketed_like(self, other: "Layout") -> "Layout":
        """Return a copy with at least as many buckets as another table for the same fleet."""
        return replace(self, buckets=max(self.buckets, other.buckets))

    def day(self) -> Column:
        """Return a row's partition date, clamping invalid timestamps to the supported range."""
        min_date, max_date = (expr(f"date'{bound}'") for bound in (date.min, date.max))
        return least(greatest(utc_day(self.time), min_date), max_date)

    def bucket_of(self, dev_id: Column) -> Column:
        """Return the hash bucket for a device ID."""
        return pmod(xxhash64(dev_id), lit(self.buckets)).cast("int")

    def levels(self) -> dict[str, str]:
        """Return the partition columns and their types, outermost first."""
        enabled = {
            "utc_day": self.time,
            "utc_hour": self.hourly,
            "bucket": self.buckets,
        }
        return {
            name: "date" if name == "utc_day" else "integer"
            for name in enabled
            if enabled[name]
        }

    def divisions(self) -> dict[str, Column]:
        """Return the expression that computes each partition column."""
        expr_builders = {
            "utc_day": self.day,
            "utc_hour": lambda: coalesce(hour_of_day(self.time), lit(0)),
            "bucket": lambda: self.bucket_of(col("dev_id")),
        }
        return {name: expr_builders[name]() for name in self.levels()}

    def options(self) -> dict[str, str]:
        """Return the reader and writer options."""
        bloom_options = {
            f"parquet.bloom.filter.expected.ndv#{name}": "50000"
            for name in self.searched
        }
        return JSON_OPTIONS if self.file_format == "json" else bloom_options


ARCHIVE_LAYOUT = Layout(time="ts", buckets=DEVICE_BUCKETS)
RAW_LAYOUT = Layout(
    ("dev_id", "ts"), "ts", hourly=True, buckets=DEVICE_BUCKETS, searched=("tag",)
)
SUMMARIES_LAYOUT = Layout(
    key=("dev_id", "ts", "route_hash"),
    time="ts",
    hourly=True,
    buckets=DEVICE_BUCKETS,
    keep=("tag",),
    searched=("tag", "route_hash"),
)
PARTIAL_WINDOWS_LAYOUT = Layout(key=("dev_id", "ts"), time="ts", hourly=True)
ROUTE_SPEEDS_LAYOUT = Layout(
    key=("route_hash", "window_end"), time="window_end", hourly=True
)
DEVICE_LAYOUT = Layout(key=("dev_id",), buckets=DEVICE_BUCKETS)
LISTING_LAYOUT = Layout(key=("dev_id",), buckets=DEVICE_BUCKETS, file_format="json")
TOPIC_LAYOUT = Layout(key=("topic",))
TRIP_LAYOUT = Layout(key=("trip_id",))
INGEST_TIME_LAYOUT = Layout(key=("seq",), time="ingest_ts")
SOURCE_INGEST_TIME_LAYOUT = Layout(key=("relayed", "seq"), time="ingest_ts")
