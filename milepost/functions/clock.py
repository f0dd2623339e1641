"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def floor_epoch(ts: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``ts``, in epoch seconds."""
    epoch = unix_seconds(ts)
    return epoch - pmod(epoch, lit(seconds))


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``ts``, as a timestamp."""
    return timestamp_seconds(floor_epoch(ts, seconds))


def window_end(ts: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the tumbling window containing ``ts``, in epoch seconds."""
    return floor_epoch(ts, seconds) + seconds


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(ts), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end``, in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(ts: Column | str, seconds: float) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(unix_micros(ts) + round(seconds * MICROS_PER_SECOND))


def format_rfc3339(epoch: Column | str) -> Column:
    """Format epoch seconds as an RFC 3339 string, such as ``2025-03-08T07:05:09Z``."""
    ts_ntz = timestamp_add("second", epoch, expr("timestamp_ntz'1970-01-01 00:00:00'"))
    return concat(translate(ts_ntz.cast("string"), " ", "T"), lit("Z"))
