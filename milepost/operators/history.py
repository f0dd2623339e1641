"""Time-range queries over the archive and the summary table."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from milepost.sources.clustered import ClusteredTable
from milepost.sources.tables import Table


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def filter_history(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    dev_id: str | None = None,
    tag: str | None = None,
    route_hash: str | None = None,
) -> DataFrame:
    """Filter to ``[start, end)`` and the given keys. All filters push down to the Parquet scan."""
    if start:
        df = df.filter(col("ts") >= to_utc(start))
    if end:
        df = df.filter(col("ts") < to_utc(end))
    for column, value in {
        "dev_id": dev_id,
        "tag": tag,
        "route_hash": route_hash,
    }.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def read_stored_history(
    table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    dev_id: str | None = None,
    tag: str | None = None,
    route_hash: str | None = None,
) -> DataFrame:
    """Apply :func:`filter_history` to a stored table, pruning partitions by day and bucket."""
    first_day = to_utc(start).date() if start else date.min
    last_day = (to_utc(end) - datetime.resolution).date() if end else date.max
    df = table.read(
        [day for day in table.days_written() if first_day <= day <= last_day]
    )
    if dev_id is not None and table.layout.buckets:
        df = df.filter(col("bucket") == table.layout.bucket_of(lit(dev_id)))
    return filter_history(df, start, end, dev_id, tag, route_hash)


def read_clustered_history(
    table: ClusteredTable,
    start: datetime | None = None,
    end: datetime | None = None,
    dev_id: str | None = None,
    tag: str | None = None,
    route_hash: str | None = None,
) -> DataFrame:
    """Read a clustered table with the filters of :func:`filter_history`, using file skipping."""
    filters = {"dev_id": dev_id, "tag": tag, "route_hash": route_hash}
    time_range = start and to_utc(start), end and to_utc(end) - datetime.resolution
    return table.read(
        ts=time_range, **{column: (value, value) for column, value in filters.items()}
    )


def get_most_frequent_value(df: DataFrame, column: str) -> str | None:
    """Return the most frequent value of ``column``, breaking ties by the smallest value."""
    top_row = df.groupBy(column).count().orderBy(desc("count"), column).first()
    return top_row[column] if top_row else None


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> Column:
    """Return the maximum of ``timestamp_col`` as a literal, or the Unix epoch for empty input."""
    max_micros = df.agg(unix_micros(F.max(timestamp_col))).first()[0]
    return timestamp_micros(lit(max_micros or 0))
