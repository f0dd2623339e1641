"""Enrich summaries with locations using a bucketed join with the raw table."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from milepost.functions.clock import add_seconds, window_end
from milepost.functions.geo import has_coordinates
from milepost.functions.vehicle import is_speeding
from milepost.operators.history import filter_history, to_utc
from milepost.operators.ingest import deduplicate_per_second
from milepost.operators.summaries import (
    WINDOW_SECONDS,
    is_summarizable,
    summarize_windows,
)
from milepost.sources.bucketed import read_bucketed, write_bucketed
from milepost.sources.layouts import DEVICE_BUCKETS

_MAX_SHIFTS = 64


def write_bucketed_tables(
    telemetry: DataFrame, raw_table: str, summary_table: str
) -> None:
    """Write the first report per device and second, and the summaries, as co-bucketed tables.

    Summaries are partitioned by window start date, which matches the partition of their raw rows.
    """
    non_key_cols = telemetry.drop("dev_id", "ts").columns
    write_bucketed(
        deduplicate_per_second(telemetry, non_key_cols).select(*telemetry.columns),
        raw_table,
    )
    summaries = summarize_windows(telemetry.filter(is_summarizable()))
    summaries = summaries.withColumn("ts", timestamp_seconds("ts_unix"))
    write_bucketed(summaries, summary_table, add_seconds("ts", -WINDOW_SECONDS))


def locate_summaries(
    spark: SparkSession,
    raw_table: str,
    summary_table: str,
    start: datetime | None = None,
    end: datetime | None = None,
    dev_id: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Enrich summaries ending between ``start`` and ``end`` with aggregates of their raw rows.

    Adds the row count ``n_raw``, the last known ``lat`` and ``lon``, ``top_speed``, and
    ``speeding_seq``, the first speeding report. Only the relevant partitions and buckets are
    read, with no shuffle. Each task processes one bucket for a subset of days, which spreads the
    work, even for a hot device, across roughly ``tasks`` tasks (one per core by default).
    """
    window = timedelta(seconds=WINDOW_SECONDS)
    summaries = filter_history(read_bucketed(spark, summary_table), start, end, dev_id)
    raw = filter_history(
        read_bucketed(spark, raw_table), start and start - window, end, dev_id
    )
    day, in_range = col("utc_day"), lit(True)
    if start:
        in_range &= day >= to_utc(start - window).date()
    if end:
        in_range &= day <= to_utc(end).date()

    tasks = tasks or spark.sparkContext.defaultParallelism
    num_splits = min(-(-tasks // DEVICE_BUCKETS), _MAX_SHIFTS)
    predicates = [
        in_range & (pmod(unix_date(day), lit(num_splits)) == i)
        for i in range(num_splits)
    ]
    return reduce(
        DataFrame.union,
        (_left_join_raw(summaries.filter(p), raw.filter(p)) for p in predicates),
    )


def _left_join_raw(summaries: DataFrame, raw: DataFrame) -> DataFrame:
    """Left join summaries to raw rows using a union and a single aggregation.

    Unless configured otherwise, Spark shuffles when the join keys include more than the bucket
    column. An aggregation can reuse the existing bucketing without a shuffle.
    """
    summary = struct("dev_id", "ts_unix", "route_hash", "count", "is_pirate").alias(
        "summary"
    )
    # A union preserves bucketing only if the bucket column has no table qualifier.
    device = col("dev_id").alias("device")
    reports = raw.select(
        device,
        window_end("ts", WINDOW_SECONDS).alias("ts_unix"),
        "seq",
        "pos.*",
        "speed",
        when(has_coordinates(col("pos")), col("ts")).alias("located_at"),
        when(is_speeding(), col("ts")).alias("speeding_at"),
    )
    combined = summaries.select(device, "ts_unix", summary).unionByName(reports, True)
    aggregates = {
        "n_raw": count_if(isnull("summary")),
        "lat": max_by("lat", "located_at"),
        "lon": max_by("lon", "located_at"),
        "top_speed": F.max("speed"),
        "speeding_seq": min_by("seq", "speeding_at"),
    }
    windows = combined.groupBy("device", "ts_unix").agg(
        collect_list("summary").alias("summaries"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return windows.select(inline("summaries"), *aggregates)
