"""Time-series storage: layout, retention and time-range queries."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from milepost.functions.clock import utc_day
from milepost.functions.nulls import null_to_zero
from milepost.jobs import locating, storage
from milepost.operators import ingest
from milepost.operators.history import (
    get_most_frequent_value,
    filter_history,
    read_stored_history,
)
from milepost.session import new_scratch_path
from milepost.sources import layouts
from milepost.sources.clustered import ClusteredTable
from milepost.sources.inputs import load, load_for_parsing
from milepost.sources.layouts import Layout
from milepost.sources.tables import Table

RETENTION_AS_OF = datetime(2025, 3, 10, 12, tzinfo=UTC)
CLUSTERING_COLUMNS = ("route_hash", "tag", "ts")


def write_timeseries_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive telemetry by day and device bucket, and return statistics per day and device."""
    table = storage.archive(
        load(spark, data_dir, "telemetry"), new_scratch_path(spark, "archive")
    )
    return (
        table.read()
        .groupBy("utc_day", "dev_id", "bucket")
        .agg(
            count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )


def expire_old_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_AS_OF
) -> DataFrame:
    """Count daily rows before and after applying retention to copies of both time-series tables."""

    def expire_table(table_name: str) -> DataFrame:
        df = load(spark, data_dir, table_name)
        table_copy = Table(
            spark, new_scratch_path(spark, table_name), Layout(time="ts")
        )
        table_copy.append(df)
        expiry = storage.apply_retention(table_copy, as_of)
        counts_before = df.groupBy(utc_day("ts").alias("utc_day")).agg(
            count("*").alias("rows_before")
        )
        return counts_before.join(
            table_copy.read().groupBy("utc_day").count(), "utc_day", "left"
        ).select(
            lit(table_name).alias("table_name"),
            "utc_day",
            col("utc_day").isin(expiry.days).alias("expired"),
            "rows_before",
            null_to_zero("count").alias("rows_after"),
        )

    return expire_table("telemetry").unionByName(expire_table("summaries"))


def telemetry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three typical archive queries: by time range, by tag and for the most active device."""
    telemetry = load(spark, data_dir, "telemetry")
    dev_id = get_most_frequent_value(telemetry, "dev_id")
    queries = {
        "slice": filter_history(
            telemetry, datetime(2025, 3, 5, 6), datetime(2025, 3, 7, 18)
        ),
        "tag": filter_history(
            telemetry, datetime(2025, 3, 4), datetime(2025, 3, 9), tag="evt"
        ),
        "device": filter_history(
            telemetry, datetime(2025, 3, 3), datetime(2025, 3, 10), dev_id, "d"
        ),
    }
    output_cols = (
        "seq",
        "dev_id",
        "tag",
        "ts",
        "status",
        "speed",
        "pos.lat",
        "pos.lon",
    )
    results = (
        df.select(lit(name).alias("request"), *output_cols)
        for name, df in queries.items()
    )
    return reduce(DataFrame.unionByName, results)


def serve_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dashboard queries by time, device, tag and route on the stored raw and summary tables."""
    scratch_dir = new_scratch_path(spark, "history")
    messages = ingest.validate_messages(load_for_parsing(spark, data_dir, "messages"))
    raw_rows = ingest.to_raw_rows(ingest.filter_accepted(messages))
    Table(spark, f"{scratch_dir}/raw", layouts.RAW_LAYOUT).append_new(raw_rows)
    Table(spark, f"{scratch_dir}/summaries", layouts.SUMMARIES_LAYOUT).upsert(
        load(spark, data_dir, "summaries")
    )

    def query_table(table_name: str, *output_cols: str) -> DataFrame:
        table = Table.existing(spark, f"{scratch_dir}/{table_name}")
        dev_id = get_most_frequent_value(table.read(), "dev_id")
        queries = {
            "time": read_stored_history(
                table, datetime(2025, 3, 8, 12), datetime(2025, 3, 9, 9)
            ),
            "device": read_stored_history(
                table, datetime(2025, 3, 4), datetime(2025, 3, 9, 18), dev_id
            ),
            "tag": read_stored_history(table, tag="evt"),
        }
        if "route_hash" in table.layout.key:
            route_hash = get_most_frequent_value(table.read(), "route_hash")
            queries["route"] = read_stored_history(table, route_hash=route_hash)
        labelled = (
            df.selectExpr(
                f"'{table_name}' as table_name",
                f"'{query_name}' as request",
                *output_cols,
            )
            for query_name, df in queries.items()
        )
        return reduce(DataFrame.unionByName, labelled)

    raw = query_table(
        "raw", "dev_id", "ts", "'' as route_hash", "tag", "payload as raw_payload"
    )
    metrics = (f"payload.{name}" for name in ("count", "delta_sum", "max_speed"))
    summaries = query_table("summaries", "dev_id", "ts", "route_hash", "tag", *metrics)
    return raw.unionByName(summaries, allowMissingColumns=True)


def cluster_summaries(
    spark: SparkSession, data_dir: str, files: int = 256
) -> DataFrame:
    """Cluster summaries by route, tag and time, and return each one with its file number."""
    table = ClusteredTable(spark, new_scratch_path(spark, "clustered"))
    table.rewrite(load(spark, data_dir, "summaries"), CLUSTERING_COLUMNS, files)
    output_cols = (
        "dev_id",
        "ts",
        "route_hash",
        "tag",
        "payload.count",
        "payload.delta_sum",
        "file_no",
    )
    return table.read().select(*output_cols)


def locate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each summary's location and first speeding report with a shuffle-free bucketed join."""
    table_paths = new_scratch_path(spark, "raw"), new_scratch_path(spark, "summaries")
    locating.write_bucketed_tables(load(spark, data_dir, "telemetry"), *table_paths)
    return locating.locate_summaries(spark, *table_paths)
