"""Reader for the backend's JSON export of the device registry. Key material is never parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sha2,
    struct,
    unix_micros,
    when,
)

from milepost.functions.nulls import is_true, null_to_empty_string
from milepost.session import checkpoint_to_parquet
from milepost.sources import documents
from milepost.sources.json_arrays import fixed_splits, read_elements

# The device ID field is "id" in the API and "_id" in the database.
_DEVICE_SCHEMA = """
    id string, _id string, name string, device_type string, created_at string,
    status struct<
        connected boolean, last_connection string, last_disconnection string, last_ip string>"""
_DEVICE_ID_PATTERN = r'"_?id"\s*:\s*"(trk-[0-9a-f]{16})"'


def read_device_export(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with ``reason`` set to 'json' or 'no_id' if it is invalid.

    Each file contains either JSON Lines or a single JSON array; both are split across tasks.
    Missing strings become '', and status timestamps at or before the epoch (meaning never) become
    null. The result is checkpointed to the shared directory to avoid rereading the export.
    """
    with fixed_splits(spark):
        return checkpoint_to_parquet(_parse_devices(_read_documents(spark, path)))


def _parse_devices(raw_df: DataFrame) -> DataFrame:
    def get_string(name: str) -> Column:
        return documents.variant_as_string(col(f"fields.{name}"))

    def parse_status_timestamp(name: str) -> Column:
        timestamp = get_string(f"status.{name}").try_cast("timestamp")
        return when(unix_micros(timestamp) > 0, timestamp).alias(name)

    is_malformed = col("fields").isNull()
    dev_id = coalesce(get_string("id"), get_string("_id"))
    fallback_id = nullif(regexp_extract("value", _DEVICE_ID_PATTERN, 1), lit(""))
    schema = documents.strings_to_variants(_DEVICE_SCHEMA)
    return documents.with_fields(raw_df, "value", schema).select(
        when(is_malformed, "json").when(dev_id.isNull(), "no_id").alias("reason"),
        sha2("value", 256).alias("sha256"),
        when(is_malformed, fallback_id).otherwise(dev_id).alias("dev_id"),
        null_to_empty_string(get_string("name")).alias("device_name"),
        null_to_empty_string(get_string("device_type")).alias("device_type"),
        get_string("created_at").try_cast("timestamp").alias("created_at"),
        is_true("fields.status.connected").alias("connected"),
        parse_status_timestamp("last_connection"),
        parse_status_timestamp("last_disconnection"),
        null_to_empty_string(get_string("status.last_ip")).alias("last_ip"),
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one unparsed document per row from JSON Lines and JSON array files.

    A file is treated as an array if its first non-blank line starts with ``[``, unless that line
    also ends with ``]`` and more non-blank lines follow.
    """
    file_path = col("_metadata.file_path")
    line = col("value")
    lines_df = spark.read.text(path).filter(line.rlike(r"\S"))
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    opens_array = line.rlike(r"\A\s*\[")
    closes_array = line.rlike(r"\]\s*\z")
    line_flags_df = lines_df.select(
        file_path, position, opens_array, closes_array
    ).toDF("file", "place", "opens", "closes")
    is_array_sql = "min_by(opens, place) and not (min_by(closes, place) and count(*) > 1) as is_array"
    files_df = line_flags_df.groupBy("file").agg(expr(is_array_sql))
    array_files = [row.file for row in files_df.filter("is_array").collect()]
    if not array_files:
        return lines_df
    return lines_df.filter(~file_path.isin(array_files)).union(
        read_elements(spark, path, file_path.isin(array_files))
    )
