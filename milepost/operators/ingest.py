"""Transform landed device messages into raw rows, envelopes and typed reports.

Validation never drops a row. It sets ``reason`` to the first failed check, so that jobs can
retain every rejected message along with its rejection reason.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    get,
    isnull,
    json_tuple,
    lit,
    min_by,
    rtrim,
    split,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

from milepost.functions.clock import format_rfc3339
from milepost.functions.nulls import is_true, null_to_empty_string
from milepost.functions.topics import (
    DEVICE_TOPIC_FILTER,
    device_topic,
    matches_filter,
    stream_topic,
)
from milepost.functions.vehicle import UNKNOWN_DEVICE
from milepost.scale.evaluation import computed_once
from milepost.scale.joins import join_skewed
from milepost.schemas import PAYLOAD_SCHEMA
from milepost.sources import documents

# 9999-12-31 23:59:59 UTC, the latest second representable in RFC 3339.
MAX_EPOCH_SECONDS = 253_402_300_799

# Columns that must be non-null for a report to be summarized.
REQUIRED_COLUMNS = ("speed", "speed_limit", "device_type", "route_start", "route_end")

# Report columns read from the payload, and their payload field names.
_PAYLOAD_STRING_FIELDS = ("device_name", "device_type", "status")
_PAYLOAD_VALUE_FIELDS = {
    "speed": "speed",
    "speed_limit": "speed_limit",
    "speed_stats": "speed_stats",
    "instant_consumption": "instant_consumption",
    "consumption_stats": "consumption_stats",
    "delta_distance": "delta_distance",
    "pos": "position",
    "route_start": "start",
    "route_end": "end",
    "sensors": "sensors",
}


def parse_topic(messages: DataFrame) -> DataFrame:
    """Add ``dev_id`` and ``tag``. Both may be empty, and are null for non-device topics."""
    levels = when(
        matches_filter(col("topic"), DEVICE_TOPIC_FILTER), split("topic", "/")
    )
    return messages.withColumns({"dev_id": get(levels, 2), "tag": get(levels, 3)})


def validate_messages(
    messages: DataFrame,
    clock: str = "device",
    max_skew_seconds: int | None = None,
    schema: str = "ts bigint",
) -> DataFrame:
    """Add the sender, timestamp, ``fields`` parsed with ``schema`` and a rejection ``reason``.

    ``reason`` is 'topic', 'json' or null. A payload must be a JSON object or ``null``.

    When ``clock`` is "device", the payload timestamp is used if it is an in-range integer of epoch
    seconds and at most ``max_skew_seconds`` ahead of the arrival time. Otherwise, or when ``clock``
    is "arrival", the arrival time is used and the message is flagged as ``restamped``.
    """
    if clock not in ("device", "arrival"):
        raise ValueError(f"clock must be 'device' or 'arrival', not {clock!r}")
    arrival_ts = unix_seconds("ingest_ts")
    device_ts = col("fields.ts")
    use_device_ts = lit(clock == "device") & device_ts.between(0, MAX_EPOCH_SECONDS)
    if max_skew_seconds is not None:
        use_device_ts &= device_ts <= arrival_ts + max_skew_seconds
    event_ts = when(use_device_ts, device_ts).otherwise(arrival_ts)

    reason = when(col("dev_id").isNull(), "topic").when(~col("well_formed"), "json")
    return (
        parse_topic(documents.with_fields(messages, "payload", schema))
        .withColumns(
            {
                "ts_unix": event_ts,
                "restamped": ~is_true(use_device_ts),
                "reason": reason,
            }
        )
        .withColumn("ts", timestamp_seconds("ts_unix"))
        .drop("well_formed")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(col("reason").isNotNull())


def report_columns(payload_path: str) -> dict[str, Column]:
    """Return the typed report columns from the parsed struct at ``payload_path``."""
    string_columns = {
        name: documents.variant_as_string(col(f"{payload_path}.{name}"))
        for name in _PAYLOAD_STRING_FIELDS
    }
    return string_columns | {
        name: col(f"{payload_path}.{key}")
        for name, key in _PAYLOAD_VALUE_FIELDS.items()
    }


def report_rejection_reason() -> Column:
    """Return the reason a typed report cannot be summarized: 'device', 'fields' or null."""
    is_unknown_device = col("dev_id").isNull() | (col("dev_id") == UNKNOWN_DEVICE)
    has_missing_fields = reduce(or_, map(isnull, REQUIRED_COLUMNS))
    return when(is_unknown_device, "device").when(has_missing_fields, "fields")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Validate messages and parse them into typed reports.

    Messages that pass validation take their ``reason`` from :func:`report_rejection_reason`.
    """
    return (
        validate_messages(
            messages, schema=documents.strings_to_variants(PAYLOAD_SCHEMA)
        )
        .withColumns(report_columns("fields"))
        .transform(
            computed_once, "reason", coalesce("reason", report_rejection_reason())
        )
        .drop("fields")
    )


def is_ingested() -> Column:
    """Return whether a message qualifies for the raw table.

    The raw table has looser requirements than the broker or the summaries.
    """
    return col("reason").isNull() | col("reason").isin(
        "stream_topic", "device", "fields"
    )


def get_dead_letters(decoded: DataFrame, *keep: str) -> DataFrame:
    """Return messages that cannot be summarized. ``ingested`` ones still reach the raw table."""
    return filter_rejected(decoded).select(
        "seq",
        "reason",
        is_ingested().alias("ingested"),
        "topic",
        "payload",
        "ingest_ts",
        *keep,
    )


def deduplicate_per_second(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the first row per device and ``ts``. ``n_rows`` is the count before deduplication."""
    first_row = min_by(struct(*columns), struct(*order_by)).alias("first")
    return (
        df.groupBy("ts", "dev_id")
        .agg(first_row, count("*").alias("n_rows"))
        .select("dev_id", "ts", "first.*", "n_rows")
    )


def to_raw_rows(
    accepted_messages: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Build raw table rows, keeping one message per device and second regardless of tag."""
    return (
        deduplicate_per_second(
            accepted_messages, ["ts_unix", "tag", "seq", "payload"], order_by
        )
        .withColumnRenamed("n_rows", "n_messages")
        .withColumn("insertion_time", current_timestamp())
    )


def to_envelopes(accepted_messages: DataFrame) -> DataFrame:
    """Wrap each message in a JSON envelope for the window job, embedding the payload verbatim."""
    header = to_json(
        struct("ts_unix", format_rfc3339("ts_unix").alias("ts"), "dev_id", "tag")
    )
    json_prefix = rtrim(header, lit("}"))
    body = concat(json_prefix, lit(',"payloadJson":'), "payload", lit("}"))
    return accepted_messages.select(
        "seq",
        stream_topic("topic").alias("topic"),
        body.alias("body"),
        "ingest_ts",
        "dev_id",
    )


def reconcile_message_outcomes(
    raw: DataFrame, published: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Reconcile the three ingest outputs into one row per accepted message.

    ``stored`` is true if the raw table contains this exact message, and ``stored_tag`` is the tag
    stored for that device and second. ``topic_offset`` is null if the topic name was rejected.
    """
    header = json_tuple("body", "dev_id", "ts_unix").alias("dev_id", "ts_unix")
    sent = published.select("seq", "topic", "topic_offset", header)
    sent = sent.withColumn("ts_unix", col("ts_unix").cast("bigint"))
    rejected = validate_messages(quarantined.filter(col("reason") == "stream_topic"))
    rejected = rejected.select(
        "seq", stream_topic("topic").alias("topic"), "dev_id", "ts_unix"
    )
    stored = raw.selectExpr(
        "dev_id", "ts_unix", "seq as stored_seq", "tag as stored_tag"
    )
    messages = sent.unionByName(rejected, allowMissingColumns=True)
    return join_skewed(messages, stored, ["dev_id", "ts_unix"], "left").selectExpr(
        "seq",
        "dev_id",
        "ts_unix",
        "seq <=> stored_seq as stored",
        "stored_tag",
        "topic as stream_topic",
        "topic_offset",
    )


def mark_registered(
    df: DataFrame, devices: DataFrame, sender_column: str = "dev_id"
) -> DataFrame:
    """Add ``admitted`` (whether the sender is registered) and its registered ``device_type``."""
    registry = devices.select(
        col("dev_id").alias(sender_column), lit(True).alias("admitted"), "device_type"
    )
    return join_skewed(df, registry, sender_column, "left").withColumn(
        "admitted", is_true("admitted")
    )


def validate_publishes(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each HTTP publish request. The body is validated later by ingest."""
    publishes = (
        requests.filter(col("endpoint") == "publish")
        .select(
            "request_id",
            "username",
            "topic",
            "tag",
            "body",
            col("ts").alias("ingest_ts"),
        )
        .distinct()
    )
    outcome = (
        when(null_to_empty_string("username") == "", "no_username")
        .when(~col("admitted"), "unregistered")
        .when(null_to_empty_string("topic") != "data", "topic_not_allowed")
        .when(null_to_empty_string("tag") == "", "no_tag")
        .otherwise("accepted")
    )
    validated = mark_registered(publishes, devices, "username").withColumn(
        "outcome", outcome
    )
    return validated.drop("admitted", "device_type")


def publishes_to_messages(validated: DataFrame) -> DataFrame:
    """Convert accepted HTTP publishes to device messages, using the request ID as ``seq``."""
    return validated.filter(col("outcome") == "accepted").select(
        col("request_id").alias("seq"),
        device_topic("username", "tag").alias("topic"),
        null_to_empty_string("body").alias("payload"),
        "ingest_ts",
    )


def union_ingress(broker_messages: DataFrame, http_messages: DataFrame) -> DataFrame:
    """Union broker and HTTP messages. ``relayed`` distinguishes their separate ``seq`` ranges."""
    return broker_messages.withColumn("relayed", lit(False)).unionByName(
        http_messages.withColumn("relayed", lit(True))
    )
