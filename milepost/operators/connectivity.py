"""Connection status, sessions and uptime derived from the broker's connection event log.

Events are ordered by ``(ts, seq)``, so a late-arriving event never overrides a newer one. Events
may be missing or duplicated, so connects and disconnects are not assumed to alternate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    nullif,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from milepost.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    day_start,
    period_start,
    seconds_between,
    utc_day,
)
from milepost.functions.nulls import is_true, null_to_empty_string, null_to_zero
from milepost.functions.topics import connection_ip
from milepost.operators.history import get_max_timestamp
from milepost.scale.joins import join_skewed
from milepost.scale.timeline import (
    Timeline,
    next_row,
    last_non_null,
    previous,
    running_sum,
)
from milepost.scale.trailing import with_rolling_aggregates

CREATED = "connection.created"
CLOSED = "connection.closed"

STATUS_COLUMNS = ("connected", "last_connection", "last_disconnection", "last_ip")

# Boolean string representations accepted by the status cache.
_TRUE_STRINGS = ("1", "t", "T", "true", "TRUE", "True")
_FALSE_STRINGS = ("0", "f", "F", "false", "FALSE", "False")


def parse_events(events: DataFrame) -> DataFrame:
    """Return connect and disconnect events that have a username, with a ``connected`` flag."""
    event_type = col("routing_key")
    return events.filter(
        col("username").isNotNull() & event_type.isin(CREATED, CLOSED)
    ).select(
        "username", "ts", "seq", "conn_name", (event_type == CREATED).alias("connected")
    )


def get_device_status(events: DataFrame, ip_side: str = "right") -> DataFrame:
    """Return the latest connection status per username. Supports batch and streaming input."""
    connected = col("connected")
    return (
        parse_events(events)
        .groupBy(col("username").alias("dev_id"))
        .agg(
            max_by(struct("connected", "conn_name"), struct("ts", "seq")).alias(
                "latest"
            ),
            F.max(when(connected, col("ts"))).alias("last_connection"),
            F.max(when(~connected, col("ts"))).alias("last_disconnection"),
        )
        .select(
            "dev_id",
            "latest.connected",
            "last_connection",
            "last_disconnection",
            connection_ip("latest.conn_name", ip_side).alias("last_ip"),
        )
    )


def join_device_status(devices: DataFrame, status: DataFrame) -> DataFrame:
    """Left join registered devices to their status. Unmatched devices default to disconnected."""
    return devices.join(status, "dev_id", "left").withColumns(
        {"connected": is_true("connected"), "last_ip": null_to_empty_string("last_ip")}
    )


def build_nested_listing(devices: DataFrame, status: DataFrame) -> DataFrame:
    """Apply :func:`join_device_status` and nest the status in a struct, as in the JSON listing."""
    status_struct = struct(*STATUS_COLUMNS).alias("status")
    return join_device_status(devices, status).select(*devices.columns, status_struct)


def status_to_maps(status: DataFrame) -> DataFrame:
    """Serialize each status to a string map column, ``fields``. Null timestamps become '0'."""
    values = (
        col("connected"),
        null_to_zero(unix_seconds("last_connection")),
        null_to_zero(unix_seconds("last_disconnection")),
        col("last_ip"),
    )
    string_values = array(*(value.cast("string") for value in values))
    fields = map_from_arrays(lit(list(STATUS_COLUMNS)), string_values)
    return status.select("dev_id", fields.alias("fields"))


def maps_to_status(status_maps: DataFrame) -> DataFrame:
    """Deserialize the output of :func:`status_to_maps`.

    If the flag or either timestamp cannot be parsed, all status columns in that row are null.
    """

    def get_field(name: str) -> Column:
        return try_element_at("fields", lit(name))

    def parse_epoch(name: str) -> Column:
        return when(
            get_field(name).rlike(r"\A[+-]?\d{1,12}\z"),
            get_field(name).try_cast("bigint"),
        )

    raw_flag = get_field("connected")
    connected = when(raw_flag.isin(*_TRUE_STRINGS), True).when(
        raw_flag.isin(*_FALSE_STRINGS), False
    )
    epochs = [parse_epoch("last_connection"), parse_epoch("last_disconnection")]
    is_valid = connected.isNotNull() & epochs[0].isNotNull() & epochs[1].isNotNull()
    timestamps = (timestamp_seconds(nullif(epoch, lit(0))) for epoch in epochs)
    values = (connected, *timestamps, null_to_empty_string(get_field("last_ip")))
    return status_maps.select(
        "dev_id",
        *(
            when(is_valid, value).alias(name)
            for name, value in zip(STATUS_COLUMNS, values)
        )
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Sessionize events into one row per connection, from first connect to next disconnect."""
    parsed_events, timeline = _build_connection_timeline(events)
    connected = col("connected")
    was_connected = is_true("before.connected")
    session_events = timeline.scan(parsed_events, before=previous("connected")).filter(
        connected | was_connected
    )
    closed_at = F.min(when(~connected, col("ts")))
    return (
        timeline.runs(session_events, starts=~was_connected)
        .groupBy(
            col("run.seq").alias("open_seq"),
            "username",
            col("run.ts").alias("opened_at"),
        )
        .agg(
            closed_at.alias("closed_at"),
            seconds_between(F.min("ts"), closed_at).alias("duration_s"),
            count_if(connected).alias("n_connects"),
        )
    )


def daily_uptime(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute seconds online per registered device and UTC day.

    Connections that are still open are counted up to the latest timestamp in the log.
    """
    max_ts = get_max_timestamp(events, "ts")
    parsed_events, timeline = _build_connection_timeline(events)
    device_events = join_skewed(
        parsed_events, devices.selectExpr("dev_id as username"), "username", "semi"
    )
    interval_end = when(col("connected"), coalesce("next.ts", max_ts)).otherwise(
        col("ts")
    )
    day = col("utc_day")
    online_from = unix_micros(greatest("ts", day_start(day)))
    online_until = unix_micros(least("until", day_start(day + 1)))
    days = sequence(unix_date(utc_day("ts")), unix_date(utc_day("until")))
    return (
        timeline.scan(device_events, next=next_row("ts"))
        .withColumn("until", interval_end)
        .withColumn("utc_day", explode(days))
        .withColumn("utc_day", date_from_unix_date(day))
        .groupBy(col("username").alias("dev_id"), "utc_day")
        .agg(
            (F.sum(online_until - online_from) / MICROS_PER_SECOND).alias("online_s"),
            count_if(~col("connected")).alias("n_disconnects"),
        )
        .filter("online_s > 0")
    )


def count_online_clients(events: DataFrame) -> DataFrame:
    """Count online clients for each minute that has at least one connection event."""
    parsed_events, timeline = _build_connection_timeline(events)
    delta = col("connected").cast("int") - is_true("before.connected").cast("int")
    deltas = timeline.scan(parsed_events, before=previous("connected")).withColumn(
        "change", delta
    )
    global_timeline = Timeline(parsed_events, [], ["ts", "seq"])
    return (
        global_timeline.scan(deltas, online=running_sum(col("change")))
        .groupBy(period_start("ts", SECONDS_PER_MINUTE).alias("minute_start"))
        .agg(
            count_if(col("change") > 0).alias("came_online"),
            count_if(col("change") < 0).alias("went_offline"),
            max_by("online", struct("ts", "seq")).alias("online_at_end"),
            F.max("online").alias("peak_online"),
        )
    )


def detect_flapping(
    events: DataFrame, window_seconds: int = 300, min_burst: int = 3
) -> DataFrame:
    """Find clients that disconnect at least ``min_burst`` times within ``window_seconds``."""
    disconnects = (
        parse_events(events).filter("not connected").groupBy("username", "ts").count()
    )
    peak_sort_key = struct(-col("burst"), "ts")
    return (
        with_rolling_aggregates(
            disconnects, "username", window_seconds, burst=(F.sum, "count")
        )
        .groupBy("username")
        .agg(
            F.max("burst").alias("peak_burst"),
            min_by("ts", peak_sort_key).alias("peak_at"),
            F.sum("count").alias("n_disconnects"),
        )
        .filter(col("peak_burst") >= min_burst)
    )


def with_connection_state(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``online`` to each report: the device's state as of ``ts``, or null if no event yet.

    Reports and events are unioned into one timeline per device, so the as-of join takes a
    single scan regardless of how old the matching event is.
    """
    parsed_events = parse_events(events).selectExpr(
        "username as dev_id", "ts", "seq", "connected"
    )
    combined_df = reports.unionByName(
        parsed_events, allowMissingColumns=True
    ).withColumn("is_report", col("connected").isNull())
    timeline = Timeline(combined_df, ["dev_id"], ["ts", "is_report", "seq"])
    filled_df = timeline.scan(combined_df, online=last_non_null(col("connected")))
    return filled_df.filter("is_report").select(*reports.columns, "online")


def summarize_offline_reports(telemetry: DataFrame, events: DataFrame) -> DataFrame:
    """Compute per-device report counts by connection state and the max offline ingestion delay."""
    reports = telemetry.select("dev_id", "ts", "seq", "ingest_ts")
    online = col("online")
    return (
        with_connection_state(reports, events)
        .groupBy("dev_id")
        .agg(
            count_if(online).alias("n_online"),
            count_if(~online).alias("n_offline"),
            count_if(online.isNull()).alias("n_unseen"),
            F.max(when(~online, seconds_between("ts", "ingest_ts"))).alias(
                "max_offline_wait_s"
            ),
        )
    )


def _build_connection_timeline(events: DataFrame) -> tuple[DataFrame, Timeline]:
    parsed_events = parse_events(events).drop("conn_name")
    return parsed_events, Timeline(parsed_events, ["username"], ["ts", "seq"])
