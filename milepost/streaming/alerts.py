"""Streaming alerts for speeding, cargo events, vehicles that stop reporting, and tampering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    sequence,
    session_window,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    floor_epoch,
    add_seconds,
    seconds_between,
)
from milepost.functions.vehicle import ARRIVED, is_speeding, sensor_reading
from milepost.operators.connectivity import CLOSED
from milepost.scale.throttle import throttle
from milepost.scale.timeline import Timeline
from milepost.session import settings
from milepost.sources.footprint import SLOT_SECONDS
from milepost.sources.layouts import Layout
from milepost.sources.tables import Table
from milepost.streaming.carryover import get_latest_per_key, start_with_carryover
from milepost.streaming.closing import Clock, FinalizationRule, start_finalizing
from milepost.streaming.runtime import Run, append_to, start


def start_alerts(
    reports: DataFrame, path: str, run: Run, quiet_seconds: int = 60
) -> StreamingQuery:
    """Emit speeding, alarm and collision alerts, numbered per vehicle and kind.

    After an alert, triggers for the same vehicle and kind are suppressed for ``quiet_seconds`` of
    ingestion time. Suppressed triggers do not extend the cooldown. Reports must arrive in ``seq``
    order.
    """
    rules = {
        "speeding": is_speeding(),
        "alarm": sensor_reading("alarm"),
        "collision": sensor_reading("collision"),
    }
    alert_kinds = array_compact(
        array(*(when(rule, kind) for kind, rule in rules.items()))
    )
    triggers_df = reports.select(
        "seq",
        explode(alert_kinds).alias("kind"),
        "dev_id",
        "ts",
        "ingest_ts",
        lit(1).cast("bigint").alias("alert_no"),
    )
    key_cols = ["dev_id", "kind"]

    def generate_alerts(batch_df: DataFrame) -> DataFrame:
        timeline = Timeline(batch_df, key_cols, ["seq"])
        throttled_df = throttle(
            timeline,
            batch_df,
            "ingest_ts",
            quiet_seconds * MICROS_PER_SECOND - 1,
            lit(False),
        )
        # Even a hot key has at most one alert per cooldown period. The alert carried over from
        # state sorts first and seeds the running count.
        running_window = Window.partitionBy(*key_cols).orderBy("seq")
        return throttled_df.filter("passes").withColumn(
            "alert_no", F.sum("alert_no").over(running_window)
        )

    target = Table(reports.sparkSession, path, Layout(time="ingest_ts"))
    return start_with_carryover(
        triggers_df,
        target,
        run,
        generate_alerts,
        carry=lambda alerts_df: get_latest_per_key(alerts_df, *key_cols),
    )


def start_silence_alerts(
    reports: DataFrame,
    path: str,
    run: Run,
    silence_seconds: int = 120,
    lateness_seconds: int = 0,
    late_path: str | None = None,
) -> StreamingQuery:
    """Alert when a vehicle that has not arrived sends no reports for over ``silence_seconds``.

    The watermark follows ingestion time across the whole fleet, so an alert does not wait for the
    silent vehicle's next report. Reports more than ``lateness_seconds`` behind the fleet go to
    ``late_path``. End of input does not count as silence, so this job is never drained.
    """

    def split_timed_out(
        buffered_df: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame]:
        sessions_df = (
            buffered_df.groupBy(
                "dev_id", session_window("ingest_ts", f"{silence_seconds} seconds")
            )
            .agg(F.max(struct("ingest_ts", "seq", "status")).alias("last"))
            .select(
                "last.seq",
                "dev_id",
                col("last.status").alias("last_status"),
                col("last.ingest_ts").alias("last_heard"),
                add_seconds("last.ingest_ts", silence_seconds).alias("alert_at"),
            )
        )
        is_silent = (col("alert_at") < watermark) & ~col("last_status").eqNullSafe(
            ARRIVED
        )
        is_recent = add_seconds("ingest_ts", silence_seconds) >= watermark
        return sessions_df.filter(is_silent), buffered_df.filter(is_recent)

    rule = FinalizationRule(
        lambda watermark: col("ingest_ts") < watermark,
        lambda df: df.select("dev_id", "ingest_ts", "seq", "status"),
        split_timed_out,
    )
    table = Table(reports.sparkSession, path, Layout(time="alert_at"))
    # Merge sessions before the shuffle so that a high-volume device does not overload one task.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with settings(reports.sparkSession, local_merge_conf):
        return start_finalizing(
            reports, table, late_path, run, rule, Clock(lateness_seconds)
        ).query


def start_tamper_watch(
    reports: DataFrame,
    events: DataFrame,
    path: str,
    run: Run,
    within_seconds: int = 60,
    max_skew_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Join each cargo alarm to its device's disconnects in the next ``within_seconds``.

    Alarms with clock skew above ``max_skew_seconds`` are ignored. Either side may arrive first,
    with unbounded delay: both are stored in an hourly table, ``<checkpoint>/seen``, from which each
    batch reads only the time ranges around its own rows.
    """
    spark = reports.sparkSession
    target = Table(spark, path, Layout(time="alarm_at"))
    history_table = Table(
        spark, f"{run.checkpoint}/seen", Layout(time="ts", hourly=True)
    )
    has_valid_ts = F.abs(seconds_between("ingest_ts", "ts")) <= max_skew_seconds
    alarms_df = reports.filter(sensor_reading("alarm") & has_valid_ts).select(
        "seq", "dev_id", "ts", lit(True)
    )
    disconnects_df = events.filter(col("routing_key") == CLOSED)
    signals_df = alarms_df.union(
        disconnects_df.select("seq", "username", "ts", lit(False))
    )

    def find_new_matches(batch_df: DataFrame) -> DataFrame:
        candidates_df = batch_df.withColumn("is_new", lit(True))
        if history_table.exists():
            num_slots = -(-within_seconds // SLOT_SECONDS)
            slot_offset = explode(sequence(lit(-num_slots), lit(num_slots))).alias(
                "shift"
            )
            shifted_ts = timestamp_seconds(
                unix_seconds("ts") + col("shift") * SLOT_SECONDS
            )
            history_df = history_table.near(
                batch_df.select("ts", slot_offset).select(shifted_ts.alias("ts"))
            )
            candidates_df = candidates_df.union(
                history_df.select(*batch_df.columns, lit(False))
            )
        return _join_tamper_signals(candidates_df, within_seconds)

    outputs = append_to(target, find_new_matches), append_to(history_table)
    return start(signals_df.toDF("seq", "dev_id", "ts", "is_alarm"), run, *outputs)


def _join_tamper_signals(signals_df: DataFrame, within_seconds: int) -> DataFrame:
    """Range-join alarms to subsequent disconnects, keeping pairs where either side is new.

    Including the time slot in the join key avoids a cross product of all alarms and events of a
    high-volume device.
    """
    slot = floor_epoch("ts", within_seconds)
    alarms_df = signals_df.filter("is_alarm").select(
        "dev_id",
        explode(array(slot, slot + within_seconds)).alias("slot"),
        struct("seq", "ts", "is_new").alias("alarm"),
    )
    return (
        alarms_df.join(
            signals_df.filter("not is_alarm").withColumn("slot", slot),
            ["dev_id", "slot"],
        )
        .filter(seconds_between("alarm.ts", "ts").between(0, within_seconds))
        .filter("alarm.is_new or is_new")
        .select("alarm.seq", "seq", "dev_id", "alarm.ts", "ts")
        .toDF("alarm_seq", "event_seq", "dev_id", "alarm_at", "disconnected_at")
    )
