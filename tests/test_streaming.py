"""Restart and crash recovery tests for streaming jobs. Each job restarts after every input batch.

All messages, including malformed ones, are synthetic.
"""

import json
from contextlib import suppress
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from milepost.plans.catalog import load_sql_statement
from milepost.sources.tables import Table
from milepost.streaming import alerts, status, thinning
from milepost.streaming.replay import ReplayInput, rebuild
from milepost.streaming.runtime import retry_on_startup_timeout, finish
from tests.compare import assert_same, run_sql
from tests.rows import (
    timestamp_at,
    make_event,
    make_df,
    payload,
    make_report,
    values,
)


def test_fleet_snapshot_handles_crash_and_late_report(site):
    def start_query():
        return status.start_fleet_snapshot(site.follow(), site.path(), site.run)

    site.deliver(start_query, make_report(1, 10, speed=70), make_report(2, 0, "bus"))
    site.deliver_and_crash(start_query, "table", False, make_report(3, 5))
    assert site.stored("dev_id", "speed", "n_reports") == [
        ("bus", 40, 1),
        ("van", 70, 2),
    ]


def test_device_listing_updates_from_both_streams_across_crash(spark, site):
    def start_query():
        streams = site.follow("registry_changes"), site.follow("connection_events")
        seed_df = make_df(spark, "devices", [{"dev_id": "van"}, {"dev_id": "bus"}])
        table_paths = site.path("registry"), site.path("status")
        return status.start_device_listing(
            *streams, site.path(), site.run, seed_df, *table_paths
        )

    site.deliver(start_query, make_event(1, 5, "created"), name="connection_events")
    assert site.stored("dev_id", "status.connected") == [("bus", False), ("van", True)]
    changes = [
        {
            "change_id": 1,
            "entity": "device",
            "op": "update",
            "target_id": "van",
            "new_name": "Ott",
        },
        {"change_id": 2, "entity": "device", "op": "delete", "target_id": "bus"},
    ]
    site.deliver_and_crash(
        start_query, "registry", True, *changes, name="registry_changes"
    )
    assert site.stored("device_name", "status.last_connection") == [
        ("Ott", timestamp_at(5))
    ]


def test_late_event_does_not_overwrite_newer_status(site):
    def start_query():
        return status.start_connectivity(
            site.follow("connection_events"), site.path(), site.run
        )

    site.deliver(start_query, make_event(1, 200, "created"), name="connection_events")
    site.deliver_and_crash(
        start_query,
        "table",
        True,
        make_event(2, 160, "closed"),
        name="connection_events",
    )
    site.deliver(start_query, make_event(3, 100, "created"), name="connection_events")
    assert site.stored("connected", "last_connection", "last_disconnection") == [
        (True, timestamp_at(200), timestamp_at(160))
    ]


@pytest.mark.parametrize("published", [False, True])
def test_alert_cooldown_and_numbering_persist_across_crash(site, published):
    def start_query():
        return alerts.start_alerts(site.follow(), site.path(), site.run)

    def make_speeding_reports(*seconds):
        return [make_report(int(second), second, speed=99) for second in seconds]

    site.deliver(start_query, *make_speeding_reports(0, 30))
    site.deliver_and_crash(
        start_query, "carryover", published, *make_speeding_reports(59.999, 60)
    )
    site.deliver(start_query, *make_speeding_reports(119, 121))
    assert site.stored("seq", "alert_no") == [(0, 1), (60, 2), (121, 3)]


def test_thinning_buffers_pending_reports_across_batches(site):
    def start_query():
        return thinning.start_thinning(site.follow(), site.path(), site.run)

    rows = [
        make_report(seq, second)
        for seq, second in enumerate([0, 1.5, 2, 2.5, 4, 4.6, 5])
    ]
    for batch in (rows[:2], rows[2:3], rows[3:]):
        site.deliver(start_query, *batch)
    assert site.stored("seq", "n_merged", "delta_distance") == [
        (0, 1, 0.25),
        (3, 3, 0.75),
        (5, 2, 0.5),
    ]


def test_silence_alert_fires_when_other_devices_advance_event_time(site):
    def start_query():
        return alerts.start_silence_alerts(site.follow(), site.path(), site.run)

    site.deliver(
        start_query,
        make_report(1, 0),
        make_report(2, 0, "car", status="arrived"),
        make_report(3, 120, "bus"),
    )
    assert site.stored("seq") == []
    site.deliver(start_query, make_report(4, 121, "bus"))
    assert site.stored("dev_id", "alert_at") == [("van", timestamp_at(120))]


def test_alarm_and_disconnect_join_in_either_arrival_order(site):
    def start_query():
        streams = site.follow(), site.follow("connection_events")
        return alerts.start_tamper_watch(*streams, site.path(), site.run)

    def make_alarm(seq, second):
        alarm_fields = {"device_type": "valuable", "sensors": {"alarm": True}}
        return make_report(
            seq, second, ingest_ts=timestamp_at(second + 40_000), **alarm_fields
        )

    site.deliver(
        start_query,
        make_event(1, 90, "closed"),
        make_event(2, 10**7, "closed"),
        name="connection_events",
    )
    site.deliver(
        start_query,
        make_alarm(10, 29),
        make_alarm(11, 30),
        make_alarm(12, -1),
        make_alarm(13, 10**7 + 1),
    )
    site.deliver_and_crash(
        start_query,
        "seen",
        False,
        make_event(3, 59, "closed"),
        name="connection_events",
    )
    assert site.stored("alarm_seq", "event_seq") == [(10, 3), (11, 1), (11, 3), (12, 3)]


@pytest.mark.parametrize("batches", [1, 5])
def test_thinning_is_independent_of_batch_count(spark, odd_fleet, batches):
    replay_input = ReplayInput(spark, odd_fleet, "telemetry", order=col("seq"))
    thinned_df = rebuild(thinning.start_thinning, replay_input, min_batches=batches)
    assert_same(
        thinned_df, run_sql(odd_fleet, load_sql_statement("stream_thin_reports"))
    )


@pytest.mark.parametrize(
    "error", ["Python worker failed to connect back.", "disk full"]
)
def test_retries_only_on_startup_timeout(error):
    job = Mock(side_effect=[StreamingQueryException(error), None])
    with suppress(StreamingQueryException):
        retry_on_startup_timeout(job)
    assert job.call_count == (1 if error == "disk full" else 2)
