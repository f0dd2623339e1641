"""Boundary tests for episodes, uptime and peer comparisons, with hand-computed expected values."""

from datetime import date

import pytest

from milepost.operators import connectivity, dashboards, episodes, places
from tests.rows import ORIGIN, timestamp_at, make_event, make_df, make_report, values

DAY = 86_400
DEGREES_PER_METRE = 1 / 111_195


def test_uptime_is_split_at_midnight_and_ends_at_last_event(spark):
    events = [make_event(1, DAY - 10, "created"), make_event(2, DAY - 4, "created")]
    events += [
        make_event(3, 2 * DAY + 5, "closed"),
        make_event(4, 2 * DAY + 6, "closed"),
    ]
    events += [
        make_event(5, 3 * DAY, "created", "bus"),
        make_event(6, 3 * DAY + 7, "blocked", "stranger"),
    ]
    events += [make_event(7, 0, "created", "car"), make_event(8, 0, "closed", "car")]
    devices = make_df(
        spark, "devices", [{"dev_id": dev_id} for dev_id in ("van", "bus", "car")]
    )
    uptime = connectivity.daily_uptime(
        make_df(spark, "connection_events", events), devices
    )
    assert values(uptime, "dev_id", "utc_day", "online_s", "n_disconnects") == [
        ("bus", date(2025, 3, 11), 7, 0),
        ("van", date(2025, 3, 8), 10, 0),
        ("van", date(2025, 3, 9), DAY, 0),
        ("van", date(2025, 3, 10), 5, 2),
    ]


def test_device_status_breaks_timestamp_ties_by_arrival_order(spark):
    events = [
        make_event(2, 9, "created", conn_name="a:1 -> b:2"),
        make_event(1, 9, "closed"),
    ]
    status = connectivity.get_device_status(make_df(spark, "connection_events", events))
    assert values(status, *connectivity.STATUS_COLUMNS) == [
        (True, timestamp_at(9), timestamp_at(9), "b")
    ]


def test_hatch_stays_open_across_gaps_and_null_flags(spark):
    readings = [
        (0, True, 0),
        (1, None, 9),
        (9_000, True, 0),
        (9_001, False, 9),
        (9_002, True, 1),
    ]
    rows = [
        make_report(
            seq,
            second,
            device_type="food",
            speed=speed,
            sensors={"rear_hatch_open": is_open},
        )
        for seq, (second, is_open, speed) in enumerate(readings)
    ]
    openings = episodes.detect_hatch_openings(make_df(spark, "telemetry", rows))
    assert values(openings, "hatch", "opened_at", "closed_at", "moved") == [
        ("rear", timestamp_at(0), timestamp_at(9_001), False),
        ("rear", timestamp_at(9_002), None, True),
    ]


def test_incident_60s_gap_and_30s_lookback_are_inclusive(spark):
    alarm = {"device_type": "valuable", "sensors": {"alarm": True}, "speed": 99}
    rows = [make_report(1, 69, speed=90), make_report(2, 70, speed=60)]
    rows += [make_report(second, second, **alarm) for second in (100, 160, 221)]
    incidents = episodes.cargo_incidents(make_df(spark, "telemetry", rows))
    assert values(incidents, "started_at", "ended_at", "n_reports", "speed_before") == [
        (timestamp_at(100), timestamp_at(160), 2, 60),
        (timestamp_at(221), timestamp_at(221), 1, None),
    ]


def test_visit_ends_on_long_gap_or_geofence_exit(spark):
    track = [(0, 49), (600, 0), (1_201, 0), (1_202, 51), (1_203, 0)]
    rows = [
        make_report(
            second,
            second,
            pos={**ORIGIN, "lat": ORIGIN["lat"] + north_m * DEGREES_PER_METRE},
        )
        for second, north_m in track
    ]
    schema = "address string, place struct<lat double, lon double>"
    sites = make_df(
        spark, schema, [{"address": address, "place": ORIGIN} for address in ("b", "a")]
    )
    visits = places.site_visits(make_df(spark, "telemetry", rows), sites)
    expected = [(0, "a", 2), (1_201, "a", 1), (1_203, "a", 1)]
    assert values(visits, "first_seq", "address", "n_reports") == expected


def test_peer_consumption_keeps_precision_when_one_vehicle_dominates_distance(spark):
    usage_by_device = {"van": (1e9, 8.0), "bus": (1e-8, 5.1)}
    rows = [
        {
            "dev_id": dev_id,
            "route_hash": "r",
            "payload": {"delta_sum": km, "avg_consumption": consumption},
        }
        for dev_id, (km, consumption) in usage_by_device.items()
    ]
    devices = make_df(
        spark,
        "devices",
        [{"dev_id": dev_id, "device_type": "food"} for dev_id in usage_by_device],
    )
    comparison = dashboards.consumption_vs_peers(
        make_df(spark, "summaries", rows), devices
    )
    assert values(comparison, "peer_consumption") == pytest.approx(
        [5.1, 8.0], rel=1e-12
    )
