"""Test registry, dashboard and route queries on small synthetic inputs against hand-computed results."""

import json

import pyarrow.parquet as pq
import pytest

from milepost.plans.catalog import get_named_queries
from milepost.schemas import INPUT_SCHEMAS
from tests.rows import (
    DESTINATION,
    make_arrow_table,
    timestamp_at,
    make_event,
    message,
    payload,
    make_report,
    values,
)

HOUR = 3_600


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query: str, *columns: str, **inputs: list[dict]) -> list:
        for name in INPUT_SCHEMAS:
            pq.write_table(
                make_arrow_table(name, inputs.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        result = get_named_queries()[query](spark, str(tmp_path))
        return values(result, *columns or result.columns)

    return run_query


def make_change(
    change_id: int, op: str, target_id: str | None, entity: str = "device", **fields
) -> dict:
    change_fields = {"entity": entity, "op": op, "target_id": target_id}
    return {
        "change_id": change_id,
        "ts": timestamp_at(10 * change_id),
        **change_fields,
        **fields,
    }


def summary(
    offset_s: int, route_hash: str, dev_id: str = "van", tag: str = "d", **metrics
) -> dict:
    return {
        "dev_id": dev_id,
        "ts": timestamp_at(offset_s),
        "route_hash": route_hash,
        "tag": tag,
        "payload": metrics,
    }


def test_registry_history_skips_noop_updates_and_counts_reports_per_version(answer):
    changes = [
        make_change(1, "update", "van", new_name="Ott"),
        make_change(2, "update", "van", new_kind=""),
    ]
    changes += [
        make_change(3, "delete", "van"),
        make_change(4, "update", "van", new_name="gone"),
    ]
    assert answer(
        "device_registry_history",
        devices=[{"dev_id": "van", "device_name": "Ott"}],
        registry_changes=changes,
        telemetry=[
            make_report(n, second) for n, second in enumerate([-5, 19.9, 20, 30])
        ],
    ) == [
        ("van", 1, "Ott", None, None, None, timestamp_at(20), "update", 2),
        ("van", 2, "Ott", "", 2, timestamp_at(20), timestamp_at(30), "delete", 1),
    ]


def test_route_stats_ignore_null_metrics(answer):
    rows = [
        summary(
            20, "r", count=2, delta_sum=0.5, max_speed=70, is_pirate=True, alarm=False
        ),
        summary(10, "r", count=3, max_speed=30, collision=True),
        summary(30, "R"),
    ]
    assert answer("route_stats", summaries=rows) == [
        ("van", "R", timestamp_at(30), timestamp_at(30), 1, 0, 0, None, 0, 0, 0),
        ("van", "r", timestamp_at(10), timestamp_at(20), 2, 5, 0.5, 70, 1, 0, 1),
    ]


def test_fleet_overview_uses_latest_report_and_latest_complete_position(answer):
    latest_report = make_report(
        2, 9, pos={"lat": 1.0}, speed=None, status="arrived", delta_distance=None
    )
    assert answer(
        "fleet_overview",
        devices=[{"dev_id": "van"}, {"dev_id": "bus", "device_name": "Bo"}],
        telemetry=[
            make_report(1, 9, pos=DESTINATION),
            latest_report,
            make_report(3, 1),
            make_report(4, 1, "stranger"),
        ],
        connection_events=[make_event(1, 5, "created"), make_event(2, 4, "closed")],
    ) == [
        ("bus", "Bo", False, None, None, None, None, None, 0, 0),
        (
            "van",
            None,
            True,
            timestamp_at(9),
            "arrived",
            None,
            *DESTINATION.values(),
            3,
            0.5,
        ),
    ]


def test_lookups_match_exactly_and_prefer_lowest_account_id(answer):
    changes = [
        make_change(1, "delete", "van"),
        make_change(2, "update", "Van"),
        make_change(3, "create", None),
    ]
    assert answer(
        "lookup_records",
        devices=[{"dev_id": "van", "device_type": "food"}],
        accounts=[
            {"account_id": account_id, "username": "ada"} for account_id in ("a", "B")
        ],
        registry_changes=[*changes, make_change(4, "delete", "a", "account")],
        api_requests=[{"request_id": n, "username": "ada"} for n in (1, 2)],
    ) == [
        ("account_id", "a", True, "a", "ada", None),
        ("account_name", "ada", True, "B", "ada", None),
        ("device_id", "Van", False, None, None, None),
        ("device_id", "van", True, "van", None, "food"),
    ]


def test_principal_matching_both_user_and_device_resolves_to_user(answer):
    logins = [
        {
            "request_id": n,
            "ts": timestamp_at(n),
            "endpoint": "auth/user",
            "username": username,
        }
        for n, username in enumerate(["van", "van", "bus", "Bus", None, ""])
    ]
    assert answer(
        "resolve_principals",
        api_requests=[
            *logins,
            logins[0],
            logins[2] | {"request_id": 9, "endpoint": "publish"},
        ],
        accounts=[
            {"account_id": n, "username": u} for n, u in zip("abc", ["van", "van", ""])
        ],
        devices=[{"dev_id": "van"}, {"dev_id": "bus"}],
    ) == [
        ("", "unknown", 2, timestamp_at(4), timestamp_at(5)),
        ("Bus", "unknown", 1, timestamp_at(3), timestamp_at(3)),
        ("bus", "device", 1, timestamp_at(2), timestamp_at(2)),
        ("van", "user", 2, timestamp_at(0), timestamp_at(1)),
    ]


def test_route_legs_use_latest_valid_geocode_and_keep_unresolved_waypoints(answer):
    replies = [
        {
            "lookup_id": n,
            "address": address,
            "body": json.dumps([{"lat": lat, "lon": "0"}]),
        }
        for n, (address, lat) in enumerate(
            [("a", "5"), ("a", "0"), ("b", "1"), ("b", "north")]
        )
    ]
    plans = [
        {"trip_id": 1, "waypoints": ["a", "b", "b", None]},
        {"trip_id": 2, "waypoints": ["a"]},
    ]
    columns = "leg_no", "to_address", "from_lat", "direct_km"
    assert answer(
        "route_legs", *columns, route_plans=plans, geocode_replies=replies
    ) == [
        (0, "b", 0, pytest.approx(111.195, abs=0.001)),
        (1, "b", 1, 0),
        (2, None, 1, None),
    ]


def test_stored_history_uses_half_open_time_ranges(answer):
    start = 12 * HOUR
    end = 33 * HOUR
    long_ago = -400 * HOUR
    rows = [
        summary(start, "b"),
        summary(end, "a"),
        summary(long_ago, "a", "bus", "evt"),
    ]
    messages = [
        message(1, payload(start - 1)),
        message(2, payload(end - 1), "j/data/bus/evt"),
    ]
    columns = "table_name", "request", "ts"
    assert answer(
        "serve_stored_history", *columns, summaries=rows, messages=messages
    ) == [
        *(
            ("raw", request, timestamp_at(end - 1))
            for request in ("device", "tag", "time")
        ),
        *(("summaries", "device", timestamp_at(second)) for second in (start, end)),
        *(("summaries", "route", timestamp_at(second)) for second in (long_ago, end)),
        ("summaries", "tag", timestamp_at(long_ago)),
        ("summaries", "time", timestamp_at(start)),
    ]
