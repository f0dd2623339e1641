"""Tests for message and envelope validation and the batch ingestion jobs.

All messages, including the malformed ones, are synthetic.
"""

import json

import pytest
from milepost.operators import ingest
from milepost.operators.traffic import profile_payload_fields
from milepost.plans.catalog import load_sql_statement
from milepost.sources.inputs import load
from milepost.sources.tables import Table
from tests.rows import EPOCH, make_df, message, payload, values


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (message(0, payload(battery=3)), None),
        (message(1, "{bad", "j/data/van"), "topic"),
        (message(2, payload(), "j/data//"), None),
        (message(3, "[1]", "j/data/unknown/d"), "json"),
        (message(4, None), "json"),
        (message(5, "{}", "j/data/unknown/d"), "device"),
        (message(6, "null"), "fields"),
        (message(7, payload(speed="40")), "fields"),
        (message(8, payload(device_type=5)), "fields"),
    ]
    decoded_df = ingest.decode_messages(
        make_df(spark, "messages", [row for row, _ in cases])
    )
    assert values(decoded_df, "seq", "reason") == [
        (row["seq"], reason) for row, reason in cases
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [5, 101, 102, 103, 9_000]),
        ({"max_skew_seconds": 300}, [5, 101, 102, 103, 104]),
        ({"clock": "arrival"}, [100, 101, 102, 103, 104]),
    ],
)
def test_invalid_device_time_falls_back_to_arrival_time(spark, options, expected):
    device_times = [EPOCH + 5, float(EPOCH), str(EPOCH), EPOCH * 1000, EPOCH + 9_000]
    messages_df = make_df(
        spark,
        "messages",
        [message(n, payload(ts=t)) for n, t in enumerate(device_times)],
    )
    validated_df = ingest.validate_messages(messages_df, **options)
    assert [
        ts_unix - EPOCH for _, ts_unix in values(validated_df, "seq", "ts_unix")
    ] == expected


def test_duplicate_keys_use_last_value_even_with_wrong_type(spark):
    payloads = (
        '{"speed":40,"speed":"x","ts":5}',
        '{"speed":"x","speed":4,"ts":5,"ts":[]}',
    )
    payloads += (
        '{"speed":2,"ts":5.0}',
        '{"speed":1,"speed":3}',
        '{"speed":1e1,"ts":5,"ts":5.0}',
    )
    decoded_df = ingest.decode_messages(
        make_df(spark, "messages", map(message, range(5), payloads))
    )
    assert values(decoded_df, "seq", "speed", "restamped") == [
        (0, None, False),
        (1, 4, True),
        (2, 2, True),
        (3, 3, True),
        (4, 10, True),
    ]


def test_field_profile_uses_last_duplicate_key_and_counts_each_message_once(spark):
    text = '{"a": 1, "\\u0061": "x", "b.c": 1, "b": {"c": 2, "d": {"e": 3}}, "f": [{"g": 4}]}'
    profile_df = profile_payload_fields(make_df(spark, "messages", [message(0, text)]))
    assert values(profile_df, "path", "json_type", "n_messages") == [
        ("a", "string", 1),
        ("b", "object", 1),
        ("b.c", "number", 1),
        ("b.d", "object", 1),
        ("f", "array", 1),
    ]
