"""Tests for column expressions against hand-computed values."""

import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    sha2,
    substring,
    timestamp_micros,
    timestamp_seconds,
)

from milepost.functions import clock, geo, topics, vehicle
from milepost.sources import documents
from tests.rows import ROUTE_HASH


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(*columns):
        return list(spark.range(1).select(*columns).first())

    return evaluate_columns


def place(lat, lon):
    return geo.point(lit(lat).cast("double"), lit(lon).cast("double"))


def test_route_hash_is_directional_and_treats_null_coordinates_as_zero(evaluate):
    origin = place(43.7167, 10.4)
    destination = place(43.843, 10.5027)
    forward, reverse = evaluate(
        geo.route_hash(origin, destination), geo.route_hash(destination, origin)
    )
    assert forward == ROUTE_HASH != reverse
    expected = substring(sha2(lit("44.0,0.0;1.0E-4,-1.0E7"), 256), 1, 16)
    assert evaluate(geo.route_hash(place(44, None), place(1e-4, -1e7)) == expected) == [
        True
    ]


def test_great_circle_distances(evaluate):
    distances = evaluate(
        geo.haversine_km(place(43.7167, 10.4), place(43.843, 10.5027)),
        geo.haversine_km(place(0, 0), place(0, 1)),
        geo.haversine_km(place(0, 179.5), place(0, -179.5)),
        geo.haversine_km(place(12, 30), place(-12, -150)),
        geo.haversine_km(place(None, 0), place(0, 1)),
    )
    assert distances == pytest.approx(
        [16.285358, 111.194927, 111.194927, 20015.0868, None]
    )


def test_parse_degrees_accepts_only_finite_decimals(evaluate):
    cases = {
        " -1.5e1 ": -15.0,
        ".5": 0.5,
        "1d": None,
        "NaN": None,
        "1e999": None,
        "1\n": None,
    }
    assert evaluate(*(geo.parse_degrees(lit(text)) for text in cases)) == list(
        cases.values()
    )


def test_consumption_by_speed_type_and_motion(evaluate):
    cases = {
        (50.0, "private_transport", "driving"): 6.214,
        (80.0, "private_transport", "driving"): 5.75875,
        (100.0, "valuable", "driving"): 8.739533,
        (50.0, "private_transport", "slowing"): 3.107,
        (50.0, "food", "arrived"): 0,
        (50.0, "other", "driving"): 0,
        (0.0, "food", "stopped"): 0,
    }
    estimates = evaluate(*(vehicle.consumption(*map(lit, case)) for case in cases))
    assert estimates == pytest.approx(list(cases.values()))


def test_segment_speed_is_zero_for_zero_duration(evaluate):
    speeds = (
        vehicle.segment_speed(lit(500.0), lit(seconds)) for seconds in (36.0, 0.0)
    )
    assert evaluate(*speeds) == pytest.approx([50, 0])


@pytest.mark.parametrize(
    ("topic_filter", "received", "missed"),
    [
        (
            "j/data/+/+",
            ["j/data/a/d", "j/data//", "j/data/a\nb/d"],
            ["j/data/a", "j/data/a/d/"],
        ),
        ("j/data/#", ["j/data", "j/data/", "j/data/a/b/c"], ["j/database", "J/data"]),
        ("#", ["", "a/b"], ["$SYS/load"]),
        ("$SYS/+", ["$SYS/load"], ["SYS/load"]),
        ("a.b/d", ["a.b/d"], ["axb/d", "a.b/d\n"]),
    ],
)
def test_wildcard_subscriptions(evaluate, topic_filter, received, missed):
    matches = evaluate(
        *(topics.matches_filter(lit(t), topic_filter) for t in received + missed)
    )
    assert matches == [True] * len(received) + [False] * len(missed)


def test_multi_level_wildcard_must_come_last(spark):
    with pytest.raises(ValueError, match="last level"):
        topics.matches_filter(lit("a/b"), "#/b")


def test_connection_ip(evaluate):
    conn_name = lit("10.0.0.5:4321 -> 10.0.0.1:1883")
    assert evaluate(
        topics.connection_ip(conn_name),
        topics.connection_ip(conn_name, "left"),
        topics.connection_ip(lit("[::1]:1 -> [2001:db8::1]:2")),
        topics.connection_ip(lit("x")),
        topics.connection_ip(lit(None)),
    ) == ["10.0.0.1", "10.0.0.5", "[2001", "", ""]


def test_clock_functions_use_utc_during_session_timezone_dst_gap(evaluate):
    epoch = lit(1741487400)
    timestamp = timestamp_seconds(epoch)
    assert evaluate(
        clock.format_rfc3339(epoch),
        clock.utc_day(timestamp),
        clock.hour_of_day(timestamp),
    ) == [
        "2025-03-09T02:30:00Z",
        date(2025, 3, 9),
        2,
    ]
    assert evaluate(
        clock.format_rfc3339(lit(253402300799)),
        clock.window_end(timestamp_micros(lit(-1)), 10),
    ) == ["9999-12-31T23:59:59Z", 0]


def test_two_decimals(evaluate):
    cases = {
        0.125: "0.13",
        1.005: "1.01",
        -2.675: "-2.68",
        -0.001: "0.00",
        50.0: "50.00",
    }
    cases[1e40] = f"{10**40}.00"
    assert evaluate(*(documents.two_decimals(lit(n)) for n in cases)) == list(
        cases.values()
    )


# Synthetic malformed JSON that a parser might accept if it is lenient or wraps its input.
MALFORMED_JSON = [
    "",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"b": [1 2], "a": 1}',
    '{"b": "raw\ttab"}',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    '{"a": 1}]}',
    '{}],"items":[{},{}',
    "null null",
]


def test_both_parsers_accept_exactly_one_json_value(spark):
    objects = [
        ' {"a": 1} ',
        '{"a": 0, "a": 2}',
        '{"a": "3", "_seal": "x", "_doubt": 1}',
    ]
    raw_df = spark.createDataFrame(
        [(t,) for t in [*objects, "null", "[]", *MALFORMED_JSON]], "t string"
    )
    valid_df = documents.with_document(raw_df, "t").filter("doc is not null")
    assert {row.t for row in valid_df.select("t").collect()} == {*objects, "null", "[]"}
    typed_df = documents.with_fields(raw_df, "t", "a double").filter("well_formed")
    expected = dict(zip([*objects, "null"], [1.0, 2.0, None, None]))
    assert dict(typed_df.select("t", "fields.a").collect()) == expected


def test_blank_json_values_preserves_keys_and_syntax_errors(evaluate):
    edge_case = json.dumps(
        {":5,": 'k":7,', ":": "x", "n": -1.25, "s": "on"}, separators=(",", ":")
    )
    malformed = '{"a":01,"b":1.,"c":"\t"}'
    assert evaluate(
        *(documents.blank_json_values(lit(text)) for text in (edge_case, malformed))
    ) == [
        edge_case.replace("-1.25", "0").replace("on", ""),
        malformed,
    ]


def test_parsing_fuzzed_json_matches_strict_parser(spark):
    rng = random.Random(0)
    # Synthetic document that the loop below deliberately corrupts.
    valid_json = '{"a":1.5,"o":{"b":-20,"x":[1,{"y":null}]},"s":"v\\n","skipped":{"k":"w","t":true}}'
    texts = set()
    for _ in range(20_000):
        chars = list(valid_json)
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randrange(3)] = rng.choice(
                ["", *"{}[]\":,\\ \t0e.-+/'"]
            )
        texts.add("".join(chars))

    def parse_strict(text: str) -> tuple:
        try:
            document = json.loads(text, parse_int=float)
        except ValueError:
            return text, False, False, None, None
        nested = document.get("o")
        label = document.get("s")
        number = nested.get("b") if isinstance(nested, dict) else None
        value_type_pairs = zip((number, label), (float, str))
        return (
            text,
            True,
            True,
            *(v if isinstance(v, dtype) else None for v, dtype in value_type_pairs),
        )

    df = spark.createDataFrame(zip(texts), "t string")
    df = documents.with_fields(df, "t", "a double, o struct<b double>, s variant")
    df = documents.with_document(
        df.withColumn("blank", documents.blank_json_values("t")), "blank"
    )
    parsed_df = df.select(
        "t",
        "well_formed",
        isnotnull("doc"),
        "fields.o.b",
        documents.variant_as_string(col("fields.s")),
    )
    assert set(map(tuple, parsed_df.collect())) == set(map(parse_strict, texts))


def test_duplicate_keys_use_last_value_at_every_depth(spark):
    rng = random.Random(1)
    field_types = {"n": float, "i": int, "f": bool, "o": {"n": float, "f": bool}}

    def generate_object(depth: int) -> str:
        def generate_value() -> str:
            literals = ["1", "-2.5", "3.0", "4e1", "true", "null", '"5"', "[6]"]
            return (
                generate_object(depth - 1)
                if depth and rng.random() < 0.3
                else rng.choice(literals)
            )

        return (
            "{"
            + ",".join(
                f'"{key}":{generate_value()}'
                for key in rng.choices([*field_types], k=6)
            )
            + "}"
        )

    def conform_to_type(value, dtype):
        if isinstance(dtype, dict):
            members = isinstance(value, dict) and [
                conform_to_type(value.get(k), dtype[k]) for k in dtype
            ]
            return tuple(members) if members else None
        return (
            value
            if type(value) is dtype or (type(value), dtype) == (int, float)
            else None
        )

    texts = {generate_object(1) for _ in range(3_000)}
    schema = "n double, i bigint, f boolean, o struct<n double, f boolean>"
    parsed_df = documents.with_fields(
        spark.createDataFrame(zip(texts), "t string"), "t", schema
    )
    actual = {
        text: tuple(fields)[: len(field_types)]
        for text, fields in parsed_df["t", "fields"].collect()
    }
    assert actual == {
        text: conform_to_type(json.loads(text), field_types) for text in texts
    }


def test_duplicate_keys_use_last_value_inside_arrays(spark):
    raw_df = spark.createDataFrame(
        [('{"l": [{"n": 1}, {"n": 2, "n": "x"}, {"n": 3}]}',)], "t string"
    )
    parsed_df = documents.with_fields(raw_df, "t", "l array<struct<n double>>")
    assert parsed_df.select("fields.l.n").first()[0] == [1, None, 3]
