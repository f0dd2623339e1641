"""Tests for window summaries against hand-computed results, and for their database upserts."""

import json

import pytest

from milepost.operators import summaries
from milepost.plans.catalog import load_sql_statement
from milepost.session import settings
from milepost.sources.database import SummaryDatabase, embedded_database
from tests.rows import EPOCH, ORIGIN, ROUTE_HASH, make_df, make_report, values


def make_food_report(seq, speed, speed_limit, temperature, speed_stats, **fields):
    return make_report(
        seq,
        seq,
        device_type="food",
        speed=speed,
        speed_limit=speed_limit,
        sensors={"temperature": temperature},
        speed_stats=dict(zip(("avg", "min", "max"), speed_stats)),
        **fields,
    )


WINDOW_REPORTS = [
    make_food_report(0, 60, 50, 3, (58, 55, 60)),
    make_food_report(1, 41, 30, None, (45, 41, 60), delta_distance=0.5),
    make_food_report(2, 20, 30, 6, (25, 20, 41), status="slowing", route_end=ORIGIN),
]


@pytest.fixture
def summarize(spark):
    return lambda rows: summaries.summarize_windows(make_df(spark, "telemetry", rows))


def test_summarizes_single_food_window(summarize):
    (summary,) = summarize(WINDOW_REPORTS[::-1]).collect()
    assert (summary.ts_unix, summary["count"], summary.delta_sum) == (
        EPOCH + 10,
        3,
        1.0,
    )
    assert (summary.route_hash, summary.speed_limit) == (ROUTE_HASH, 50)
    assert (summary.avg_speed, summary.min_speed, summary.max_speed) == (25, 20, 41)
    assert (summary.status, summary.avg_consumption, summary.is_pirate) == (
        "slowing",
        0,
        True,
    )
    assert (summary.kind, summary.avg_temperature, summary.alarm) == ("food", 3.0, None)


def test_ten_over_the_limit_is_not_speeding(summarize):
    assert values(summarize(WINDOW_REPORTS[::2]), "is_pirate") == [False]


def test_food_sensors_take_precedence_over_valuable_sensors(summarize):
    valuable_report = make_report(
        3, 3, device_type="valuable", sensors={"alarm": True, "temperature": 99}
    )
    assert values(
        summarize([*WINDOW_REPORTS, valuable_report]),
        "kind",
        "avg_temperature",
        "alarm",
    ) == [("food", 2.25, None)]
    no_sensor_reports = [{**row, "sensors": None} for row in WINDOW_REPORTS]
    assert values(
        summarize([*no_sensor_reports, valuable_report]), "kind", "alarm"
    ) == [("valuable", True)]
    assert values(summarize(no_sensor_reports), "kind") == ["generic"]


def test_summary_json_matches_dashboard_format(summarize):
    stored_df = summaries.to_stored(
        summarize([make_report(0, 0, device_name='"é"\n', status=None)])
    )
    assert values(summaries.with_summary_json(stored_df), "summary_json") == [
        '{"avg_speed": 0.00, "count": 1, "delta_sum": 0.25, "speed_limit": 50.00, '
        '"max_speed": 0.00, "min_speed": 0.00, "avg_consumption": 0.00, "min_consumption": 0.00, '
        '"max_consumption": 0.00, "status": null, "device_name": "\\"é\\"\\n", "is_pirate": false}'
    ]


def test_apply_per_window_passes_complete_sorted_windows(spark):
    def collect_seqs(key, rows):
        return None if key[0] == "bus" else {"seqs": list(rows["seq"]), "note": None}

    rows = [make_report(n, 24 - n) for n in range(25)] + [make_report(99, 0, "bus")]
    reports_df = make_df(spark, "telemetry", rows)
    result_df = summaries.apply_per_window(
        reports_df, collect_seqs, "seqs array<bigint>, note string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert {row.ts_unix - EPOCH: row.seqs for row in result_df.collect()} == {
            10: list(range(24, 14, -1)),
            20: list(range(14, 4, -1)),
            30: list(range(4, -1, -1)),
        }


def test_preaggregating_oversized_window_preserves_result(spark, split_keys):
    speeds = [float(n * 37 % 101 + n // 10) for n in range(600)]
    rows = [make_report(n, 0, speed=speed) for n, speed in enumerate(speeds)]
    drops_df = summaries.compute_max_speed_drops(make_df(spark, "telemetry", rows))
    max_drop = max(
        earlier - later for n, earlier in enumerate(speeds) for later in speeds[n:]
    )
    assert values(drops_df, "n_reports", "max_fall", "first_speed", "last_speed") == [
        (600, max_drop, speeds[0], speeds[-1])
    ]


def test_database_upsert_preserves_tag_and_tolerates_duplicate_staged_rows(
    spark, summarize
):
    def make_summaries(*rows):
        return summaries.to_stored(summarize(rows))

    with embedded_database(spark) as url:
        initial_df = make_summaries(
            make_report(0, 0, tag="a"), make_report(9, 0, "bus")
        )
        SummaryDatabase(spark, url, "summaries").upsert(initial_df)
        updates_df = make_summaries(
            make_report(1, 1, tag="b"),
            make_report(2, 2),
            make_report(3, 3, "van ", tag="c"),
        )
        database = SummaryDatabase(spark, url, "summaries")
        retracted_df = make_summaries(make_report(9, 0, "bus")).select(
            "dev_id", "ts", "route_hash"
        )
        database.upsert(updates_df.union(updates_df), retracted=retracted_df)
        stored_rows = values(database.read(), "dev_id", "tag", "payload")
    counts = [
        (dev_id, tag, json.loads(payload)["count"])
        for dev_id, tag, payload in stored_rows
    ]
    assert counts == [("van", "a", 2), ("van ", "c", 1)]


def test_database_accepts_long_ids_tags_and_payloads(spark, summarize):
    long_text = "é" * 70_000
    with embedded_database(spark) as url:
        database = SummaryDatabase(spark, url, "app.summaries")
        for name in (f"{long_text} old", f"{long_text} new"):
            summary_df = summarize(
                [make_report(0, 0, long_text, tag=long_text, device_name=name)]
            )
            database.upsert(summaries.to_stored(summary_df))
        [(dev_id, tag, payload)] = values(database.read(), "dev_id", "tag", "payload")
    assert (dev_id, tag, json.loads(payload)["device_name"]) == (
        long_text,
        long_text,
        f"{long_text} new",
    )


def test_database_rejects_table_names_that_need_quoting(spark):
    with pytest.raises(ValueError, match="plain table name"):
        SummaryDatabase(spark, "jdbc:derby:unused", "two words")
