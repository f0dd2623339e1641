"""Tests for custom mergeable aggregates on tables and in the state store. Reports are synthetic."""

import pytest

from milepost.operators.window_aggregates import (
    PrevailingStatus,
    WindowAggregate,
    aggregate_windows,
    compute_partial_aggregates,
)
from milepost.sources.tables import Table
from milepost.streaming.runtime import finish
from tests.rows import EPOCH, timestamp_at, make_df, make_report, values


@pytest.fixture
def crowded():
    class MultiReportSeqs(WindowAggregate):
        """Collect the sorted sequence numbers of each window with more than one report."""

        columns, schema = ["seq"], "seqs string"

        def empty(self):
            return []

        def add(self, state, row):
            return [*state, row["seq"]]

        def merge(self, state, other):
            return state + other

        def finish(self, state):
            return (
                {"seqs": " ".join(map(str, sorted(state)))} if len(state) > 1 else None
            )

    return MultiReportSeqs()


def test_computes_most_frequent_status_per_window(spark):
    readings = [
        ("stopped", 9),
        ("Driving", 9),
        ("driving", None),
        ("driving", 3),
        ("stopped", -1),
    ]
    rows = [
        make_report(n, n, status=status, speed=speed)
        for n, (status, speed) in enumerate([*readings, (None, 9)])
    ]
    rows += [
        make_report(6, 10),
        make_report(7, 19.999),
        make_report(8, 20, status=None),
    ]
    result_df = aggregate_windows(
        make_df(spark, "telemetry", rows).repartition(5), PrevailingStatus()
    )
    assert values(result_df, *result_df.columns) == [
        ("van", EPOCH + 10, 6, 3, "stopped", 2, 3),
        ("van", EPOCH + 20, 2, 1, "driving", 2, None),
    ]


def test_skewed_window_is_preaggregated_to_one_row_per_task(spark):
    reports_df = spark.range(100_000, numPartitions=4).selectExpr(
        "'van' dev_id",
        "timestamp_seconds(5) ingest_ts",
        "id seq",
        "'driving' status",
        "1d speed",
    )
    assert (
        compute_partial_aggregates(
            reports_df, PrevailingStatus(), "ingest_ts", 10
        ).count()
        == 4
    )
    assert values(aggregate_windows(reports_df, PrevailingStatus()), "n_main") == [
        100_000
    ]
