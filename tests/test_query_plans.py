"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from milepost.plans.catalog import get_named_queries
from milepost.scale.timeline import MIN_SLICE_ROWS_SETTING, Timeline
from milepost.session import settings
from milepost.sources.inputs import load

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_split_trips_shuffles_once_without_hot_keys(spark, fleet, plan_of):
    assert (
        extract_operators(plan_of(QUERIES["split_trips"](spark, fleet))).count(
            "Exchange"
        )
        == 1
    )


def test_hot_key_filter_is_pushed_down_to_all_but_one_scan(spark, fleet, plan_of):
    hot_dev_id = load(spark, fleet, "telemetry").selectExpr("mode(dev_id)").first()[0]
    conf = {MIN_SLICE_ROWS_SETTING: "500", "spark.sql.maxMetadataStringLength": "2000"}
    with settings(spark, conf):
        plan = plan_of(QUERIES["split_trips"](spark, fleet))
    pushed_filters = re.findall(r"^PushedFilters: .*", plan, re.MULTILINE)
    assert len(pushed_filters) > 1
    assert (
        sum(
            f"EqualNullSafe(dev_id,{hot_dev_id})" not in filters
            for filters in pushed_filters
        )
        == 1
    )


def test_timeline_slicing_is_deterministic(spark):
    df = spark.range(50_000)

    def collect_slice_sizes() -> list:
        timeline = Timeline(df, [], ["id"])
        return sorted(timeline.sliced(df).groupBy(timeline.slice).count().collect())

    assert (
        len(first_run := collect_slice_sizes()) > 1
        and collect_slice_sizes() == first_run
    )


def test_leaderboard_applies_group_limit_before_shuffle(spark, fleet, plan_of):
    plan = plan_of(QUERIES["speeding_leaderboard"](spark, fleet))
    assert extract_operators(plan).count("WindowGroupLimit") == 2


def test_time_range_and_tag_filters_are_pushed_down(spark, fleet, plan_of):
    plan = plan_of(QUERIES["telemetry_history"](spark, fleet))
    assert "GreaterThanOrEqual(ts," in plan and "EqualTo(tag,evt)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "cargo_incidents",
        "consumption_vs_peers",
        "daily_uptime",
        "map_match_traces",
        "nearest_vehicles",
        "reports_while_offline",
        "route_deviation",
        "site_visits",
        "vehicle_encounters",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(
    spark, small_fleet, plan_of, name
):
    operators = extract_operators(plan_of(QUERIES[name](spark, small_fleet)))
    assert operators and not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        operators
    )
