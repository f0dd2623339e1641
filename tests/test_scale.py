"""Tests for the skew-handling primitives against brute-force reference implementations."""

import math
import random
from itertools import accumulate, groupby, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    timestamp_micros,
    when,
)

from milepost.scale import timeline as scans
from milepost.scale.components import connected_components
from milepost.scale.decoding import find_viable_states
from milepost.scale.groups import map_groups
from milepost.scale.intervals import IntervalIndex
from milepost.scale.joins import join_skewed
from milepost.scale.paths import compute_shortest_path_costs
from milepost.scale.proximity import join_within_distance
from milepost.scale.quantiles import quantile, rank_by_key
from milepost.scale.throttle import throttle
from milepost.scale.timeline import Timeline
from milepost.scale.trailing import with_rolling_aggregates
from milepost.session import settings
from tests.rows import values

NODE_TYPE = "struct<lat bigint, lon bigint>"


def generate_skewed_keys(rng: random.Random, count: int) -> list[str]:
    return rng.choices(["hot"] * 20 + ["warm"] * 8 + list("abcdefghijkl"), k=count)


@pytest.mark.parametrize("min_slice_rows", [2, 50, 10_000])
def test_scans_are_independent_of_slice_boundaries(spark, min_slice_rows):
    rng = random.Random(min_slice_rows)
    data = [
        (key, n, rng.randrange(100))
        for n, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    df = spark.createDataFrame(data, "key string, n bigint, v bigint")
    with settings(spark, {scans.MIN_SLICE_ROWS_SETTING: str(min_slice_rows)}):
        timeline = Timeline(df, ["key"], ["n"])
    assert timeline.is_split == (min_slice_rows < 10_000)

    v = col("v")
    scanned_df = timeline.scan(
        df,
        before=scans.previous(v),
        after=scans.next_row(v),
        known=scans.last_non_null(when(v > 97, v)),
        so_far=scans.running_sum(v),
        peak=scans.max_before(v),
        first=scans.first_per_key(v),
        total=scans.sum_per_key(v),
    )
    expected = []
    for _, group in groupby(sorted(data), key=lambda row: row[0]):
        _, ns, vs = zip(*group)
        forward_filled = list(
            accumulate(vs, lambda acc, x: x if x > 97 else acc, initial=0)
        )[1:]
        expected += zip(
            ns,
            [None, *vs],
            [*vs[1:], None],
            [value or None for value in forward_filled],
            accumulate(vs),
            [None, *accumulate(vs, max)],
            [vs[0]] * len(vs),
            [sum(vs)] * len(vs),
        )
    columns = ("n", "before.v", "after.v", "known", "so_far", "peak", "first", "total")
    assert values(scanned_df, *columns) == sorted(expected)


@pytest.mark.parametrize(
    "key", ["nullif(id % 2, 0)", "nullif(string(id % 2), '0')", "id % 2 = 0"]
)
def test_scan_state_carries_across_slices_for_null_keys_and_any_key_type(
    spark, split_keys, key
):
    df = spark.range(400).selectExpr("id", f"{key} as key")
    timeline = Timeline(df, ["key"], ["id"])
    numbered_df = timeline.scan(df, place=scans.running_sum(lit(1)))
    assert timeline.is_split
    assert values(numbered_df, "id", "place") == [(n, n // 2 + 1) for n in range(400)]


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) as key", "timestamp_micros(1) as ts", "id as seq"
    )
    timeline = Timeline(df, ["key"], ["ts", "seq"])
    sizes_df = timeline.sliced(df).groupBy("key", timeline.slice).count()
    assert max(values(sizes_df, "count")) < 600_000 / 10
    assert values(
        sizes_df.where("key >= 0").select(timeline.slice).distinct(), timeline.slice
    ) == [0]


def test_hot_key_is_split_when_joined_with_its_own_aggregate(spark, capsys):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) as key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = join_skewed(df, df.groupBy("key").count(), "key", "left")
        counts = {row.id: row["count"] for row in joined_df.collect()}
        joined_df.explain()
    assert (len(counts), counts[0], counts[1], counts[2]) == (60_000, 20_000, None, 1)
    assert "skew=true" in capsys.readouterr().out


def test_quantiles_are_exact(spark, split_keys):
    rng = random.Random(2)
    data = [
        (key, n, float(rng.randrange(40)))
        for n, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    df = spark.createDataFrame(data, "key string, n bigint, v double")
    result_df = (
        rank_by_key(df, ["key"], "v", "n").groupBy("key").agg(quantile("v", 0.9))
    )
    expected = {
        key: np.quantile([v for k, _, v in data if k == key], 0.9) for key, _, _ in data
    }
    assert dict(result_df.collect()) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("closed", "ages"), [("right", range(0, 10)), ("left", range(1, 11))]
)
def test_rolling_windows_are_half_open(spark, closed, ages):
    rng = random.Random(7)
    data = {time: rng.randrange(100) for time in rng.sample(range(-150, 150), 70)}
    df = spark.createDataFrame(list(data.items()), "time bigint, v bigint")
    df = df.withColumns({"key": lit("a"), "ts": timestamp_micros("time")})
    result_df = with_rolling_aggregates(
        df, "key", 10e-6, closed, total=(F.sum, "v"), low=(F.min, "v")
    )
    frames = {
        now: [v for time, v in data.items() if now - time in ages]
        for now in sorted(data)
    }
    expected = [
        (now, sum(vs), min(vs)) if vs else (now, None, None)
        for now, vs in frames.items()
    ]
    assert values(result_df, "time", "total", "low") == expected


@pytest.mark.parametrize(
    ("gap", "forced_share"), [(0, 0), (20, 0), (20, 0.03), (900, 0.005)]
)
def test_throttle_matches_sequential_reference_across_slices(
    spark, split_keys, gap, forced_share
):
    rng = random.Random(gap)
    times = accumulate(rng.choices([0, 1, 2, 5, -4], k=900))
    data = [
        (key, n, time, rng.random() < forced_share)
        for n, (key, time) in enumerate(zip(generate_skewed_keys(rng, 900), times))
    ]
    expected, last_accepted = [], {}
    for key, n, time, forced in data:
        last_n, last_time = last_accepted.get(key, (None, -math.inf))
        expected.append((n, forced or time - last_time > gap, last_n))
        if expected[-1][1]:
            last_accepted[key] = n, time

    df = spark.createDataFrame(
        data, "key string, n bigint, time bigint, forced boolean"
    )
    df = df.withColumn("time", timestamp_micros("time"))
    flagged_df = throttle(Timeline(df, ["key"], ["n"]), df, "time", gap, col("forced"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert values(flagged_df, "n", "passes", "after") == expected


@pytest.mark.parametrize("centre", [(44, -3), (0, 0), (-20, 180), (89.9992, 0)])
def test_distance_join_returns_each_pair_within_radius_once(spark, centre):
    rng = random.Random(3)
    lon_scale = 1 / math.cos(math.radians(centre[0]))
    points = [
        (
            centre[0] + rng.uniform(-8e-4, 8e-4),
            centre[1] + rng.uniform(-2e-3, 2e-3) * lon_scale,
        )
        for _ in range(80)
    ]
    points = [(lat, (lon + 180) % 360 - 180) for lat, lon in points]

    def to_cartesian(point):
        lat, lon = np.radians(point)
        return 6371 * np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    expected = [
        (i, j)
        for (i, a), (j, b) in product(enumerate(points), repeat=2)
        if math.dist(to_cartesian(a), to_cartesian(b)) <= 0.05
    ]
    df = spark.createDataFrame(
        enumerate(points), "i int, a struct<lat double, lon double>"
    )
    assert (
        values(join_within_distance(df, "a", df.toDF("j", "b"), "b", 0.05), "i", "j")
        == expected
    )
    assert len(points) < len(expected) < len(points) ** 2


def test_interval_index_matches_each_enclosing_interval_once(spark):
    rng = random.Random(4)
    starts = [rng.randrange(-(2**30), 2**30) for _ in range(200)]
    intervals = [(s, s + 2 ** rng.randrange(32) + rng.choice([-1, 0])) for s in starts]
    instants = sorted(
        {
            bound + offset
            for pair in intervals
            for bound in pair
            for offset in (-1, 0, 1)
        }
    )
    index = IntervalIndex(longest=2**31)
    intervals_df = spark.createDataFrame(
        intervals, "since bigint, until bigint"
    ).withColumn(
        "period", explode(index.periods_of_interval(col("since"), col("until")))
    )
    instants_df = spark.createDataFrame(zip(instants), "t bigint").withColumn(
        "period", explode(index.periods_of_instant(col("t")))
    )
    matched_df = intervals_df.join(instants_df, "period").where(
        "t between since and until"
    )
    expected = sorted((t, a, b) for t in instants for a, b in intervals if a <= t <= b)
    assert values(matched_df, "t", "since", "until") == expected


def test_connected_components_of_chains_star_and_isolated_node(spark):
    rng = random.Random(5)
    nodes = rng.sample(list(product(range(-40, 40), repeat=2)), 1_501)
    chains = [nodes[:700], nodes[700:1000]]
    star = nodes[1000:1500]
    isolated_node = nodes[1500]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(star[0], node) for node in star] + [(isolated_node, isolated_node)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, f"a {NODE_TYPE}, b {NODE_TYPE}"),
        links_per_task=40,
    )
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    actual = sorted(sorted(map(tuple, row[1])) for row in members)
    assert actual == sorted(map(sorted, [*chains, star, [isolated_node]]))


@pytest.mark.parametrize(
    "max_task_links", [0, 20, 1_000], ids=["joins", "both", "tasks"]
)
def test_shortest_path_costs_match_floyd_warshall(spark, max_task_links):
    rng = random.Random(6)
    edges = [
        (*rng.sample(range(14), 2), float(rng.randrange(1, 30))) for _ in range(34)
    ]
    # The shortest path between two adjacent nodes goes through a geographically distant node.
    edges += [(14, 16, 2.0), (16, 15, 3.0), (14, 15, 9.0)]
    nodes = [
        (node_id, (node_id - 7) * 90_000 if node_id != 16 else -(9**8))
        for node_id in range(18)
    ]
    costs = np.where(np.eye(18), 0, np.inf)
    for a, b, cost in edges:
        costs[a, b] = min(costs[a, b], cost)
    for via in range(18):
        costs = np.minimum(costs, costs[:, [via]] + costs[via])

    pairs = rng.sample(list(product(range(18), repeat=2)), 60) + [(14, 15), (17, 17)]
    result_df = compute_shortest_path_costs(
        spark.createDataFrame(
            [(nodes[a], nodes[b], cost) for a, b, cost in edges],
            f"a {NODE_TYPE}, b {NODE_TYPE}, cost double",
        ),
        spark.createDataFrame(
            [(nodes[a], nodes[b]) for a, b in pairs],
            f"origin {NODE_TYPE}, destination {NODE_TYPE}",
        ),
        max_task_links,
    )
    expected = sorted({(a, b, costs[a, b]) for a, b in pairs if costs[a, b] < np.inf})
    assert values(result_df, "origin.lat", "destination.lat", "cost") == expected


def test_map_groups_receives_complete_groups_after_join_on_group_keys(
    spark, late_broadcasts
):
    def collect_ids(groups: list) -> pd.DataFrame:
        return pd.DataFrame(
            [{"key": key, "ids": list(group["id"])} for (key,), group in groups]
        )

    df = spark.range(0, 400, 1, 4).selectExpr("id % 10 as key", "id")
    joined_df = df.join(spark.range(10).toDF("key"), "key")
    result_df = map_groups(
        joined_df, ["key"], ["id"], collect_ids, "key bigint, ids array<bigint>"
    )
    assert sorted(result_df.collect()) == [
        (key, list(range(key, 400, 10))) for key in range(10)
    ]


@pytest.mark.parametrize("sizes", [(3, 2), (1, 4, 4, 4, 1), (2, 5, 1, 4, 6, 5, 3)])
def test_viable_states_match_min_cost_paths_between_block_endpoints(sizes):
    rng = np.random.default_rng(7)
    matrices = [rng.random(shape) for shape in zip(sizes, sizes[1:])]

    def compute_cost(path: tuple) -> float:
        return sum(costs[a, b] for costs, a, b in zip(matrices, path, path[1:]))

    paths_by_cost_desc = sorted(
        product(*map(range, sizes)), key=compute_cost, reverse=True
    )
    min_cost_paths = {(path[0], path[-1]): path[1:] for path in paths_by_cost_desc}
    states_by_step = zip(sizes[1:], zip(*min_cost_paths.values()))
    expected = [
        state in path_states
        for size, path_states in states_by_step
        for state in range(size)
    ]
    assert list(find_viable_states(matrices)) == expected
