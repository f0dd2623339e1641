"""Tests for routes and traces: hand-computed cases and results with no SQL reference query."""

import math
import random
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from milepost.jobs.routes import store_routes
from milepost.operators import matching, roads, routes, shapes, traces
from milepost.plans import traces as plans
from milepost.session import settings
from milepost.sources.inputs import load
from milepost.sources.tables import Table
from tests.rows import (
    timestamp_at,
    make_df,
    make_route_plan,
    sample,
    make_route_step,
    values,
)

DEGREES_PER_METRE = 1 / 111_195
SMALL_FILE_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "7"}


def test_classifies_motion_states(spark):
    samples = [
        sample(n, speed=speed) for n, speed in enumerate([30, 31, 20, None, 0, 10, 0])
    ]
    states_df = traces.classify_motion_states(
        make_df(spark, "gps_samples", samples * 2)
    )
    expected = [
        "accelerating",
        "driving",
        "slowing",
        "stopped",
        "accelerating",
        "arrived",
    ]
    assert [
        status for _, status in values(states_df, "sample_no", "status")
    ] == expected


def test_each_report_resets_publish_interval(spark):
    seconds = [0, 1.5, 2, 2.5, 4, 4.6, 4.7]
    samples = [
        sample(n, ts=timestamp_at(second), speed=0) for n, second in enumerate(seconds)
    ]
    devices_df = make_df(spark, "devices", [])
    reports_df = traces.build_reports(
        make_df(spark, "gps_samples", samples), devices_df
    )
    assert values(reports_df, "ts", "speed_stats.count") == [
        (timestamp_at(0), 1),
        (timestamp_at(2.5), 3),
        (timestamp_at(4.6), 2),
        (timestamp_at(4.7), 1),
    ]


def test_interval_stats_can_treat_first_sample_as_zero_in_mean(spark):
    samples_df = make_df(
        spark, "gps_samples", [sample(n, speed=10 * n) for n in (1, 2, 3)]
    )
    default_stats, zero_first_stats = samples_df.agg(
        traces.interval_stats("speed"), traces.interval_stats("speed", zero_first=True)
    ).first()
    assert tuple(default_stats) == (20, 10, 30, 3)
    assert zero_first_stats.avg == pytest.approx(50 / 3)


def test_acceleration_from_stop_takes_two_edges(spark):
    turn_step = make_route_step(
        [(0, n / 1000) for n in range(4)], metres=600, seconds=36, maneuver="turn"
    )
    edges_df = routes.explode_route_edges(
        make_df(spark, "route_plans", [make_route_plan(1, turn_step)])
    )
    assert values(routes.schedule_edges(edges_df), "speed_kmh") == pytest.approx(
        [20, 30, 60]
    )


@pytest.mark.parametrize(("degrees", "points"), [(0.001, 112), (0.25, 27_799), (0, 2)])
def test_densify_preserves_distance(spark, degrees, points):
    step_at_36_kmh = make_route_step([(0, 0), (0, degrees)], metres=10, seconds=1)
    edges_df = routes.explode_route_edges(
        make_df(spark, "route_plans", [make_route_plan(1, step_at_36_kmh)])
    )
    dense_points = values(
        routes.densify(routes.schedule_edges(edges_df)), "point_no", "step_km"
    )
    assert [point_no for point_no, _ in dense_points] == list(range(points))
    assert sum(km for _, km in dense_points) == pytest.approx(degrees * 111.194927)


def test_each_plan_is_stored_or_quarantined(spark, odd_fleet, tmp_path):
    plans_df = load(spark, odd_fleet, "route_plans")
    paths = str(tmp_path / "routes"), str(tmp_path / "quarantine")
    store_routes(plans_df, make_df(spark, "geocode_replies", []), *paths)
    store_routes(plans_df, load(spark, odd_fleet, "geocode_replies"), *paths)
    valid_df, quarantined_df = (Table(spark, path).read() for path in paths)
    assert sorted(
        values(valid_df, "trip_id") + values(quarantined_df, "trip_id")
    ) == values(plans_df, "trip_id")
    assert valid_df.where("size(segments) = n_segments").count() == valid_df.count() > 0
    assert set(values(quarantined_df, "reason")) == {
        "too_few_waypoints",
        "not_geocoded",
        "no_route",
    }


def distance_to_segment(p: complex, a: complex, b: complex) -> float:
    fraction = 0 if a == b else min(max(((p - a) / (b - a)).real, 0), 1)
    return abs(p - a - fraction * (b - a))


def count_douglas_peucker_segments(points: list[complex]) -> int:
    distances = [distance_to_segment(p, points[0], points[-1]) for p in points]
    farthest_idx = distances.index(max(distances))
    if distances[farthest_idx] <= 10:
        return min(len(points) - 1, 1)
    return count_douglas_peucker_segments(
        points[: farthest_idx + 1]
    ) + count_douglas_peucker_segments(points[farthest_idx:])


def assert_simplified(samples_df, simplified_df) -> None:
    columns = ("trip_id", "sample_no", "lat", "lon")
    input_rows = values(samples_df.select(*columns).dropna().distinct(), *columns)
    output_rows = values(simplified_df, *columns)
    retained_rows = set(output_rows)
    assert len(retained_rows) == len(output_rows) and retained_rows <= set(input_rows)
    reference_count = 0
    for _, group in groupby(input_rows, key=lambda row: row[0]):
        trip_rows = list(group)
        lon_scale = math.cos(math.radians(trip_rows[0][2]))
        points = [
            complex(lon * lon_scale, lat) / DEGREES_PER_METRE
            for _, _, lat, lon in trip_rows
        ]
        retained_indices = [
            idx for idx, row in enumerate(trip_rows) if row in retained_rows
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(trip_rows) - 1)
        for a, b in pairwise(retained_indices):
            assert all(
                distance_to_segment(p, points[a], points[b]) <= 10 for p in points[a:b]
            )
        reference_count += count_douglas_peucker_segments(points) + 1
    assert len(retained_rows) <= 1.1 * reference_count


def test_simplified_traces_stay_within_ten_metres(spark, fleet):
    assert_simplified(
        load(spark, fleet, "gps_samples"), plans.simplify_traces(spark, fleet)
    )


def test_simplified_traces_stay_within_ten_metres_across_chunks(
    spark, odd_fleet, split_keys
):
    samples_df = load(spark, odd_fleet, "gps_samples")
    chunked_df = shapes.simplify(samples_df, samples_per_piece=16)
    assert_simplified(samples_df, chunked_df)
    assert chunked_df.count() == shapes.simplify(samples_df).count()


def test_long_straight_trip_simplifies_to_endpoints(spark):
    trip_df = spark.range(100_000).selectExpr(
        "1L trip_id", "id sample_no", "0d lat", "id / 1e5 lon"
    )
    assert values(shapes.simplify(trip_df), "sample_no") == [0, 99_999]


def make_street_step(*vertices: tuple[float, float]) -> dict:
    return make_route_step(
        [
            (north * DEGREES_PER_METRE, east * DEGREES_PER_METRE)
            for north, east in vertices
        ]
    )


def make_road_edge(edge_id: int, start: tuple, end: tuple, **fields) -> dict:
    """Build a road edge row. Each endpoint is (node_id, north_m, east_m) or just (node_id,)."""
    for side, (node_id, *coords) in (("from", start), ("to", end)):
        fields[f"{side}_node"] = node_id
        fields |= {
            f"{side}_{axis}": x * DEGREES_PER_METRE
            for axis, x in zip(("lat", "lon"), coords)
        }
    return {"edge_id": edge_id, **fields}


def match(
    spark, streets: list, positions: list, number=int, road_map=None, **options
) -> list:
    plans_df = make_df(
        spark,
        "route_plans",
        [make_route_plan(n, road) for n, road in enumerate(streets, 1)],
    )
    rows = [
        sample(number(n), lat=y * DEGREES_PER_METRE, lon=x * DEGREES_PER_METRE)
        for n, (y, x) in enumerate(positions)
    ]
    samples_df = make_df(spark, "gps_samples", rows)
    roads_df = roads.get_planned_roads(plans_df)
    if road_map is not None:
        roads_df = roads.get_known_roads(
            make_df(spark, "road_edges", road_map), plans_df
        )
    return (
        matching.match_traces(samples_df, roads_df, **options)
        .orderBy("sample_no")
        .collect()
    )


def test_matching_does_not_switch_to_closer_disconnected_street(spark):
    rng = random.Random(1)
    positions = [(rng.gauss(0, 7), 5 * n) for n in range(1_200)]
    assert sum(north > 10 for north, _ in positions) > 50
    positions[700] = (5_000, 3_500)
    streets = [
        make_street_step(*((north, east) for east in range(0, 6_001, 250)))
        for north in (0, 20)
    ]
    rows = match(spark, streets, positions)
    assert [row.sample_no for row in rows] == list(range(1_200))
    assert [row.sample_no for row in rows if not row.matched] == [700]
    assert {row.road_lat for row in rows if row.matched} == {0}
    transitions = list(pairwise(row for row in rows if row.matched))
    displacements = [
        (b.road_lon - a.road_lon) / DEGREES_PER_METRE for a, b in transitions
    ]
    assert sum(displacements) == pytest.approx(5 * 1_199, abs=1)
    assert [b.road_m for _, b in transitions] == pytest.approx(
        list(map(abs, displacements)), abs=0.01
    )


def test_matching_is_independent_of_sample_numbering_and_block_size(spark):
    rng = random.Random(3)
    positions = [(rng.gauss(9, 7), 5 * n) for n in range(200)]
    streets = [
        make_street_step(*((north, east) for east in range(0, 1_001, 250)))
        for north in (0, 20)
    ]
    baseline_rows = match(spark, streets, positions)
    small_block_rows = match(
        spark, streets, positions, number=lambda n: n**3, samples_per_block=3
    )
    assert [row[2:] for row in small_block_rows] == [row[2:] for row in baseline_rows]
    assert len({row.road_lat for row in baseline_rows}) == 1


def test_matching_handles_blocks_spanning_multiple_files(spark, late_broadcasts):
    road = make_street_step(*((0, east) for east in range(0, 1_201, 40)))
    positions = [(3, east) for east in range(5, 1_200, 10)]
    with settings(spark, SMALL_FILE_SETTINGS):
        rows = match(spark, [road], positions, samples_per_block=20)
    assert [row.road_lon / DEGREES_PER_METRE for row in rows] == pytest.approx(
        [x for _, x in positions]
    )
    assert [row.road_m for row in rows] == pytest.approx([None] + [10] * 119, abs=0.01)


def test_matching_connects_sparse_samples_via_distant_edges(spark):
    curved_road = make_street_step(
        (0, 0), (0, 50), (200, 300), (200, 700), (0, 950), (0, 1_000)
    )
    rows = match(spark, [curved_road], [(0, 10), (0, 990)])
    assert rows[1].road_m == pytest.approx(480 + 2 * math.hypot(200, 250), abs=1)


def test_matching_stays_on_connected_road_across_large_gaps(spark):
    highway = make_street_step(*((0, east) for east in range(0, 63_001, 1_000)))
    eastings = (100, 2_200, 22_200, 62_200)
    side_roads = [
        make_street_step((6, east - 80), (6, east + 80)) for east in eastings[1:]
    ]
    rows = match(spark, [highway, *side_roads], [(5, east) for east in eastings])
    assert {row.road_lat for row in rows} == {0}
    assert [row.road_m for row in rows[1:]] == pytest.approx(
        [2_100, 20_000, 40_000], abs=1
    )


def test_matching_prefers_long_detour_to_path_break(spark):
    hairpin = make_street_step((0, 0), (0, 3_000), (120, 3_000), (120, 0))
    rows = match(
        spark, [hairpin, make_street_step((150, 0), (150, 200))], [(0, 100), (149, 100)]
    )
    assert (rows[1].road_m, rows[1].offset_m) == pytest.approx((5_920, 29), abs=1)


def test_matching_minimizes_breaks_with_near_optimal_cost(spark):
    rng = random.Random(6)
    nodes = {
        n: complex(*(90 * x + rng.randint(-20, 20) for x in divmod(n, 6)))
        for n in range(36)
    }
    grid_edges = [(n, n + 6) for n in range(30)] + [
        (n, n + 1) for n in nodes if n % 6 < 5
    ]
    edges = rng.sample(grid_edges, 28)
    distances = {(a, b): 0 if a == b else math.inf for a in nodes for b in nodes}
    distances |= {
        pair: abs(nodes[a] - nodes[b]) for a, b in edges for pair in ((a, b), (b, a))
    }
    for via, a, b in product(nodes, repeat=3):
        distances[a, b] = min(distances[a, b], distances[a, via] + distances[via, b])

    def snap_to_edge(point: complex, edge: tuple) -> complex:
        a, b = (nodes[node_id] for node_id in edge)
        return a + (b - a) * min(max(((point - a) / (b - a)).real, 0), 1)

    def compute_road_distance(
        prev_point: complex, prev_edge: tuple, point: complex, edge: tuple
    ) -> float:
        p = snap_to_edge(prev_point, prev_edge)
        q = snap_to_edge(point, edge)
        path_lengths = (
            abs(p - nodes[a]) + distances[a, b] + abs(q - nodes[b])
            for a in prev_edge
            for b in edge
        )
        return abs(p - q) if prev_edge == edge else min(path_lengths)

    def compute_breaks_and_cost(path: tuple) -> tuple[int, float]:
        detours = [
            compute_road_distance(*a, *b) - abs(a[0] - b[0])
            for a, b in pairwise(zip(points, path))
        ]
        total_offset = sum(
            abs(point - snap_to_edge(point, edge)) for point, edge in zip(points, path)
        )
        return detours.count(math.inf), total_offset + sum(
            abs(d) for d in detours if d < math.inf
        )

    points = [
        nodes[rng.choice(edges)[0]] + complex(30, rng.uniform(-30, 30))
        for _ in range(8)
    ]
    candidates = [
        [edge for edge in edges if abs(point - snap_to_edge(point, edge)) <= 50]
        for point in points
    ]
    min_breaks, min_cost = min(map(compute_breaks_and_cost, product(*candidates)))

    endpoints = (
        [(node_id, nodes[node_id].real, nodes[node_id].imag) for node_id in edge]
        for edge in edges
    )
    road_map = [make_road_edge(n, *pair) for n, pair in enumerate(endpoints)]
    rows = match(spark, [], [(p.real, p.imag) for p in points], road_map=road_map)
    matched_edges = [edges[row.edge_id] for row in rows]
    breaks, cost = compute_breaks_and_cost(matched_edges)
    assert 0 < breaks == min_breaks < 7 and cost <= 1.2 * min_cost
    expected_distances = [
        compute_road_distance(*a, *b) for a, b in pairwise(zip(points, matched_edges))
    ]
    actual_distances = [
        math.inf if row.road_m is None else row.road_m for row in rows[1:]
    ]
    assert actual_distances == pytest.approx(expected_distances, abs=1)


def test_matching_follows_detour_on_roads_from_another_plan(spark):
    rng = random.Random(2)
    planned_road = make_street_step((0, 0), (0, 200), (0, 600), (0, 800))
    bypass = make_street_step((0, 200), (200, 200), (200, 600), (0, 600))
    vertices = [(0, 0), (0, 200), (200, 200), (200, 600), (0, 600), (0, 800)]
    ground_truth = [
        (a[0] + (b[0] - a[0]) * n / 20, a[1] + (b[1] - a[1]) * n / 20)
        for a, b in pairwise(vertices)
        for n in range(20)
    ]
    rows = match(
        spark,
        [planned_road, bypass],
        [(rng.gauss(y, 4), rng.gauss(x, 4)) for y, x in ground_truth],
    )
    snapped = [
        (row.road_lat / DEGREES_PER_METRE, row.road_lon / DEGREES_PER_METRE)
        for row in rows
    ]
    assert max(map(math.dist, snapped, ground_truth)) < 20
    assert all(row.road_m is not None for row in rows[1:])


def test_missing_map_coordinates_are_filled_from_shared_nodes(spark):
    road_map = [
        make_road_edge(7, (1, 0, 0), (2, 0, 100), street="drawn again"),
        make_road_edge(3, (2, 0, 100), (1, 0, 0), street="Quay", speed_limit=30),
        make_road_edge(4, (2,), (3, 0, 200)),
        make_road_edge(5, (3, 0, 200), (3, 0, 200), street="no length"),
        make_road_edge(6, (3, 0, 200), (4,), street="ends nowhere"),
    ]
    edges_df = make_df(spark, "road_edges", road_map)
    assert values(roads.get_mapped_roads(edges_df), "edge_id") == [3, 5]
    segments_df = roads.get_mapped_roads(
        roads.fill_missing_coordinates(edges_df)
    ).where("a != b")
    actual = values(segments_df, "edge_id", "street", "posted_limit", "a.lon", "b.lon")
    assert actual == [(3, "Quay", 30, 0, 0.000899), (4, None, None, 0.000899, 0.001799)]


def test_matching_uses_mapped_streets_outside_planned_route(spark):
    planned_road = make_street_step((0, 0), (0, 200), (0, 600), (0, 800))
    nodes = [(1, 0, 0), (2, 0, 200), (3, 200, 200), (4, 200, 600), (5, 0, 600)]
    road_map = [
        make_road_edge(n, *endpoints) for n, endpoints in enumerate(pairwise(nodes), 1)
    ]
    positions = [(3, 100), (100, 197), (204, 400), (100, 602), (-2, 700)]
    rows = match(spark, [planned_road], positions, road_map=road_map)
    assert [row.edge_id for row in rows] == [1, 2, 3, 4, None]
    assert [row.road_m for row in rows[1:]] == pytest.approx(
        [200, 300, 300, 200], abs=1
    )


def test_crossing_edges_without_shared_node_are_not_connected(spark):
    road_map = [
        make_road_edge(1, (1, 0, 0), (2, 0, 400)),
        make_road_edge(2, (3, -200, 200), (4, 200, 200)),
    ]
    rows = match(spark, [], [(0, 100), (100, 200)], road_map=road_map)
    assert [(row.edge_id, row.road_m) for row in rows] == [(1, None), (2, None)]


def test_matching_without_roads_keeps_every_sample(spark):
    assert [row.matched for row in match(spark, [], [(0, 0), (0, 9)])] == [False, False]


def test_recorded_traces_are_matched_in_connected_sequences(spark, fleet):
    matches_pdf = plans.map_match_traces(spark, fleet).toPandas()
    valid_samples_df = (
        load(spark, fleet, "gps_samples").dropna(subset=["lat", "lon"]).distinct()
    )
    assert len(matches_pdf) == valid_samples_df.count()
    assert matches_pdf["matched"].mean() > 0.9
    assert matches_pdf["offset_m"].median() < 5
    assert matches_pdf["road_m"].count() > 0.98 * matches_pdf["matched"].sum()
    speed_sample_count = (
        plans.road_speeds(spark, fleet).agg(F.sum("n_samples")).first()[0]
    )
    assert (
        0.97 * matches_pdf["matched"].sum()
        < speed_sample_count
        <= matches_pdf["matched"].sum()
    )


def test_road_speeds_average_valid_speeds_per_edge(spark):
    plans_df = make_df(
        spark,
        "route_plans",
        [make_route_plan(1, make_street_step((0, 0), (0, 100), (0, 200)))],
    )
    readings = [(20, 20), (50, 655.3), (80, 40), (120, 0), (150, None), (180, 90)]
    rows = [
        sample(n, lat=0, lon=east * DEGREES_PER_METRE, speed=speed, speed_limit=50)
        for n, (east, speed) in enumerate(readings)
    ]
    roads_df = roads.get_planned_roads(plans_df)
    speeds_df = matching.compute_road_speeds(
        make_df(spark, "gps_samples", rows * 2), roads_df
    )
    columns = ("mean_speed", "n_trips", "n_samples", "stopped_share", "speeding_share")
    assert values(speeds_df, *columns) == [(30, 1, 2, 0, 0), (45, 1, 2, 0.5, 0.5)]


def test_road_speeds_count_all_samples_of_trips_spanning_multiple_files(
    spark, late_broadcasts
):
    road = make_street_step(*((0, east) for east in range(0, 321, 40)))
    roads_df = roads.get_planned_roads(
        make_df(spark, "route_plans", [make_route_plan(1, road)])
    )
    rows = [
        sample(
            n,
            lat=0,
            lon=(10 * n + 5) * DEGREES_PER_METRE,
            speed=20 * trip_id,
            speed_limit=50,
        )
        | {"trip_id": trip_id}
        for trip_id, n in product(range(5), range(32))
    ]
    columns = ("mean_speed", "n_trips", "n_samples", "stopped_share", "speeding_share")
    with settings(spark, SMALL_FILE_SETTINGS):
        speeds = values(
            matching.compute_road_speeds(make_df(spark, "gps_samples", rows), roads_df),
            *columns,
        )
    assert speeds == [(40, 5, 20, 0.2, 0.2)] * 8
