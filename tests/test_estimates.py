"""Validate sketches against exact results and evaluate models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from milepost.models import arrival, cargo, consumption, profiles
from milepost.operators import traffic
from milepost.plans import dashboards, learning
from milepost.sources.inputs import load
from tests.compare import assert_same, run_sql
from tests.rows import make_df, make_report, values


@pytest.fixture(params=["large_fleet", "odd_fleet"])
def any_fleet(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_fleet_is_within_five_percent(spark, any_fleet):
    exact = run_sql(
        any_fleet,
        """SELECT grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), ts)) AS start,
            count(*), count(DISTINCT dev_id), count(DISTINCT route_hash)
        FROM summaries, unnest(['hour', 'day', 'all']) g(grain) GROUP BY ALL ORDER BY ALL""",
    )
    estimated = dashboards.approx_active_fleet(spark, any_fleet)
    for actual, row in zip(
        values(estimated, *estimated.columns), exact.to_pylist(), strict=True
    ):
        expected = tuple(row.values())
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_speed_percentiles_are_within_one_percent_rank_error(spark, any_fleet):
    moving_reports = load(spark, any_fleet, "telemetry").where("speed > 0")
    speeds = moving_reports.selectExpr(
        "device_type", "floor(speed_limit / 10) * 10 as band", "speed"
    )
    groups = speeds.toPandas().groupby(["device_type", "band"])["speed"]
    estimates = dashboards.approx_speed_percentiles(spark, any_fleet).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.device_type, row.limit_band))
        assert row.n_reports == len(group)
        for q, speed in ((0.5, row.p50), (0.85, row.p85), (0.99, row.p99)):
            assert (group < speed).mean() <= q + 0.01 and (
                group <= speed
            ).mean() >= q - 0.01


def assert_heavy_hitters(messages, heavy_hitters) -> None:
    day_expr = "date_from_unix_date(int(unix_seconds(ingest_ts) div 86400)) as utc_day"
    counts = messages.selectExpr(day_expr, "topic").toPandas().value_counts()
    totals = counts.groupby(level="utc_day").transform("sum")
    actual = heavy_hitters.toPandas().set_index(["utc_day", "topic"])
    assert set(counts.index[counts >= 0.01 * totals]) <= set(actual.index)
    assert set(actual.index) <= set(counts.index[counts >= 0.005 * totals])
    assert (actual["day_messages"] == totals[actual.index]).all()
    errors = (actual["approx_messages"] - counts[actual.index]).abs()
    assert len(actual) and (errors <= 0.0025 * actual["day_messages"]).all()


def test_finds_heavy_hitters_when_topic_cardinality_exceeds_sketch_capacity(spark):
    messages = spark.range(300_000).selectExpr(
        "case when id % 100 = 1 then 'just heavy' when id % 250 = 2 then 'light' "
        "when id % 3 = 0 then 'flood' else string(id) end as topic",
        "timestamp_seconds(0) as ingest_ts",
    )
    assert_heavy_hitters(messages, traffic.find_heavy_hitter_topics(messages))


def relative_absolute_error(actual, predicted) -> float:
    return (actual - predicted).abs().mean() / (actual - actual.mean()).abs().mean()


def test_consumption_model_beats_mean_baseline_and_is_deterministic(spark, fleet):
    first_run = learning.consumption_model(spark, fleet).toArrow()
    scored = first_run.to_pandas()
    assert (scored["seq"] % 5 == 0).all()
    assert relative_absolute_error(scored["actual"], scored["predicted"]) < 0.15
    assert_same(learning.consumption_model(spark, fleet), first_run)


def test_consumption_model_falls_back_for_unseen_categories(spark):
    training_rows = [
        make_report(
            n, n, device_type=device_type, speed=20.0 + n, instant_consumption=rate
        )
        for n, (device_type, rate) in enumerate([("bus", 12.0), ("car", 6.0)] * 20)
    ]
    model = consumption.ConsumptionModel.fit(make_df(spark, "telemetry", training_rows))
    unseen_rows = [
        make_report(0, 0, device_type="Bus", status="towed"),
        make_report(1, 1, device_type="tram"),
    ]
    scored = values(
        model.score(make_df(spark, "telemetry", unseen_rows)), "seq", "predicted"
    )
    assert [predicted for _, predicted in scored] == pytest.approx([12, 9], rel=0.05)


def test_arrival_model_beats_mean_baseline(spark, large_fleet):
    scored = learning.arrival_time_model(spark, large_fleet).toPandas()
    assert (scored["trip_id"] % 5 == 0).all()
    assert relative_absolute_error(scored["remaining_s"], scored["predicted_s"]) < 0.5


def test_arrival_features_do_not_leak_future_data(spark, odd_fleet, split_keys):
    samples = load(spark, odd_fleet, "gps_samples")
    plans = load(spark, odd_fleet, "route_plans")
    before_cutoff = col("sample_no") < 90
    assert_same(
        arrival.build_training_examples(samples.where(before_cutoff), plans).drop(
            "remaining_s"
        ),
        arrival.build_training_examples(samples, plans)
        .where(before_cutoff)
        .drop("remaining_s"),
    )


@pytest.mark.parametrize(
    "query", [learning.consumption_model, learning.arrival_time_model]
)
def test_predictions_are_finite_for_edge_case_rows(spark, odd_fleet, query):
    predictions = query(spark, odd_fleet).toPandas().iloc[:, -1]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


def test_driving_profile_clusters_are_compact_and_deterministic(spark, large_fleet):
    first_run = learning.driving_profiles(spark, large_fleet).toArrow()
    vehicles = first_run.to_pandas()
    features = vehicles[list(profiles.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(vehicles["profile"]).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == vehicles["profile"]).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.5 * (scaled**2).to_numpy().sum()
    repartitioned = load(spark, large_fleet, "telemetry").repartition(5)
    assert_same(profiles.cluster_driving_profiles(repartitioned), first_run)


def test_vehicles_with_identical_features_share_one_profile(spark):
    rows = [make_report(n, n, f"van-{n % 3}") for n in range(59)]
    assignments = profiles.cluster_driving_profiles(make_df(spark, "telemetry", rows))
    assert values(assignments, "dev_id", "profile") == [("van-0", 0), ("van-1", 0)]


def test_cargo_scores_are_squared_mahalanobis_distances(spark, any_fleet):
    readings = cargo.get_cold_chain_readings(load(spark, any_fleet, "telemetry"))
    matrix = np.array(values(readings, "seq", *cargo.READINGS))[:, 1:]
    deviations = matrix - matrix.mean(axis=0)
    expected = (deviations @ np.linalg.inv(np.cov(matrix.T, ddof=0)) * deviations).sum(
        axis=1
    )
    scored = (
        learning.cargo_anomaly_scores(spark, any_fleet).toPandas().sort_values("seq")
    )
    np.testing.assert_allclose(scored["score"], expected, rtol=1e-8)
    assert list(scored["is_anomaly"]) == list(expected > 16.266)


@pytest.mark.parametrize(
    "pressure", ["1013.1d", "0.3 * temperature + 7 * humidity + 1000"]
)
def test_cargo_scores_are_null_when_covariance_is_singular(spark, pressure):
    readings = spark.range(50).selectExpr(
        "sin(id) as temperature", "sqrt(id) as humidity"
    )
    readings = readings.withColumn("pressure", expr(pressure))
    scored = cargo.NormalRange.fit(readings).score(readings)
    assert set(values(scored, "score", "is_anomaly")) == {(None, False)}
