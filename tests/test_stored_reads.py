"""Tests for clustered, bucketed and searchable tables. All rows and payloads are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import floor, unix_seconds

from milepost.jobs.locating import locate_summaries, write_bucketed_tables
from milepost.operators.history import read_clustered_history, filter_history
from milepost.plans.storage import CLUSTERING_COLUMNS, cluster_summaries
from milepost.scale.zorder import with_z_cell
from milepost.sources.bucketed import get_catalog_table_name
from milepost.sources.clustered import ClusteredTable
from milepost.sources.files import Folder
from milepost.sources.inputs import load
from milepost.sources.tables import Table
from tests.compare import assert_same, get_physical_plan, run_sql, collect_scan_metrics
from tests.rows import (
    DESTINATION,
    EPOCH,
    ORIGIN,
    timestamp_at,
    make_df,
    make_report,
    values,
)

DAY = 86_400


def mean_read_costs(df) -> list[float]:
    """Return the mean fraction of rows scanned to look up a rare value, per clustering column.

    A file is scanned if its min/max range contains the value.
    """
    df = df.withColumn("ts", floor(unix_seconds("ts") / 3_600)).toPandas()
    costs = []
    assert set(df["file_no"]) == set(range(df["file_no"].max() + 1)) <= set(range(256))
    for column in CLUSTERING_COLUMNS:
        stats = df.groupby("file_no")[column].agg(["min", "max", "size"])
        frequencies = df[column].value_counts(normalize=True)
        rare_values = frequencies.index[frequencies < 0.02]
        rows_scanned = (
            stats["size"][(stats["min"] <= v) & (v <= stats["max"])].sum()
            for v in rare_values
        )
        costs.append(sum(rows_scanned) / len(rare_values) / len(df))
    return costs


def test_clustering_preserves_summaries_and_enables_data_skipping(spark, fleet):
    clustered_df = cluster_summaries(spark, fleet)
    expected_sql = "SELECT dev_id, ts, route_hash, tag, payload.count, payload.delta_sum FROM summaries"
    assert_same(clustered_df.drop("file_no"), run_sql(fleet, expected_sql))
    assert max(mean_read_costs(clustered_df)) <= 0.25


@pytest.mark.parametrize("hot_share", [0, 0.33, 0.97])
def test_z_order_clusters_on_every_independent_column(spark, hot_share):
    def build_skewed_expr(salt: int) -> str:
        is_hot = f"pmod(hash(id, {salt}), 100) < {100 * hot_share}"
        return f"if({is_hot}, 500, 100 + pmod(xxhash64(id, {salt}), 800))"

    columns = (
        f"string({build_skewed_expr(1)}) route_hash",
        f"string({build_skewed_expr(2)}) tag",
    )
    df = spark.range(40_000).selectExpr(
        "id", *columns, f"timestamp({build_skewed_expr(3)} * 3600) ts"
    )
    clustered_df = with_z_cell(df, CLUSTERING_COLUMNS, 256, "file_no")
    assert max(mean_read_costs(clustered_df)) <= 0.25
    assert (
        max(values(clustered_df.groupBy("file_no").count(), "count")) < 4 * 40_000 / 256
    )


def test_clustered_reads_skip_files_and_return_all_matching_rows(
    spark, fleet, tmp_path
):
    summaries_df = load(spark, fleet, "summaries")
    ClusteredTable(spark, str(tmp_path)).rewrite(summaries_df, CLUSTERING_COLUMNS, 64)
    table = ClusteredTable(spark, str(tmp_path))
    sample = summaries_df.first()
    hour = {
        "start": timestamp_at(sample.ts_unix - EPOCH),
        "end": timestamp_at(sample.ts_unix - EPOCH + 3_600),
    }
    for filters in {"tag": "diag"}, {"route_hash": sample.route_hash}, hour:
        result_df = read_clustered_history(table, **filters)
        keys = "dev_id", "ts", "route_hash"
        assert (
            values(result_df, *keys)
            == values(filter_history(summaries_df, **filters), *keys)
            != []
        )
        metrics = collect_scan_metrics(result_df)
        assert (
            metrics["numFiles"] <= 16
            and metrics["numOutputRows"] < summaries_df.count() / 4
        )
    assert read_clustered_history(table, tag="\U0010ffff").collect() == []


def test_failed_rewrite_leaves_clustered_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped")

    table = ClusteredTable(spark, str(tmp_path))
    rows = [
        make_report(seq, seq, tag=tag) for seq, tag in enumerate(["d", None, "evt"])
    ]
    table.rewrite(make_df(spark, "telemetry", rows), ["tag", "speed"], 8)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_publish)
        table.rewrite(table.read().where("seq = 0"), ["ts"], 2)
    assert values(table.read(), "seq") == [0, 1, 2]


def test_locate_summaries_joins_bucketed_tables_without_shuffle(spark, tmp_path):
    rows = [
        make_report(1, DAY - 9, speed=61),
        make_report(2, DAY - 9, speed=99),
        make_report(3, DAY - 5, pos=DESTINATION, speed=70, speed_limit=None),
        make_report(4, DAY - 1, pos={"lat": 1.0}, speed=65),
        make_report(5, DAY, pos=None, speed=None),
        make_report(6, DAY, speed=99),
        make_report(7, DAY + 10, route_end=None),
        make_report(8, DAY, "bus"),
    ]
    table_paths = str(tmp_path / "raw"), str(tmp_path / "it's summaries")
    write_bucketed_tables(make_df(spark, "telemetry", rows), *table_paths)
    for path in table_paths:
        spark.sql(f"drop table {get_catalog_table_name(Folder(spark, path))}")

    located_df = locate_summaries(spark, *table_paths, tasks=32)
    columns = (
        "dev_id",
        "count",
        "is_pirate",
        "n_raw",
        "lat",
        "top_speed",
        "speeding_seq",
    )
    assert values(located_df, *columns) == [
        ("bus", 1, False, 1, ORIGIN["lat"], 40, None),
        ("van", 1, True, 1, None, None, None),
        ("van", 3, True, 3, DESTINATION["lat"], 70, 1),
    ]
    assert (
        "Exchange" not in get_physical_plan(located_df)
        and located_df.rdd.getNumPartitions() == 32
    )
    filtered_df = locate_summaries(
        spark, *table_paths, timestamp_at(DAY), timestamp_at(DAY + 10), "van"
    )
    assert values(filtered_df, "ts_unix", "n_raw") == [(EPOCH + DAY, 3)]
    assert (
        get_physical_plan(filtered_df).count("SelectedBucketsCount: 1 out of 16") == 2
    )
