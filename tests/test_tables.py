"""Tests for table storage: atomic writes, upserts, idempotency, layout and retention."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct
from milepost.plans.storage import write_timeseries_layout
from milepost.sources import files, layouts
from milepost.sources.files import Folder
from milepost.sources.layouts import Layout
from milepost.sources.tables import Step, Table
from tests.compare import assert_same, run_sql, collect_scan_metrics
from tests.rows import timestamp_at, make_df, make_report, values

DAY = 86_400
KEY_AND_TAG = ("dev_id", "ts", "tag")
KEYED_LAYOUT = Layout(key=("dev_id", "ts"), time="ts", keep=("tag",))


@pytest.fixture
def reports(spark):
    return lambda *rows: make_df(spark, "telemetry", rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), KEYED_LAYOUT)


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))


def test_upsert_updates_all_except_preserved_columns(table, reports):
    table.append(
        reports(make_report(1, 0, tag="old"), make_report(2, 1), make_report(3, DAY))
    )
    table.upsert(
        reports(make_report(4, 0, tag="new", speed=None), make_report(5, 2, tag="new"))
    )
    expected = [(2, "d", 40.0), (3, "d", 40.0), (4, "old", None), (5, "new", 40.0)]
    assert values(table.read(), "seq", "tag", "speed") == expected
    assert table.reclaim() == []
    assert (
        values(table.spark.read.parquet(table.path), "seq", "tag", "speed") == expected
    )


def test_upsert_deletes_retracted_keys_and_their_preserved_values(table, reports):
    table.append(
        reports(make_report(1, 0, tag="old"), make_report(2, DAY), make_report(3, 1))
    )
    retracted_df = reports(make_report(0, 0), make_report(0, DAY)).select(
        "dev_id", "ts"
    )
    table.upsert(reports(make_report(4, 0, tag="new")), retracted=retracted_df)
    assert values(table.read(), "seq", "tag") == [(3, "d"), (4, "new")]


def test_append_new_skips_existing_keys(table, reports):
    table.append_new(reports(make_report(1, 0)))
    table.append_new(reports(make_report(2, 0), make_report(3, 0, "bus")))
    assert values(table.read(), "seq") == [1, 3]


def test_append_is_idempotent_per_writer_and_step(table, reports):
    for step in (Step("one", 0), Step("one", 0), Step("two", 0)):
        table.append(reports(make_report(1, 0, step.writer)), step)
    assert values(table.read(), "dev_id") == ["one", "two"]


def test_failure_before_manifest_commit_leaves_table_unchanged(
    table, reports, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped")

    table.append(reports(make_report(1, 0)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_publish)
        table.replace(reports(make_report(2, 0), make_report(3, 1)))
    assert values(table.read(), "seq") == [1]
    table.append(reports(make_report(4, 2)))
    assert values(table.read(), "seq") == [1, 4]


def test_reader_snapshot_is_isolated_from_partition_overwrite(table, reports):
    table.append(reports(make_report(1, 0), make_report(2, DAY)))
    snapshot_df = table.read()
    table.replace(reports(make_report(3, 5)))
    assert values(snapshot_df, "seq") == [1, 2]
    assert values(table.read(), "seq") == [2, 3]


def test_rows_scanned_per_batch_stay_constant_as_partition_grows(table, reports):
    rows_read = []
    for start in range(0, 1_000, 50):
        batch_df = reports(
            *(make_report(second, second) for second in range(start, start + 51))
        )
        if table.exists():
            execution = table.near(batch_df)._jdf.queryExecution()
            execution.toRdd().count()
            scan = execution.executedPlan().collectLeaves().head()
            assert "GreaterThanOrEqual(ts," in scan.metadata().apply("PushedFilters")
            rows_read.append(scan.metrics().apply("numOutputRows").value())
        table.append(batch_df)
    assert rows_read == [51] * 19


def test_cost_of_batch_with_late_row_does_not_grow_with_history(
    spark, tmp_path, reports
):
    table = Table(spark, str(tmp_path / "raw"), replace(layouts.RAW_LAYOUT, buckets=2))
    files_opened, rows_read = [], []
    for batch_id in range(1, 51):
        on_time_rows = [
            make_report(batch_id, 10 * batch_id, f"van-{n}") for n in range(8)
        ]
        late_row = make_report(0, 10 * (batch_id // 2) + batch_id % 2, "bus")
        batch_df = reports(
            *on_time_rows, late_row, make_report(0, 10 * batch_id - 10, "van-0")
        ).select(*KEY_AND_TAG)
        if table.exists():
            metrics = collect_scan_metrics(table.near(batch_df))
            files_opened.append(metrics["numFiles"])
            rows_read.append(metrics["numOutputRows"])
        table.append_new(batch_df)
    assert table.read().count() == 50 * 9 + 1
    assert max(files_opened[10:]) <= max(files_opened[:10]) <= 5
    assert max(rows_read[10:]) <= max(rows_read[:10]) <= 20
    manifest_sizes = [
        path.stat().st_size for path in Path(table.path, "_current").glob("*.json")
    ]
    assert len(manifest_sizes) == 50 and max(manifest_sizes) - min(manifest_sizes) < 10


def test_upsert_rewrites_only_affected_hour_and_bucket(spark, tmp_path, reports):
    table = Table(spark, str(tmp_path / "raw"), layouts.RAW_LAYOUT)
    table.append(
        reports(
            *(make_report(n, n % 3 * 3_600, ("van", "bus")[n // 3]) for n in range(6))
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(reports(make_report(9, 3_600)))
    assert values(table.read(), "seq") == [0, 2, 3, 4, 5, 9]
    [rewritten_file] = files_before - set(table.read().inputFiles())
    assert len(files_before) == 6 and "utc_hour=1/" in rewritten_file


def test_sparse_daily_load_writes_one_file_and_supports_key_lookups(
    spark, tmp_path, reports
):
    table = Table(spark, str(tmp_path / "raw"), layouts.RAW_LAYOUT)
    table.append(reports(*(make_report(n, 200 * n) for n in range(400))))
    assert len(list_data_files(table)) == 1
    table.append_new(reports(make_report(400, 200), make_report(401, 201)))
    table.upsert(reports(make_report(402, 400), make_report(403, 201)))
    assert values(table.read(), "seq") == [0, 1, *range(3, 400), 402, 403]


def test_recreating_dropped_partition_does_not_restore_rows_from_another_run(
    spark, table, reports, monkeypatch
):
    table.append(reports(make_report(1, 0), make_report(2, DAY)))
    monkeypatch.setattr(files, "_OWN_NAMES", set())
    table.drop_days([date(2025, 3, 8)])
    for seq in (3, 4, 5):
        table.upsert(reports(make_report(seq, DAY)))
    table.append_new(reports(make_report(6, 0)))
    table.reclaim()
    assert values(Table.existing(spark, table.path).read(), "seq") == [5, 6]


def test_concurrent_write_conflict_fails_later_commit(
    spark, table, reports, monkeypatch
):
    table.append(reports(make_report(1, 0)))
    other_writer = Table(spark, table.path)
    original_publish = Folder.publish_text

    def publish_after_concurrent_write(folder: Folder, name: str, text: str) -> None:
        monkeypatch.undo()
        assert other_writer.reclaim() == []
        other_writer.append(reports(make_report(2, 1)))
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.replace(reports(make_report(3, 2)))
    assert values(table.read(), "seq") == [1, 2]


def test_empty_table_persists_layout_and_schema(spark, table, reports):
    with pytest.raises(FileNotFoundError):
        Table.existing(spark, table.path)
    table.append(reports())
    reopened = Table.existing(spark, table.path)
    assert (reopened.layout.time, values(reopened.read(), "seq")) == ("ts", [])


def test_layout_preserves_rows_and_assigns_one_bucket_per_device(spark, fleet):
    layout_df = write_timeseries_layout(spark, fleet)
    expected_sql = """
        SELECT ts::DATE AS utc_day, dev_id, count(*) AS n_rows, min(ts) AS first_ts,
            max(ts) AS last_ts, min(seq) AS min_seq, max(seq) AS max_seq
        FROM telemetry GROUP BY ALL"""
    assert_same(layout_df.drop("bucket"), run_sql(fleet, expected_sql))
    bucket_counts_df = layout_df.groupBy("dev_id").agg(
        count_distinct("bucket").alias("n")
    )
    assert set(values(bucket_counts_df, "n")) == {1}
    buckets = set(values(layout_df, "bucket"))
    assert buckets <= set(range(16)) and len(buckets) > 12
