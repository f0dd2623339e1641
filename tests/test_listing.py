"""Tests for registry imports and device listing refreshes. All documents and keys are synthetic."""

import json

import pytest

from milepost.jobs.listing import DeviceListing
from milepost.jobs.registry import import_devices, get_or_create_device_registry
from milepost.operators.connectivity import get_device_status
from milepost.sources import layouts
from milepost.sources.registry_export import read_device_export
from milepost.sources.tables import Table
from milepost.streaming.status import start_device_listing
from tests.rows import make_event, make_df, values

A, B, C = (
    json.dumps({"id": n, "name": '},{"', "status": {"connected": True}}) for n in "abc"
)

EXPORTS = {
    "lines after a list": (f"[1]\n{A}\n{B}\n{C}", "abc", 1),
    "lines after an empty list": (f"[]\n{A}\n{B}\n{C}", "abc", 1),
    "lines after an open list": (f"[1\n{A}\n{B}\n{C}", "abc", 1),
    "array with a missing brace": (f"[{A}, {B[:-1]}, {C}]", "ac", 1),
    "array whose last lacks its brace": (f"[\n{A},\n{B},\n{C[:-1]}\n]\n", "ab", 1),
    "array that is cut short": (f"[{A},{B},{C[:20]}", "ab", 1),
    "array with other values": (f'[{A}, 7, "x", [{B}], {C}]', "ac", 3),
    "empty array": (" [ ]", "", 0),
}


@pytest.mark.parametrize("case", EXPORTS)
def test_malformed_document_does_not_affect_valid_documents(spark, tmp_path, case):
    text, valid_ids, n_malformed = EXPORTS[case]
    (tmp_path / "an export.json").write_text(text)
    (tmp_path / "lines.json").write_text('{"_id": "z"}\n')
    actual = values(read_device_export(spark, str(tmp_path)), "reason", "dev_id")
    assert actual == [("json", None)] * n_malformed + [
        (None, dev_id) for dev_id in f"{valid_ids}z"
    ]


@pytest.mark.parametrize("unreadable", ["<html>Bad gateway</html>", "[]", ""])
def test_unreadable_export_leaves_tables_unchanged(spark, tmp_path, unreadable):
    export_path = tmp_path / "export.json"
    output_dir = tmp_path / "out"
    table_paths = [
        str(output_dir / name) for name in ("registry", "status", "quarantine")
    ]
    export_path.write_text(A)
    import_devices(spark, str(export_path), *table_paths)
    files_before = set(output_dir.rglob("*"))
    export_path.write_text(unreadable)
    with pytest.raises(ValueError, match="no usable device"):
        import_devices(spark, str(export_path), *table_paths)
    assert set(output_dir.rglob("*")) == files_before


def test_single_change_rewrites_one_bucket_and_listing_matches_rebuild(spark, site):
    seed_df = make_df(spark, "devices", [{"dev_id": f"van-{n}"} for n in range(100)])
    table_paths = site.path("registry"), site.path("status")

    def start_job():
        streams = site.follow("registry_changes"), site.follow("connection_events")
        return start_device_listing(
            *streams, site.path(), site.run, seed_df, *table_paths
        )

    def make_change(change_id: int, op: str, target_id: str | None) -> dict:
        return {
            "change_id": change_id,
            "entity": "device",
            "op": op,
            "target_id": target_id,
        }

    def list_data_files() -> set[str]:
        return {
            f
            for path in (site.path(), *table_paths)
            for f in Table(spark, path).read().inputFiles()
        }

    connect_events = (make_event(n, 5, "created", f"van-{n}") for n in range(100))
    site.deliver(start_job, *connect_events, name="connection_events")
    for name, row in [
        ("registry_changes", make_change(5, "update", "van-1") | {"new_name": "Ott"}),
        ("registry_changes", make_change(6, "delete", "van-2")),
        ("registry_changes", make_change(7, "create", None)),
        ("connection_events", make_event(100, 6, "closed", "van-1")),
    ]:
        files_before = list_data_files()
        site.deliver(start_job, row, name=name)
        assert (len(files_before), len(files_before - list_data_files())) == (3 * 16, 2)
    out_of_order_change = make_change(4, "delete", "van-3")
    site.deliver_and_crash(
        start_job, "table", False, out_of_order_change, name="registry_changes"
    )
    assert site.stored("change_id", "reason", table="registry-quarantine") == [
        (4, "out_of_order")
    ]

    DeviceListing(spark, *table_paths, site.path("rebuilt")).rebuild()
    columns = "dev_id", "device_name", "status.connected", "status.last_disconnection"
    listing_rows = site.stored(*columns)
    assert (
        listing_rows == site.stored(*columns, table="rebuilt")
        and len(listing_rows) == 100
    )
    assert ("van-1", "Ott", False) in [row[:3] for row in listing_rows]


@pytest.mark.parametrize("n_devices", [1_000, 3_000])
def test_rows_rewritten_per_change_do_not_grow_with_fleet_size(
    spark, tmp_path, monkeypatch, n_devices
):
    monkeypatch.setattr(layouts, "DEVICES_PER_BUCKET", 50)
    registry, status, listing = (
        str(tmp_path / name) for name in ("registry", "status", "listing")
    )
    seed_df = spark.range(n_devices).selectExpr(
        "concat('d', id) as dev_id",
        "'' as device_name",
        "'' as device_type",
        "now() as created_at",
    )
    get_or_create_device_registry(seed_df, registry)
    view = DeviceListing(spark, registry, status, listing)
    view.rebuild()
    files_before = set(view.table.read().inputFiles())

    events_df = seed_df.filter("dev_id = 'd7'").selectExpr(
        "1L as seq",
        "'connection.created' as routing_key",
        "dev_id as username",
        "'' as conn_name",
        "created_at as ts",
    )
    Table(spark, status, layouts.DEVICE_LAYOUT.for_fleet(5_000)).upsert(
        get_device_status(events_df)
    )
    view.refresh(get_device_status(events_df))

    listing_df = view.table.read()
    assert (
        spark.read.text(list(set(listing_df.inputFiles()) - files_before)).count() < 80
    )
    assert listing_df.count() == n_devices
    assert values(listing_df.filter("status.connected"), "dev_id", "device_name") == [
        ("d7", "")
    ]
