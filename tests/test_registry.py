"""Tests for registry maintenance, connection status and access audits on hand-computed cases."""

from pyspark.sql.functions import lit

from milepost.jobs.exports import export_status_cache, import_status_cache
from milepost.jobs.registry import maintain_accounts
from milepost.operators import access, connectivity, registry
from tests.compare import assert_same
from tests.rows import START, timestamp_at, make_event, make_df, values


def make_change(change_id, op, target_id=None, new_name=None, entity="account"):
    fields = {"op": op, "target_id": target_id, "new_name": new_name, "entity": entity}
    return {"change_id": change_id, "ts": START, **fields}


def test_insert_update_and_delete(spark):
    def make_records(*rows):
        return spark.createDataFrame(rows, "id string, name string")

    df = registry.insert_records(
        make_records(("a", "A")), make_records(("a", "x"), ("b", "B")), "id"
    )
    df = registry.update_records(
        df, make_records(("a", None), ("b", ""), ("c", "C")), "id"
    )
    assert values(df, "id", "name") == [("a", "A"), ("b", "")]
    assert values(
        registry.delete_records(df, make_records(("a", None)), "id"), "id"
    ) == ["b"]


def test_device_is_registered_renamed_and_deleted(spark):
    def apply_changes(*changes):
        changes_df = make_df(
            spark, "registry_changes", [{**c, "entity": "device"} for c in changes]
        )
        devices_df = registry.apply_device_changes(
            make_df(spark, "devices", []), changes_df
        )
        return values(devices_df, "dev_id", "device_name", "device_type")

    dev_id = "trk-6b86b273ff34fce1"
    log = [
        make_change(0, "update", dev_id, "too early"),
        make_change(1, "create", new_name="first"),
    ]
    assert apply_changes(*log) == [(dev_id, "first", "")]
    assert apply_changes(*log, make_change(2, "update", dev_id, "second")) == [
        (dev_id, "second", "")
    ]
    assert (
        apply_changes(
            *log,
            make_change(2, "delete", dev_id),
            make_change(3, "update", dev_id, "gone")
        )
        == []
    )


def test_maintain_accounts_is_idempotent_and_drops_password_hash(spark, tmp_path):
    seed_df = make_df(spark, "accounts", [{"account_id": "u1", "username": "ada"}])
    # Dummy credential, used to verify that the column is not persisted.
    seed_df = seed_df.withColumn("password_hash", lit("made-up"))
    log = [
        make_change(1, "update", "u2", "too early"),
        make_change(2, "create", "u2", "bo"),
    ]

    def run_job(changes):
        return maintain_accounts(
            seed_df, make_df(spark, "registry_changes", changes), str(tmp_path)
        )

    assert values(run_job(log).read(), "username") == ["ada", "bo"]
    assert values(run_job(log).read(), "username") == ["ada", "bo"]
    final_df = run_job([*log, make_change(3, "delete", "u1")]).read()
    assert values(final_df, "username") == ["bo"]
    assert "password_hash" not in final_df.columns


def test_status_cache_round_trip(spark, tmp_path):
    events = [
        make_event(1, 100, "created"),
        make_event(2, 200, "created"),
        make_event(3, 160, "closed"),
    ]
    events.append(make_event(4, 5, "closed", "bus", conn_name="a:1 -> b:2"))
    status_df = connectivity.get_device_status(
        make_df(spark, "connection_events", events)
    )
    assert values(status_df, *status_df.columns) == [
        ("bus", False, None, timestamp_at(5), "b"),
        ("van", True, timestamp_at(200), timestamp_at(160), ""),
    ]
    export_status_cache(status_df, str(tmp_path / "cache"))
    assert_same(import_status_cache(spark, str(tmp_path / "cache")), status_df)


def test_cached_status_is_null_if_any_field_is_unparsable(spark):
    valid_fields = {
        "connected": "true",
        "last_connection": "5",
        "last_disconnection": "0",
        "last_ip": "x",
    }
    invalid_fields = [
        {"connected": "yes"},
        {"last_connection": "5.0"},
        {"last_disconnection": None},
    ]
    entries = [("good", valid_fields)] + [
        ("bad", valid_fields | override) for override in invalid_fields
    ]
    status_df = connectivity.maps_to_status(
        spark.createDataFrame(entries, "dev_id string, fields map<string, string>")
    )
    expected = [("bad", None, None)] * 3 + [("good", True, "x")]
    assert values(status_df, "dev_id", "connected", "last_ip") == expected


def test_topic_access_is_granted_on_username_substring_match(spark):
    requests = [
        {
            "request_id": n,
            "endpoint": "auth/topic",
            "username": "dev-1",
            "routing_key": topic,
        }
        for n, topic in enumerate(["/data/dev-1", "/data/dev-2", "/data/dev-10"])
    ]
    audit_df = access.audit_topic_access(
        make_df(spark, "api_requests", requests), make_df(spark, "accounts", [])
    )
    assert values(audit_df, "request_id", "verdict", "loose_grant") == [
        (0, "allow", False),
        (1, "deny", False),
        (2, "allow", True),
    ]
