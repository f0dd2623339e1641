"""The device and user registries: changes, lookups, listings and connection settings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
)

from milepost.functions.nulls import is_true, null_to_empty_string, null_to_zero
from milepost.functions.vehicle import derive_device_id
from milepost.scale.joins import join_skewed
from milepost.scale.timeline import Timeline, next_row, last_non_null, running_sum

# The broker's port for each connection mode.
MQTT_PORTS = {"insecure": 1883, "secure": 8883}

_DEVICE_FIELDS = ("device_name", "device_type")


def insert_records(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Insert rows whose key is new. Expects one row per key; missing columns are set to null."""
    new_rows = rows.join(table, key, "anti")
    return table.unionByName(new_rows, allowMissingColumns=True).select(*table.columns)


def update_records(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the non-null fields of ``changes`` (one row per key). Unknown keys are ignored."""
    fields = [name for name in changes.columns if name != key]
    patches = changes.select(key, struct(*fields).alias("patch"))
    updated_cols = {name: coalesce(col("patch")[name], name) for name in fields}
    return (
        table.join(patches, key, "left")
        .withColumns(updated_cols)
        .select(*table.columns)
    )


def delete_records(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove the records whose key occurs in ``keys``."""
    return table.join(keys.select(key).distinct(), key, "anti").select(*table.columns)


def apply_changes(
    registry: DataFrame, changes: DataFrame, key: str, updatable_cols: Sequence[str]
) -> DataFrame:
    """Apply a log of 'create', 'update' and 'delete' changes in ``change_id`` order.

    The log is not replayed row by row. A record's final state depends only on its last delete,
    the first create after that, and the latest subsequent update to each of ``updatable_cols``.
    All three are aggregates, so frequently updated keys do not cause skew.
    """
    change_id = col("change_id")

    def filter_by_op(op: str) -> DataFrame:
        return changes.filter((col("op") == op) & col(key).isNotNull())

    deletes = (
        filter_by_op("delete").groupBy(key).agg(F.max(change_id).alias("deleted_by"))
    )
    value_cols = [
        name for name in registry.columns if name in changes.columns and name != key
    ]
    creates = (
        join_skewed(filter_by_op("create"), deletes, key, "left")
        .filter(col("deleted_by").isNull() | (change_id > col("deleted_by")))
        .groupBy(key)
        .agg(
            min_by(struct(change_id.alias("created_by"), *value_cols), change_id).alias(
                "record"
            )
        )
        .select(key, "record.*")
    )
    remaining = delete_records(registry, deletes, key)
    active = insert_records(
        remaining.selectExpr("*", "bigint(null) as created_by"), creates, key
    )

    def get_latest_update(name: str) -> Column:
        update = when(
            col(name).isNotNull(), struct(change_id, col(name).alias("value"))
        )
        return F.max(update).alias(f"edit_{name}")

    def apply_update(name: str) -> Column:
        is_stale = is_true(col(f"edit_{name}.change_id") < col("created_by"))
        return coalesce(when(~is_stale, col(f"edit_{name}.value")), name)

    updates = (
        filter_by_op("update").groupBy(key).agg(*map(get_latest_update, updatable_cols))
    )
    return (
        active.join(updates, key, "left")
        .withColumns({name: apply_update(name) for name in updatable_cols})
        .select(*registry.columns)
    )


def apply_device_changes(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Register, update and delete devices. New device ids are derived from ``change_id``."""
    return apply_changes(
        devices, _extract_device_changes(changes), "dev_id", _DEVICE_FIELDS
    )


def changed_devices(changes: DataFrame) -> DataFrame:
    """Return the distinct ``dev_id`` values affected by ``changes``, including registrations."""
    return _extract_device_changes(changes).select("dev_id").dropna().distinct()


def build_device_versions(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the version history (SCD Type 2) of every device, including deleted devices.

    A version starts with a row of ``devices``, a registration, or an update that changes a value.
    """
    seeds = devices.select("dev_id", *_DEVICE_FIELDS, lit("create").alias("op"))
    change_log = _extract_device_changes(changes).withColumnRenamed("created_at", "ts")
    change_log = change_log.filter(
        "dev_id is not null and op in ('create', 'update', 'delete')"
    )
    change_log = change_log.unionByName(seeds, allowMissingColumns=True)
    # Seed rows have a null change_id, so they sort first.
    timeline = Timeline(change_log, ["dev_id"], ["change_id"])
    op = col("op")

    existed = last_non_null(when(op != "update", op == "create"), include_current=False)
    valid_changes = timeline.scan(change_log, existed=existed).filter(
        is_true("existed") != (op == "create")
    )

    def sets_field(name: str) -> Column:
        return (op == "create") | ((op == "update") & col(name).isNotNull())

    old_values = {
        f"old_{n}": last_non_null(when(sets_field(n), struct(n)), False)
        for n in _DEVICE_FIELDS
    }
    new_values = {
        n: when(sets_field(n), col(n)).otherwise(col(f"old_{n}.{n}"))
        for n in _DEVICE_FIELDS
    }
    is_unchanged = " and ".join(
        f"{name} <=> old_{name}.{name}" for name in _DEVICE_FIELDS
    )
    with_values = timeline.scan(
        timeline.settle(valid_changes), **old_values
    ).withColumns(new_values)
    transitions = timeline.settle(
        with_values.filter(f"op != 'update' or not ({is_unchanged})")
    )
    version_no = running_sum((op != "delete").cast("bigint"))
    versions = timeline.scan(
        transitions, version_no=version_no, closing=next_row("ts", "op")
    )
    return versions.filter(op != "delete").selectExpr(
        "dev_id",
        "version_no",
        *_DEVICE_FIELDS,
        "change_id",
        "ts as valid_from",
        "closing.ts as valid_to",
        "closing.op as closed_by",
    )


def with_report_counts(versions: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Add ``n_reports``, the number of reports ingested while each device version was valid.

    Takes the difference of a running count at the version's two bounds to avoid a range join.
    """
    max_long = 2**63 - 1
    bounds = versions.selectExpr(
        "dev_id",
        "version_no as id",
        f"""stack(2, -1, coalesce(unix_micros(valid_from), -{max_long}),
            1, coalesce(unix_micros(valid_to), {max_long})) as (sign, time)""",
    )
    reports = telemetry.selectExpr("dev_id", "seq", "0", "unix_micros(ingest_ts)")
    events = bounds.union(reports).withColumn("is_report", col("sign") == 0)
    timeline = Timeline(events, ["dev_id"], ["time", "is_report", "id", "sign"])
    counts = (
        timeline.scan(events, so_far=running_sum(col("is_report").cast("bigint")))
        .filter("not is_report")
        .groupBy("dev_id", col("id").alias("version_no"))
        .agg(expr("greatest(sum(sign * so_far), 0) as n_reports"))
    )
    return versions.join(counts, ["dev_id", "version_no"])


def apply_account_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert, update and delete users. A re-created id keeps none of its previous values."""
    change_log = changes.filter(col("entity") == "account").withColumnsRenamed(
        {"target_id": "account_id", "new_name": "username", "new_kind": "account_role"}
    )
    return apply_changes(
        accounts, change_log, "account_id", ["username", "account_role"]
    )


def lookup(
    keys: DataFrame, records: DataFrame, key_col: str, fields: Sequence[str]
) -> DataFrame:
    """Look up each distinct value of the single-column ``keys`` in ``key_col`` of ``records``.

    ``fields`` lists the id, name and kind columns. If several records match, the one with the
    smallest id is returned.
    """
    lookup_keys = keys.toDF("lookup_key").filter("lookup_key is not null").distinct()
    matches = records.groupBy(col(key_col).alias("lookup_key")).agg(
        F.min(struct(*fields)).alias("hit")
    )
    output_cols = ("record_id", "record_name", "record_kind")
    return lookup_keys.join(matches, "lookup_key", "left").select(
        "lookup_key",
        col("hit").isNotNull().alias("is_found"),
        *(
            col("hit")[field].alias(name)
            for field, name in zip(fields, output_cols, strict=True)
        ),
    )


def build_device_directory(devices: DataFrame) -> DataFrame:
    """Return device names and ids for a dashboard dropdown, numbered in order of name and id."""
    entries = devices.select(
        null_to_empty_string("device_name").alias("__text"),
        col("dev_id").alias("__value"),
    )
    by_name = Timeline(entries, [], entries.columns)
    return by_name.scan(entries, place=running_sum(lit(1))).select(
        "place", *entries.columns
    )


def build_device_endpoints(
    devices: DataFrame, host: str, ports: Mapping[str, int] = MQTT_PORTS
) -> DataFrame:
    """Return MQTT connection settings, one row per device and mode in ``ports``."""
    port_by_mode = map_from_arrays(lit(list(ports)), lit(list(ports.values())))
    return devices.select(
        "*", explode(port_by_mode).alias("mqtt_mode", "mqtt_port")
    ).select(
        "dev_id",
        "mqtt_mode",
        *(
            null_to_empty_string(name).alias(name)
            for name in ("device_name", "device_type")
        ),
        lit(host).alias("mqtt_host"),
        "mqtt_port",
    )


def detect_registry_drift(devices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compare the registry with the name and type that each device last reported."""

    def get_last_reported(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("seq")))

    def has_mismatch(field: str) -> Column:
        reported = col(f"reported_{field}")
        return reported.isNotNull() & ~reported.eqNullSafe(col(f"registered_{field}"))

    registered = devices.selectExpr(
        "dev_id",
        "true as is_registered",
        "device_name as registered_name",
        "device_type as registered_type",
    )
    latest_reported = telemetry.groupBy("dev_id").agg(
        get_last_reported("device_name").alias("reported_name"),
        get_last_reported("device_type").alias("reported_type"),
        count("*").alias("n_reports"),
    )
    finding = (
        when(col("is_registered").isNull(), "unregistered")
        .when(col("n_reports").isNull(), "silent")
        .when(has_mismatch("type"), "type_differs")
        .when(has_mismatch("name"), "name_differs")
        .otherwise("ok")
    )
    return registered.join(latest_reported, "dev_id", "full").select(
        "dev_id",
        finding.alias("finding"),
        "registered_name",
        "registered_type",
        "reported_name",
        "reported_type",
        null_to_zero("n_reports").alias("n_reports"),
    )


def _extract_device_changes(changes: DataFrame) -> DataFrame:
    is_create = col("op") == "create"

    def fill_null_on_create(name: str) -> Column:
        return when(is_create, null_to_empty_string(name)).otherwise(col(name))

    dev_id = when(is_create, derive_device_id(col("change_id"))).otherwise(
        col("target_id")
    )
    return changes.filter(col("entity") == "device").select(
        "change_id",
        "op",
        dev_id.alias("dev_id"),
        fill_null_on_create("new_name").alias("device_name"),
        fill_null_on_create("new_kind").alias("device_type"),
        col("ts").alias("created_at"),
    )
