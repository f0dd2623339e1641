"""Registry maintenance jobs: apply change requests, store version history, and import exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from milepost.functions.nulls import is_true
from milepost.operators.connectivity import STATUS_COLUMNS
from milepost.operators.registry import (
    apply_account_changes,
    apply_device_changes,
    changed_devices,
    build_device_versions,
    with_report_counts,
)
from milepost.schemas import INPUT_SCHEMAS
from milepost.session import checkpoint, checkpoint_to_parquet
from milepost.sources import layouts
from milepost.sources.layouts import Layout
from milepost.sources.registry_export import read_device_export
from milepost.sources.tables import Step, Table

_WRITER_ID = "change-log"


def maintain_devices(seed: DataFrame, changes: DataFrame, path: str) -> Table:
    """Apply changes to the device registry at ``path``, creating it from ``seed`` if missing."""
    table = get_or_create_device_registry(seed, path)
    change_devices(table, changes)
    return table


def get_or_create_device_registry(seed: DataFrame, path: str) -> Table:
    """Return the device registry at ``path``, creating it from ``seed`` if missing."""
    table = Table(seed.sparkSession, path)
    if not table.exists():
        table = Table(
            seed.sparkSession, path, layouts.DEVICE_LAYOUT.for_fleet(seed.count())
        )
        table.replace(_select_schema_columns(seed, "devices"))
    return table


def change_devices(registry: Table, changes: DataFrame) -> None:
    """Upsert pending changes into the registry, touching only the affected devices' buckets."""
    pending, step = _get_pending_changes(registry, changes)
    if step:
        ids = checkpoint(changed_devices(pending))
        registry.upsert(
            apply_device_changes(registry.matching(ids), pending), step, retracted=ids
        )


def maintain_accounts(seed: DataFrame, changes: DataFrame, path: str) -> Table:
    """Apply changes to the account registry at ``path``, creating it from ``seed`` if missing."""
    table = Table(seed.sparkSession, path)
    pending, step = _get_pending_changes(table, changes)
    if step or not table.exists():
        current = (
            table.read() if table.exists() else _select_schema_columns(seed, "accounts")
        )
        table.replace(apply_account_changes(current, pending), step)
    return table


def is_stale_change(registry: Table) -> Column:
    """Return a predicate matching changes at or before the last applied ``change_id``."""
    return is_true(col("change_id") <= registry.last_step(_WRITER_ID))


def store_device_history(
    devices: DataFrame, changes: DataFrame, telemetry: DataFrame, path: str
) -> Table:
    """Overwrite the history table with every device version and its report count."""
    table = Table(devices.sparkSession, path)
    table.replace(
        with_report_counts(
            checkpoint_to_parquet(build_device_versions(devices, changes)), telemetry
        )
    )
    return table


def import_devices(
    spark: SparkSession,
    export_path: str,
    registry_path: str,
    status_path: str,
    quarantine_path: str,
) -> None:
    """Overwrite the registry and status tables from the backend's JSON export.

    A malformed document may contain a private key anywhere, so the quarantine table stores only
    its rejection reason, its SHA-256 and, if recoverable, its id. If the export has no valid
    documents and either table already exists, raise ``ValueError`` without writing anything.
    """
    devices = read_device_export(spark, export_path)
    layout = layouts.DEVICE_LAYOUT.for_fleet(devices.count())
    registry, statuses = (
        Table(spark, path, layout) for path in (registry_path, status_path)
    )
    if (registry.exists() or statuses.exists()) and devices.filter(
        "reason is null"
    ).isEmpty():
        raise ValueError(
            f"{export_path} holds no usable device, so the stored tables stay as they are"
        )
    rejected = (
        devices.filter("reason is not null")
        .select("reason", "dev_id", "sha256")
        .distinct()
    )
    Table(spark, quarantine_path, Layout(key=("sha256",))).append_new(rejected)
    latest = max_by(struct("*"), struct("created_at", "sha256")).alias("device")
    valid_devices = (
        devices.filter("reason is null")
        .groupBy("dev_id")
        .agg(latest)
        .select("device.*")
    )
    statuses.replace(valid_devices.select("dev_id", *STATUS_COLUMNS))
    registry.replace(_select_schema_columns(valid_devices, "devices"))


def _get_pending_changes(
    table: Table, changes: DataFrame
) -> tuple[DataFrame, Step | None]:
    """Return the unapplied changes and the step to commit with them, if any.

    The last ``change_id`` is committed together with the registry, so no change is applied twice.
    """
    pending = changes.filter(~is_stale_change(table))
    max_change_id = pending.agg(F.max("change_id")).first()[0]
    return pending, None if max_change_id is None else Step(_WRITER_ID, max_change_id)


def _select_schema_columns(df: DataFrame, schema_name: str) -> DataFrame:
    """Select only the schema's columns, dropping any private keys, password hashes and tokens."""
    return df.select(*StructType.fromDDL(INPUT_SCHEMAS[schema_name]).fieldNames())
