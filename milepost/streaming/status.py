"""Tables with one current row per device. State grows with fleet size, not over time."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs.listing import DeviceListing
from milepost.jobs.registry import (
    change_devices,
    is_stale_change,
    get_or_create_device_registry,
)
from milepost.operators.connectivity import get_device_status
from milepost.operators.dashboards import build_fleet_snapshot
from milepost.operators.registry import changed_devices
from milepost.sources import layouts
from milepost.sources.tables import Step, Table
from milepost.streaming.runtime import Output, Run, append_to, start, upsert_into


def start_connectivity(
    events: DataFrame, status_table: str, run: Run, n_devices: int = 0
) -> StreamingQuery:
    """Aggregate connect and disconnect events into a per-device status that never expires.

    A new table is bucketed for ``n_devices``, which matters only for fleets of millions.
    """
    table = Table(
        events.sparkSession, status_table, layouts.DEVICE_LAYOUT.for_fleet(n_devices)
    )
    return _start_status_upsert(get_device_status(events), table, run)


def start_fleet_snapshot(
    reports: DataFrame, snapshot_table: str, run: Run
) -> StreamingQuery:
    """Maintain the latest position, speed and status of every vehicle for the live map."""
    table = Table(reports.sparkSession, snapshot_table, layouts.DEVICE_LAYOUT)
    return _start_status_upsert(build_fleet_snapshot(reports), table, run)


def start_device_listing(
    changes: DataFrame,
    events: DataFrame,
    listing: str,
    run: Run,
    seed: DataFrame,
    registry_table: str,
    status_table: str,
    quarantine: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the registry and status tables, and refresh the listing as they change.

    A new registry is initialized from ``seed``. A change that arrives after one with the same or a
    higher ``change_id`` is not applied. It is written to ``quarantine``, which defaults to
    ``<registry>-quarantine``.
    """
    spark, refresh_lock = seed.sparkSession, Lock()
    registry = get_or_create_device_registry(seed, registry_table)
    statuses = Table(
        spark, status_table, layouts.DEVICE_LAYOUT.bucketed_like(registry.layout)
    )
    listing_view = DeviceListing(spark, registry_table, status_table, listing)

    def refresh_listing(changed_df: DataFrame, _: Step) -> None:
        with refresh_lock:
            listing_view.refresh(changed_df)

    def select_stale_changes(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_stale_change(registry)).withColumn(
            "reason", lit("out_of_order")
        )

    # Write the quarantine first, so that a retried batch is not flagged as stale against its own
    # changes. The registry tracks the changes it has applied, and listing refreshes are idempotent.
    outputs = (
        append_to(
            Table(spark, quarantine or f"{registry.path}-quarantine"),
            select_stale_changes,
        ),
        Output(lambda _: False, lambda batch_df, _: change_devices(registry, batch_df)),
        Output(lambda _: False, refresh_listing, changed_devices),
    )
    listing_output = Output(lambda _: False, refresh_listing)
    return [
        start(changes, run.branch("registry"), *outputs),
        _start_status_upsert(
            get_device_status(events), statuses, run.branch("status"), listing_output
        ),
    ]


def _start_status_upsert(
    status_df: DataFrame, table: Table, run: Run, *extra_outputs: Output
) -> StreamingQuery:
    return start(status_df, run, upsert_into(table), *extra_outputs, mode="update")
