"""The device listing: a JSON table of all registered devices, each with a nested status field."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.connectivity import get_device_status, build_nested_listing
from milepost.schemas import INPUT_SCHEMAS
from milepost.session import checkpoint
from milepost.sources import layouts
from milepost.sources.tables import Table


class DeviceListing:
    """Materialized join of the registry and status tables.

    If the status table does not exist, all devices are listed as never seen.
    """

    def __init__(
        self, spark: SparkSession, registry_table: str, status_table: str, path: str
    ):
        self._registry = Table.existing(spark, registry_table)
        self._status_table = status_table
        self.table = Table(
            spark, path, layouts.LISTING_LAYOUT.bucketed_like(self._registry.layout)
        )

    def rebuild(self) -> None:
        """Recompute and overwrite the entire listing."""
        self.table.replace(self._entries(None))

    def refresh(self, changes: DataFrame) -> None:
        """Refresh the entry for each ``dev_id`` in ``changes``, or build the listing if missing.

        This is a delta join: only these ids are looked up on both sides, and only their buckets are
        read and written. It uses the current state of both tables, so it is idempotent.
        """
        if not self.table.exists():
            return self.rebuild()
        ids = checkpoint(changes.select("dev_id").distinct())
        self.table.upsert(self._entries(ids), retracted=ids)

    def _entries(self, ids: DataFrame | None) -> DataFrame:
        def read_current(table: Table) -> DataFrame:
            return table.read() if ids is None else table.matching(ids)

        empty_events = self.table.spark.createDataFrame(
            [], INPUT_SCHEMAS["connection_events"]
        ).limit(0)
        # The status table may have been created, with its own layout, since the last call.
        status_table = Table(self.table.spark, self._status_table)
        statuses = (
            read_current(status_table)
            if status_table.exists()
            else get_device_status(empty_events)
        )
        return build_nested_listing(read_current(self._registry), statuses)
