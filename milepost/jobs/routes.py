"""Jobs that store prepared routes and the reports built from recorded traces."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.operators import routes, traces
from milepost.session import checkpoint
from milepost.sources import layouts
from milepost.sources.layouts import Layout
from milepost.sources.tables import Table


def store_routes(
    plans: DataFrame,
    geocode_responses: DataFrame,
    route_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Upsert valid plans with their segments, quarantine the rest, and return all prepared plans."""
    spark = plans.sparkSession
    prepared = checkpoint(
        routes.prepare_routes(plans, routes.build_address_book(geocode_responses))
    )
    is_valid = col("outcome") == "ok"
    valid = prepared.filter(is_valid).drop("outcome")
    failed = prepared.filter(~is_valid).selectExpr("trip_id", "outcome as reason")
    for path, upserts, deletes in (
        (route_path, valid, failed),
        (quarantine_path, failed, valid),
    ):
        Table(spark, path, layouts.TRIP_LAYOUT).upsert(
            upserts, retracted=deletes.select("trip_id")
        )
    return prepared


def store_reports(
    samples: DataFrame,
    devices: DataFrame,
    path: str,
    period_ms: int = traces.PUBLISH_PERIOD_MS,
) -> Table:
    """Build reports from the GPS samples of complete trips and upsert them, partitioned by day."""
    table = Table(
        samples.sparkSession, path, Layout(key=("trip_id", "sample_no"), time="ts")
    )
    table.upsert(traces.build_reports(samples, devices, period_ms))
    return table
