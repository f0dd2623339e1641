"""Per-vehicle telemetry summaries over ten-second tumbling windows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    expr,
    least,
    lit,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from milepost.functions.clock import window_end
from milepost.functions.geo import route_hash
from milepost.functions.nulls import is_true, null_to_zero
from milepost.functions.vehicle import (
    FOOD,
    UNKNOWN_DEVICE,
    VALUABLE,
    is_speeding,
    sensor_reading,
)
from milepost.operators.ingest import REQUIRED_COLUMNS
from milepost.scale.groups import Group, map_groups
from milepost.scale.timeline import Timeline
from milepost.schemas import SUMMARY_FIELDS
from milepost.sources import documents

WINDOW_SECONDS = 10
LATENESS_SECONDS = 5

GENERIC = "generic"

# The fields of each kind of dashboard document, in serialization order.
_LEADING_FIELDS = ("avg_speed", "count", "delta_sum", "speed_limit")
_TRAILING_FIELDS = (
    "avg_consumption",
    "min_consumption",
    "max_consumption",
    "status",
    "device_name",
    "is_pirate",
)
_KIND_SPECIFIC_FIELDS = {
    FOOD: ("avg_humidity", "avg_pressure", "avg_temperature", "min_speed", "max_speed"),
    VALUABLE: ("collision", "alarm", "avg_vibration", "min_speed", "max_speed"),
    GENERIC: ("max_speed", "min_speed"),
}

# Averaged sensors mapped to their cargo type, followed by the boolean flag sensors.
_AVERAGED_SENSORS = {
    "temperature": FOOD,
    "humidity": FOOD,
    "pressure": FOOD,
    "vibration": VALUABLE,
}
_FLAGS = ("alarm", "collision")
# The merge function for each column of a partial window aggregate.
_MERGE_FUNCTIONS = {
    "first": F.min,
    "last": F.max,
    **dict.fromkeys(("count", "delta_sum", *_AVERAGED_SENSORS), F.sum),
    **dict.fromkeys(("is_pirate", FOOD, VALUABLE, *_FLAGS), bool_or),
}

WindowFunction = Callable[[tuple, pd.DataFrame], Mapping[str, Any] | None]


def is_summarizable() -> Column:
    """Return whether a report identifies its vehicle and has all required columns populated."""
    has_required_cols = " and ".join(f"{name} is not null" for name in REQUIRED_COLUMNS)
    return (col("dev_id") != UNKNOWN_DEVICE) & expr(has_required_cols)


def summarize_windows(
    reports: DataFrame,
    time: str = "ts",
    order: Sequence[str] = ("ts", "seq"),
    seconds: int = WINDOW_SECONDS,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one summary per vehicle and epoch-aligned window of ``time``, ending at ``ts_unix``.

    In the given ``order``, a window's first report supplies the route, tag, name and speed limit,
    and its last supplies the status and the speed and consumption statistics. ``is_pirate`` is true
    if any report was speeding. Sensor means divide by the total report count, so a missing reading
    counts as 0. ``extra_aggs`` adds named aggregates.

    This is a single aggregation with map-side combining.
    """
    return finalize_windows(
        build_partial_windows(reports, time, order, seconds, **extra_aggs), *extra_aggs
    )


def build_partial_windows(
    reports: DataFrame,
    time: str,
    order: Sequence[str],
    seconds: int,
    **extra_aggs: Column,
) -> DataFrame:
    """Build mergeable partial aggregates, keyed by ``dev_id`` and window end ``ts``."""
    partial_cols = _partial_window_columns(time, order, seconds)
    aggs = (
        merge(partial_cols[name]).alias(name)
        for name, merge in _MERGE_FUNCTIONS.items()
    )
    windows = reports.where(col(time).isNotNull()).groupBy(
        "dev_id", partial_cols["ts"].alias("ts")
    )
    return windows.agg(
        *aggs, *(aggregate.alias(name) for name, aggregate in extra_aggs.items())
    )


def merge_partials(partials: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates from :func:`build_partial_windows` into one row per window."""
    return partials.groupBy("dev_id", "ts").agg(
        *(merge(name).alias(name) for name, merge in _MERGE_FUNCTIONS.items()),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def combine_in_tasks(reports: DataFrame, time: str, seconds: int) -> DataFrame:
    """Pre-aggregate reports within each task, ordered by ``time`` and ``seq``.

    This is the map-side equivalent of :func:`build_partial_windows`. Streaming aggregations are
    stateful, so it aggregates Arrow batches instead. ``clock`` is the maximum
    :func:`clamp_to_arrival_time` of a window's rows.
    """
    partial_cols = _partial_window_columns(time, (time, "seq"), seconds)
    partial_cols["clock"] = clamp_to_arrival_time(reports, time)
    partials = reports.select(
        "dev_id", *(value.alias(name) for name, value in partial_cols.items())
    )
    key = ["dev_id", "ts"]
    boundary_aggs = {"first": "min", "last": "max"}
    aggs = {
        name: "sum" if merge is F.sum else "any"
        for name, merge in _MERGE_FUNCTIONS.items()
    }
    aggs |= boundary_aggs | {"clock": "max"}

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.take(
                np.lexsort(batch["first"].field("place").flatten()[::-1])
            )
            input_cols = dict(zip(sorted_batch.column_names, sorted_batch.columns))
            input_cols |= dict.fromkeys(boundary_aggs, np.arange(len(sorted_batch)))
            windows = (
                pa.table(input_cols).group_by(key, False).aggregate(list(aggs.items()))
            )
            output_cols = {name: windows[f"{name}_{agg}"] for name, agg in aggs.items()}
            output_cols |= {
                name: sorted_batch[name].take(output_cols[name])
                for name in boundary_aggs
            }
            yield from pa.table(
                {name: windows[name] for name in key} | output_cols
            ).to_batches()

    return partials.dropna(subset="ts").mapInArrow(
        aggregate_batches, partials.schema.toNullable()
    )


def clamp_to_arrival_time(reports: DataFrame, time: str) -> Column:
    """Return the ``time`` column, capped at ``ingest_ts`` when that is available."""
    return least(time, "ingest_ts") if "ingest_ts" in reports.columns else col(time)


def finalize_windows(windows: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert partial aggregates to the summaries described in :func:`summarize_windows`."""
    cargo_kind = when(col(FOOD), FOOD).when(col(VALUABLE), VALUABLE).otherwise(GENERIC)
    return windows.select(
        "dev_id",
        unix_seconds("ts").alias("ts_unix"),
        report_route_hash("first").alias("route_hash"),
        "first.tag",
        "first.device_name",
        "first.speed_limit",
        "count",
        null_to_zero("delta_sum").alias("delta_sum"),
        *(
            null_to_zero(f"last.{metric}_stats.{stat}").alias(f"{stat}_{metric}")
            for metric in ("speed", "consumption")
            for stat in ("avg", "min", "max")
        ),
        "last.status",
        "is_pirate",
        cargo_kind.alias("kind"),
        *(
            when(cargo_kind == kind, null_to_zero(name) / col("count")).alias(
                f"avg_{name}"
            )
            for name, kind in _AVERAGED_SENSORS.items()
        ),
        *(when(cargo_kind == VALUABLE, is_true(name)).alias(name) for name in _FLAGS),
        *extra_cols,
    )


def report_route_hash(report_col: str) -> Column:
    """Return the route hash of the report in the struct column ``report_col``."""
    return route_hash(col(f"{report_col}.route_start"), col(f"{report_col}.route_end"))


def to_stored(summaries: DataFrame) -> DataFrame:
    """Convert summaries to the summary table schema, with the current time as insertion time."""
    return summaries.select(
        "dev_id",
        timestamp_seconds("ts_unix").alias("ts"),
        "route_hash",
        "ts_unix",
        current_timestamp().alias("insertion_time"),
        "tag",
        struct(*SUMMARY_FIELDS).alias("payload"),
    )


def from_stored(stored: DataFrame) -> DataFrame:
    """Flatten summary table rows to the schema returned by :func:`summarize_windows`."""
    return stored.select("*", "payload.*", _infer_stored_kind().alias("kind")).select(
        "dev_id",
        "ts_unix",
        "route_hash",
        "tag",
        "device_name",
        "speed_limit",
        "count",
        "delta_sum",
        "avg_speed",
        "min_speed",
        "max_speed",
        "avg_consumption",
        "min_consumption",
        "max_consumption",
        "status",
        "is_pirate",
        "kind",
        "avg_temperature",
        "avg_humidity",
        "avg_pressure",
        "avg_vibration",
        "alarm",
        "collision",
    )


def with_summary_json(stored: DataFrame) -> DataFrame:
    """Add ``kind`` and ``summary_json``, the document that dashboards read, to stored summaries."""
    # Format all doubles in one transform to keep the generated code small enough to compile.
    double_fields = [
        name for name, dtype in SUMMARY_FIELDS.items() if dtype == "double"
    ]
    rounded = transform(
        array(*(f"payload.{name}" for name in double_fields)), documents.two_decimals
    )

    @cache
    def format_field(name: str) -> Column:
        if name in double_fields:
            text = col("_rounded")[double_fields.index(name)]
        elif SUMMARY_FIELDS[name] == "string":
            text = documents.to_json_literal(col(f"payload.{name}"))
        else:
            text = col(f"payload.{name}").cast("string")
        return concat(lit(f'"{name}": '), coalesce(text, lit("null")))

    kind_fields = (
        when(col("kind") == kind, concat_ws(", ", *map(format_field, names)))
        for kind, names in _KIND_SPECIFIC_FIELDS.items()
    )
    json_body = concat_ws(
        ", ",
        *map(format_field, _LEADING_FIELDS),
        *kind_fields,
        *map(format_field, _TRAILING_FIELDS),
    )
    return (
        stored.withColumns({"kind": _infer_stored_kind(), "_rounded": rounded})
        .withColumn("summary_json", concat(lit("{"), json_body, lit("}")))
        .drop("_rounded")
    )


def apply_per_window(
    reports: DataFrame,
    func: WindowFunction,
    schema: str,
    seconds: int = WINDOW_SECONDS,
    condense: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Run ``func((dev_id, ts_unix), rows)`` on each window's rows in ``(ts, seq)`` order.

    ``func`` returns a mapping with the fields of ``schema``, or None to emit nothing. It receives a
    whole window at once, which can be very large when many devices share an id. Pass ``condense``
    to keep those windows distributed: it runs first on slices of oversized windows, and must reduce
    any ordered slice to the few rows that ``func`` needs from it.

    If order does not matter, use :mod:`milepost.operators.window_aggregates`, which never collects
    a whole window and also supports streaming.
    """
    key, order = ["dev_id", "ts_unix"], ["ts", "seq"]
    windowed = reports.withColumn("ts_unix", window_end("ts", seconds))
    timeline = Timeline(windowed, key, order) if condense else None
    if timeline and timeline.is_split:
        oversized = timeline.sliced(timeline.hot_rows(windowed))
        condensed = map_groups(
            oversized,
            [timeline.slice],
            order,
            lambda slices: pd.concat([condense(pdf) for _, pdf in slices]),
            oversized.schema,
        )
        windowed = windowed.where(~timeline.is_hot).unionByName(
            condensed.drop(timeline.slice)
        )

    output_schema = StructType.fromDDL(f"dev_id string, ts_unix bigint, {schema}")
    output_cols = output_schema.fieldNames()

    def process_windows(windows: list[Group]) -> pd.DataFrame:
        results = ((window_key, func(window_key, pdf)) for window_key, pdf in windows)
        records = [
            {**r, **dict(zip(key, window_key))}
            for window_key, r in results
            if r is not None
        ]
        return pd.DataFrame(records, columns=output_cols, dtype=object)

    return map_groups(windowed, key, order, process_windows, output_schema)


def compute_max_speed_drops(
    telemetry: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the largest peak-to-trough speed drop per window, omitting windows with no drop."""

    def compute_max_drop(_: tuple, pdf: pd.DataFrame) -> dict | None:
        speeds = pdf["speed"].to_numpy()
        max_drop = (np.maximum.accumulate(speeds) - speeds).max()
        if max_drop <= 0:
            return None
        return {
            "n_reports": pdf["weight"].to_numpy().sum(),
            "max_fall": max_drop,
            "first_speed": speeds[0],
            "last_speed": speeds[-1],
        }

    def select_extrema_and_endpoints(pdf: pd.DataFrame) -> pd.DataFrame:
        speeds = pdf["speed"].to_numpy()
        trough_idx = (np.maximum.accumulate(speeds) - speeds).argmax()
        peak_idx = speeds[: trough_idx + 1].argmax()
        indices = sorted(
            {0, peak_idx, trough_idx, speeds.argmin(), speeds.argmax(), len(pdf) - 1}
        )
        return pdf.iloc[indices].assign(
            weight=[pdf["weight"].sum()] + [0] * (len(indices) - 1)
        )

    reports = telemetry.where("speed is not null").selectExpr(
        "dev_id", "ts", "seq", "speed", "1L as weight"
    )
    schema = "n_reports bigint, max_fall double, first_speed double, last_speed double"
    return apply_per_window(
        reports,
        compute_max_drop,
        schema,
        seconds,
        condense=select_extrema_and_endpoints,
    )


def _partial_window_columns(
    time: str, order: Sequence[str], seconds: int
) -> dict[str, Column]:
    """Return the columns that represent a single report as a partial window aggregate."""
    sort_key = struct(*order).alias("place")
    has_sensors = col("sensors").isNotNull()
    return {
        "ts": timestamp_seconds(window_end(time, seconds)),
        "first": struct(
            sort_key, "tag", "device_name", "speed_limit", "route_start", "route_end"
        ),
        "last": struct(sort_key, "status", "speed_stats", "consumption_stats"),
        "count": lit(1).cast("bigint"),
        "delta_sum": col("delta_distance"),
        **{name: sensor_reading(name) for name in _AVERAGED_SENSORS},
        "is_pirate": is_speeding(),
        **{
            kind: (col("device_type") == kind) & has_sensors
            for kind in (FOOD, VALUABLE)
        },
        **{name: sensor_reading(name) for name in _FLAGS},
    }


def _infer_stored_kind() -> Column:
    return (
        when(col("payload.avg_temperature").isNotNull(), FOOD)
        .when(col("payload.avg_vibration").isNotNull(), VALUABLE)
        .otherwise(GENERIC)
    )
