"""Helpers for building small test inputs. All ids, names and payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.schemas import INPUT_SCHEMAS

START = datetime(2025, 3, 8, tzinfo=UTC)
EPOCH = int(START.timestamp())

ORIGIN = {"lat": 43.7167, "lon": 10.4}
DESTINATION = {"lat": 43.843, "lon": 10.5027}
ROUTE_HASH = "7b9f0cc4a4853886"


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input name or a DDL string. Missing fields are null."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Timestamps are in UTC."""
    table = df.select(*columns).toDF(*(f"c{i}" for i in range(len(columns)))).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def make_report(seq: int, offset_s: float, dev_id: str = "van", **fields) -> dict:
    """Build a complete telemetry report whose ingest time equals its event time."""
    return {
        "seq": seq,
        "dev_id": dev_id,
        "tag": "d",
        "ts": timestamp_at(offset_s),
        "ingest_ts": timestamp_at(offset_s),
        "device_type": "other",
        "status": "driving",
        "speed": 40.0,
        "speed_limit": 50.0,
        "delta_distance": 0.25,
        "pos": ORIGIN,
        "route_start": ORIGIN,
        "route_end": DESTINATION,
        **fields,
    }


def payload(offset_s: int = 0, **fields) -> dict:
    defaults = {
        "speed": 40,
        "speed_limit": 50,
        "device_type": "other",
        "start": ORIGIN,
        "end": DESTINATION,
    }
    return {"ts": EPOCH + offset_s, **defaults, **fields}


def message(seq: int, body: dict | str | None, topic: str = "j/data/van/d") -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "seq": seq,
        "topic": topic,
        "payload": text,
        "ingest_ts": timestamp_at(100 + seq),
    }


def make_envelope(
    seq: int, offset_s: float, dev_id: str = "van", tag: str = "d", **fields
) -> dict:
    body = {
        "ts_unix": EPOCH,
        "dev_id": dev_id,
        "tag": tag,
        "payloadJson": payload(**fields),
    }
    topic = f"j-data-{dev_id}-{tag}"
    return {
        "seq": seq,
        "topic": topic,
        "body": json.dumps(body),
        "ingest_ts": timestamp_at(offset_s),
    }


def make_event(
    seq: int, offset_s: float, event_type: str, username: str | None = "van", **fields
) -> dict:
    event_fields = {"username": username, "routing_key": f"connection.{event_type}"}
    return {"seq": seq, "ts": timestamp_at(offset_s), **event_fields, **fields}


def sample(sample_no: int, trip_id: int = 1, **fields) -> dict:
    keys = {"trip_id": trip_id, "sample_no": sample_no, "dev_id": "van"}
    return {**keys, "ts": timestamp_at(sample_no), "speed": 30.0, **ORIGIN, **fields}


def make_route_step(
    points: list, metres: float = 600, seconds: float = 36, maneuver: str = "depart"
) -> dict:
    """Build one step of a routing response from (lat, lon) points."""
    geometry = {"coordinates": [[lon, lat] for lat, lon in points]}
    maneuver_fields = {"type": maneuver}
    return {
        "distance": metres,
        "duration": seconds,
        "maneuver": maneuver_fields,
        "geometry": geometry,
    }


def make_route_plan(trip_id: int, *steps: dict) -> dict:
    body = {"code": "Ok", "routes": [{"legs": [{"steps": steps}]}]}
    return {
        "trip_id": trip_id,
        "dev_id": "van",
        "planned_at": START,
        "body": json.dumps(body),
    }
