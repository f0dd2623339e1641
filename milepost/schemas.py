"""Explicit schemas as Spark DDL strings. Schemas are never inferred from the data.

Timestamps are in UTC, speeds in km/h, distances in km and coordinates in degrees. ``seq`` is the
arrival order. The registry schemas omit keys, password hashes and session tokens, so these are
never read even if a source contains them.
"""

POINT_TYPE = "struct<lat double, lon double>"
STATS_TYPE = "struct<avg double, min double, max double, count bigint>"
SENSORS_TYPE = """struct<
    temperature double, humidity double, pressure double,
    alarm boolean, vibration double, collision boolean,
    rear_hatch_open boolean, front_hatch_open boolean>"""

# JSON payload sent by a device.
PAYLOAD_FIELDS = {
    "ts": "bigint",
    "speed": "double",
    "speed_limit": "double",
    "speed_stats": STATS_TYPE,
    "position": POINT_TYPE,
    "device_name": "string",
    "device_type": "string",
    "device_id": "string",
    "status": "string",
    "sensors": SENSORS_TYPE,
    "start": POINT_TYPE,
    "end": POINT_TYPE,
    "instant_consumption": "double",
    "consumption_stats": STATS_TYPE,
    "delta_distance": "double",
}
PAYLOAD_SCHEMA = ", ".join(
    f"`{name}` {dtype}" for name, dtype in PAYLOAD_FIELDS.items()
)

# JSON envelope that ingest forwards to the window job.
ENVELOPE_FIELDS = {
    "ts_unix": "bigint",
    "ts": "string",
    "dev_id": "string",
    "tag": "string",
    "payloadJson": f"struct<{PAYLOAD_SCHEMA}>",
}
ENVELOPE_SCHEMA = ", ".join(
    f"`{name}` {dtype}" for name, dtype in ENVELOPE_FIELDS.items()
)

# Routing service response. Distances are in metres and points are [lon, lat] pairs.
ROUTE_STEP_TYPE = """struct<
    distance double, duration double, name string,
    maneuver struct<type string>,
    geometry struct<coordinates array<array<double>>>>"""
ROUTER_RESPONSE_SCHEMA = f"code string, routes array<struct<legs array<struct<steps array<{ROUTE_STEP_TYPE}>>>>>"

SUMMARY_FIELDS = {
    "count": "bigint",
    "delta_sum": "double",
    "speed_limit": "double",
    "avg_speed": "double",
    "min_speed": "double",
    "max_speed": "double",
    "avg_consumption": "double",
    "min_consumption": "double",
    "max_consumption": "double",
    "status": "string",
    "device_name": "string",
    "is_pirate": "boolean",
    "avg_temperature": "double",
    "avg_humidity": "double",
    "avg_pressure": "double",
    "alarm": "boolean",
    "collision": "boolean",
    "avg_vibration": "double",
}
SUMMARY_SCHEMA = ", ".join(
    f"`{name}` {dtype}" for name, dtype in SUMMARY_FIELDS.items()
)

INPUT_SCHEMAS = {
    "messages": "seq bigint, topic string, payload string, ingest_ts timestamp",
    "envelopes": "seq bigint, topic string, body string, ingest_ts timestamp",
    "telemetry": f"""
        seq bigint, dev_id string, tag string, ts timestamp, ingest_ts timestamp,
        device_name string, device_type string, status string,
        speed double, speed_limit double, speed_stats {STATS_TYPE},
        instant_consumption double, consumption_stats {STATS_TYPE}, delta_distance double,
        pos {POINT_TYPE}, route_start {POINT_TYPE}, route_end {POINT_TYPE}, sensors {SENSORS_TYPE}""",
    "summaries": f"""
        dev_id string, ts timestamp, route_hash string, ts_unix bigint,
        insertion_time timestamp, tag string, payload struct<{SUMMARY_SCHEMA}>""",
    "gps_samples": """
        trip_id bigint, sample_no bigint, dev_id string, ts timestamp,
        lat double, lon double, speed double, speed_limit double""",
    "route_plans": """
        trip_id bigint, dev_id string, planned_at timestamp, waypoints array<string>,
        body string""",
    "road_edges": """
        edge_id bigint, from_node bigint, to_node bigint,
        from_lat double, from_lon double, to_lat double, to_lon double,
        street string, speed_limit double""",
    "geocode_replies": "lookup_id bigint, address string, fetched_at timestamp, body string",
    "connection_events": """
        seq bigint, routing_key string, username string, conn_name string, ts timestamp""",
    "api_requests": """
        request_id bigint, ts timestamp, endpoint string, username string,
        routing_key string, permission string, topic string, tag string, body string""",
    "devices": "dev_id string, device_name string, device_type string, created_at timestamp",
    "accounts": """
        account_id string, username string, account_role string,
        last_login timestamp, issued_at timestamp, expires_at timestamp""",
    "registry_changes": """
        change_id bigint, ts timestamp, entity string, op string, target_id string,
        new_name string, new_kind string""",
}
