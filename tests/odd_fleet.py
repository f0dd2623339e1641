"""A small synthetic dataset of edge cases. All of it is generated, including the malformed JSON.

Only key and not-null constraints are guaranteed. Timestamps tie, go backwards, have microseconds
and fall exactly on thresholds; arrival times do not follow ``seq``; one skewed id holds a third
of the rows; and vehicles drive at a pole, on the antimeridian and around (0, 0).
"""

import hashlib
import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from milepost.schemas import INPUT_SCHEMAS
from tests.rows import EPOCH, make_arrow_table, timestamp_at, make_route_step

DEVICE_IDS = ["hot"] * 4 + [
    "a",
    "A",
    "a ",
    "ab",
    "",
    "unknown",
    "stranger",
    "é\U0001f69a",
]
DEVICE_TYPES = (
    ["food"] * 3
    + ["valuable"] * 3
    + ["public_transport", "other", "Food", "unknown", None]
)
STATUSES = ["driving"] * 8 + ["arrived", "stopped", "Arrived", None]
NAMES = [
    "otter",
    "Otter",
    ' "quoted" \\ [x]',
    "line\nbreak",
    "",
    "￮",
    "\U0001f9a6",
    None,
]
TOWNS = [(44.0, -3.0)] * 3 + [(-0.0001, -0.0001), (-16.5, 179.9997), (89.9996, 20.0)]
ROUTE_ENDPOINTS = [{"lat": 44.0, "lon": -3.0}, {"lat": 44.5, "lon": -2.25}]
GAPS = [0, 0, 0.000001, 0.5, 1, 1, 1, 2, 2, 2.000001, 5, 10] * 4 + [
    30,
    60,
    120,
    300,
    600,
]
FLAGS = [True, False, None]
ADDRESSES = ["1 Mill Lane", "1 mill lane", "2 Quay", "3 Pole Road", "4 Reef", "Nowhere"]
MALFORMED_JSON = [
    "",
    " ",
    "{'speed': 1}",
    '{"a": 1} x',
    '{"a": 1}]',
    "{},{}",
    '{"a": 01}',
    None,
]
UNEXPECTED_JSON = ["null", " null ", "{}", "[]", "[{}]", "42", '"text"', "true"]


class EdgeCaseFleet(random.Random):
    """Random row generator with one method per input table."""

    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def times(self, count: int) -> Iterator[datetime]:
        """Yield non-decreasing timestamps that cross midnight, with one gap of exactly a day."""
        ts = timestamp_at(86_400 - 900)
        for i in range(count):
            ts += timedelta(
                seconds=86_400 if i == count * 4 // 5 else self.choice(GAPS)
            )
            yield ts

    def place(self, town: tuple[float, float] | None = None) -> dict:
        lat, lon = town or self.choice(TOWNS)
        jitter = self.choice([0.0002, 0.0002, 0.0008, 0.04])
        wrapped_lon = (lon + self.uniform(0, 3 * jitter) + 180) % 360 - 180
        return {"lat": lat + self.uniform(-jitter, jitter), "lon": wrapped_lon}

    def stats(self) -> dict | None:
        return self.maybe(
            {name: self.maybe(self.uniform(0, 90)) for name in ("avg", "min", "max")}
        )

    def readings(self) -> dict:
        flags = ("alarm", "collision", "rear_hatch_open", "front_hatch_open")
        sensors = {
            "temperature": self.maybe(self.choice([2.5, 4.0, 4.5, 9.25])),
            **{
                n: self.maybe(self.uniform(50, 99))
                for n in ("humidity", "pressure", "vibration")
            },
            **{name: self.choice(FLAGS) for name in flags},
        }
        return {
            "device_name": self.choice(NAMES),
            "device_type": self.choice(DEVICE_TYPES),
            "status": self.choice(STATUSES),
            "speed": self.choice(
                [0.0, 0.0, 0.0, 35.5, 60.0, 60.5, 99.0, -1.0, 655.3, None]
            ),
            "speed_limit": self.choice([50.0] * 6 + [30.0, 0.0, None]),
            "speed_stats": self.stats(),
            "consumption_stats": self.stats(),
            "instant_consumption": self.maybe(self.uniform(0, 20)),
            "delta_distance": self.maybe(self.random()),
            "sensors": self.maybe(sensors),
        }

    def payload(self) -> dict:
        timestamps = [EPOCH + self.randrange(30)] * 9 + [
            0,
            -1,
            253402300799,
            253402300800,
        ]
        document = {
            **self.readings(),
            "start": ROUTE_ENDPOINTS[0],
            "end": ROUTE_ENDPOINTS[1],
            "position": self.place(),
        }
        document["ts"] = self.choice(
            [*timestamps, float(EPOCH), str(EPOCH), 10**25, None]
        )
        for _ in range(self.choice([0, 0, 1, 3])):
            field = self.choice([*document, "Speed", "extra.key"])
            fuzz_values = [
                None,
                "12",
                12,
                1.5,
                True,
                [],
                [{"lat": 1}],
                {},
                {"lat": "x", "alt": {"m": 1}},
            ]
            document[field] = self.choice(fuzz_values)
        return document

    def text_of(self, document: dict) -> str | None:
        text = json.dumps(document, indent=self.choice([None, None, 1]))
        invalid_texts = [
            text[: self.randrange(len(text))],
            self.choice(MALFORMED_JSON + UNEXPECTED_JSON),
        ]
        return self.choice([text] * 7 + invalid_texts)

    def telemetry(self) -> Iterator[dict]:
        for seq, ts in enumerate(self.times(900)):
            start, end = self.choice(
                [ROUTE_ENDPOINTS] * 12
                + [ROUTE_ENDPOINTS[::-1], [ROUTE_ENDPOINTS[0]] * 2, [{"lat": 44.0}, {}]]
            )
            lags = [0] * 30 + [
                5,
                6,
                15,
                4000,
                -300,
                -301,
                86_400,
                -86_400,
                -31_536_000,
                EPOCH,
            ]
            yield {
                "seq": seq,
                "dev_id": self.choice(DEVICE_IDS),
                "tag": self.choice(["d", "d", "evt"]),
                "ts": ts - timedelta(seconds=self.choice(lags)),
                "ingest_ts": ts + timedelta(seconds=self.choice([0] * 9 + [-70, 3])),
                "pos": self.choice(
                    [self.place()] * 9 + [{"lat": 44.0}, ROUTE_ENDPOINTS[0], None]
                ),
                "route_start": self.maybe(start, 0.97),
                "route_end": end,
                **self.readings(),
            }

    def messages(self) -> Iterator[dict]:
        edge_case_topics = [
            "j/data",
            "j/data//",
            "j/data/a/d/x",
            "J/data/a/d",
            "$SYS/a/b/evt",
            "j/up/a",
            "",
        ]
        for seq, ts in enumerate(self.times(400)):
            standard_topic = (
                f"j/data/{self.choice(DEVICE_IDS)}/{self.choice(['d', 'evt', 'd}'])}"
            )
            topic = self.choice([standard_topic] * 8 + [self.choice(edge_case_topics)])
            text = self.text_of(self.payload())
            yield {"seq": seq, "topic": topic, "payload": text, "ingest_ts": ts}

    def envelopes(self) -> Iterator[dict]:
        for seq, ts in zip(self.sample(range(400), 400), self.times(400)):
            body = {
                "ts_unix": self.choice([EPOCH] * 5 + ["soon", 1.5]),
                "dev_id": self.choice([*DEVICE_IDS, None, 7]),
                self.choice(["tag"] * 8 + ["Tag"]): self.choice(["d", "evt", 3]),
                "payloadJson": self.choice(
                    [self.payload()] * 12 + [None, {}, "text", [1]]
                ),
            }
            topic = self.choice(["j-data-a-d"] * 15 + ["j-up-a", "xj-data-a"])
            yield {
                "seq": seq,
                "topic": topic,
                "body": self.text_of(body),
                "ingest_ts": ts,
            }

    def summaries(self) -> Iterator[dict]:
        common_route_hash = hashlib.sha256(b"44.0,-3.0;44.5,-2.25").hexdigest()[:16]
        routes = [common_route_hash] * 12 + [f"route-{i}" for i in range(12)]
        seconds = [
            *range(85_500, 86_500, 10),
            -86_400,
            -86_410,
            -4 * 86_400,
            2 * 86_400,
        ]
        keys = {
            (self.choice(DEVICE_IDS), self.choice(seconds), self.choice(routes))
            for _ in range(400)
        }
        metric_values = [
            1.005,
            0.125,
            2.675,
            -0.001,
            -1.005,
            50.0,
            0.0,
            1e-7,
            123456789.995,
            None,
        ]
        metrics = [
            f"{s}_{m}" for s in ("avg", "min", "max") for m in ("speed", "consumption")
        ]
        sparse_metrics = (
            "avg_temperature",
            "avg_humidity",
            "avg_pressure",
            "avg_vibration",
            "speed_limit",
        )
        for dev_id, second, route in sorted(keys):
            payload = {
                **{name: self.choice(metric_values) for name in metrics},
                **{
                    name: self.maybe(self.choice(metric_values), 0.4)
                    for name in sparse_metrics
                },
                **{n: self.choice(FLAGS) for n in ("is_pirate", "alarm", "collision")},
                "avg_consumption": self.maybe(self.uniform(0, 20)),
                "delta_sum": self.choice([0.0, 0.125, 1.5, None]),
                "count": self.maybe(3),
                "status": self.choice(STATUSES),
                "device_name": self.choice(NAMES),
            }
            key = {"dev_id": dev_id, "ts": timestamp_at(second), "route_hash": route}
            yield {
                **key,
                "ts_unix": EPOCH + second,
                "tag": "stored",
                "payload": payload,
            }

    def gps_samples(self) -> Iterator[dict]:
        for trip_id, n_samples in enumerate(
            [200, 1, 2, 40, 60, 60, 80, 80, 50], start=-1
        ):
            ts, speed = timestamp_at(trip_id), 30.0
            for sample_no in sorted(self.sample(range(-5, 4 * n_samples), n_samples)):
                ts += timedelta(
                    seconds=self.choice([0.25, 0.5, 1, 1, 1, 2, 0, -1.5, 30, 31])
                )
                speed = self.choice([speed] * 12 + [0.0, 20.0, 21.0, 80.0, 110.0, -1.0])
                row = {
                    "trip_id": trip_id,
                    "sample_no": sample_no,
                    "dev_id": self.choice(DEVICE_IDS),
                    "ts": ts,
                    **{
                        axis: self.maybe(v, 0.95)
                        for axis, v in self.place(TOWNS[0]).items()
                    },
                    "speed": self.maybe(speed),
                    "speed_limit": self.maybe(50.0),
                }
                yield from [row] * self.choice([1] * 9 + [3])

    def route_plans(self) -> Iterator[dict]:
        junctions = [(44 + n // 6 / 500, -3 + n % 6 / 500) for n in range(60)]

        def make_random_step(start_index: int) -> dict:
            nearby_junctions = junctions[start_index : start_index + 9]
            points = self.choices(nearby_junctions, k=self.choice([0, 1, 2, 3, 20]))
            maneuver = self.choice(
                ["turn", "roundabout", "end_of_road", "end of road", "continue"]
            )
            step = make_route_step(
                points,
                self.choice([0, 410.5, 900]),
                self.choice([0, 9.5, 30]),
                maneuver,
            )
            return {
                k: v
                for k, v in {**step, "name": "Quay"}.items()
                if self.random() < 0.95
            }

        for trip_id in range(40):
            start_index = self.choice([0, 0, 8, 30, 50])
            step_counts = self.choice([[3], [2, 0, 2], [4, 1], [1], []])
            legs = [
                {"steps": [make_random_step(start_index) for _ in range(n_steps)]}
                for n_steps in step_counts
            ]
            alternative_route = {"legs": [{"steps": [make_random_step(20)]}]}
            routes = self.choice(
                [[{"legs": legs}]] * 7 + [[{"legs": legs}, alternative_route], [], [{}]]
            )
            body = {"code": self.choice(["Ok"] * 12 + ["ok"]), "routes": routes}
            waypoints = self.choices(
                [*ADDRESSES * 2, None], k=self.choice([0, 1, 2, 2, 2, 4])
            )
            key = {"trip_id": trip_id, "dev_id": "a", "planned_at": timestamp_at(0)}
            yield {
                **key,
                "waypoints": self.maybe(waypoints),
                "body": self.text_of(body),
            }

    def geocode_replies(self) -> Iterator[dict]:
        number_formats = ["{}"] * 6 + [" {:e} ", "{:+f}", "{}d", "NaN", "1e999", ""]
        for lookup_id in range(60):
            address, town = self.choice(list(zip(ADDRESSES, TOWNS[::-1])))
            coordinates = {
                a: self.choice(number_formats).format(v)
                for a, v in self.place(town).items()
            }
            candidates = [
                {**coordinates, "display_name": self.maybe(address)},
                {"lat": "1", "lon": "1"},
            ]
            body = self.text_of(coordinates if address == "Nowhere" else candidates)
            yield {
                "lookup_id": lookup_id,
                "address": address,
                "fetched_at": timestamp_at(0),
                "body": body,
            }

    def connection_events(self) -> Iterator[dict]:
        routing_keys = ["connection.created", "connection.closed"] * 6 + [
            "Connection.Closed"
        ]
        conn_names = [
            "10.0.0.5:1 -> 192.0.2.1:2",
            "a->\tb ",
            "[::1]:1 -> [::2]:2",
            "a->b->c",
            "",
            None,
        ]
        for seq, ts in zip(self.sample(range(900), 900), self.times(900)):
            client_fields = {
                "username": self.maybe(self.choice(DEVICE_IDS)),
                "conn_name": self.choice(conn_names),
            }
            yield {
                "seq": seq,
                "ts": ts,
                "routing_key": self.choice(routing_keys),
                **client_fields,
            }

    def api_requests(self) -> Iterator[dict]:
        for request_id, ts in enumerate(self.times(300)):
            row = {
                "request_id": request_id,
                "ts": ts,
                "endpoint": self.choice(
                    ["auth/user", "auth/topic", "publish", "publish"]
                ),
                "username": self.choice([*DEVICE_IDS, "ada", "Ada", ".*", "%", None]),
                "routing_key": self.choice(
                    ["j.data.a.d", "j/data/ab/d", "hot", "..", "", None]
                ),
                "topic": self.choice(["data"] * 8 + ["Data", None]),
                "tag": self.choice(["d"] * 6 + ["a/b", "", None]),
                "body": self.text_of(self.payload()),
            }
            yield from [row] * self.choice([1, 1, 1, 2])

    def road_edges(self) -> Iterator[dict]:
        node_positions = [self.place(TOWNS[0]) for _ in range(12)]
        for edge_id in range(40):
            edge = {"edge_id": edge_id, "street": self.choice(NAMES)}
            for end in ("from", "to"):
                node = edge[f"{end}_node"] = self.randrange(len(node_positions))
                edge |= {
                    f"{end}_{axis}": self.maybe(x)
                    for axis, x in node_positions[node].items()
                }
            yield edge

    def devices(self) -> Iterator[dict]:
        for dev_id in [
            "hot",
            "a",
            "a ",
            "ab",
            "",
            "unknown",
            "silent",
            DEVICE_IDS[-1],
            _generate_device_id(7),
        ]:
            device_type = "food" if dev_id == "hot" else self.choice(DEVICE_TYPES)
            attributes = {"device_name": self.choice(NAMES), "device_type": device_type}
            yield {
                "dev_id": dev_id,
                "created_at": self.maybe(timestamp_at(-0.000001)),
                **attributes,
            }

    def accounts(self) -> Iterator[dict]:
        for i, username in enumerate(["ada", "ada", "a", "", None]):
            timestamps = dict.fromkeys(
                ("last_login", "issued_at", "expires_at"), self.maybe(timestamp_at(i))
            )
            yield {"account_id": f"u{i}", "username": username, **timestamps}

    def registry_changes(self) -> Iterator[dict]:
        target_ids = {
            "device": [*DEVICE_IDS, *map(_generate_device_id, range(150))],
            "account": [f"u{i}" for i in range(12)],
        }
        for change_id in range(300):
            entity = "device" if change_id == 7 else self.choice(list(target_ids))
            op = self.choice(
                ["create", "create", "update", "update", "update", "delete", "Delete"]
            )
            yield {
                "change_id": change_id,
                "ts": timestamp_at(self.randrange(9)),
                "entity": entity,
                "op": "create" if change_id == 7 else op,
                "target_id": self.maybe(self.choice(target_ids[entity])),
                "new_name": self.choice(NAMES),
                "new_kind": self.maybe(self.choice(DEVICE_TYPES), 0.6),
            }


def write_edge_case_fleet(output_dir: Path, seed: int = 1) -> None:
    """Write each input table to a Parquet file, with its rows shuffled."""
    fleet = EdgeCaseFleet(seed)
    for name in INPUT_SCHEMAS:
        rows = list(getattr(fleet, name)())
        fleet.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _generate_device_id(change_id: int) -> str:
    return "trk-" + hashlib.sha256(str(change_id).encode()).hexdigest()[:16]
