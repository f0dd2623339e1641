"""Tests for the low watermark against a pure-Python reference. All reports are synthetic."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from milepost.operators.watermarks import Patience, advance_watermark
from milepost.session import checkpoint
from milepost.sources.tables import Table
from milepost.streaming.runtime import finish
from milepost.streaming.watermarks import start_low_watermark
from tests.rows import EPOCH, timestamp_at, make_df, make_report, values


def get_window_end(ts) -> int:
    return int(ts.timestamp()) // 10 * 10 + 10


def reference_low_watermark(
    rows: list[dict], config: Patience
) -> tuple[list, list, list]:
    log, windows, late_seqs = [], [], []
    progress, last_seen, open_windows, watermark = {}, {}, Counter(), float("-inf")
    for tick, tick_rows in groupby(rows, lambda row: get_window_end(row["ingest_ts"])):
        tick_rows = list(tick_rows)
        prev_late_count = len(late_seqs)
        for row in tick_rows:
            dev_id = row["dev_id"]
            capped_ts = int(min(row["ts"], row["ingest_ts"]).timestamp())
            progress[dev_id], last_seen[dev_id] = (
                max(progress.get(dev_id, capped_ts), capped_ts),
                tick,
            )
            if get_window_end(row["ts"]) <= watermark:
                late_seqs.append(row["seq"])
            else:
                open_windows[dev_id, get_window_end(row["ts"])] += 1
        active_devices = [
            (progress[d], d) for d in last_seen if tick - last_seen[d] < config.idle
        ]
        min_progress, slowest_dev_id = min(active_devices)
        watermark = max(watermark, min_progress - config.disorder)
        closed_windows = [
            (*w, open_windows.pop(w), True)
            for w in list(open_windows)
            if w[1] <= watermark
        ]
        counts = len(late_seqs) - prev_late_count, len(closed_windows)
        log.append(
            (
                tick,
                len(tick_rows),
                len(active_devices),
                slowest_dev_id,
                watermark,
                *counts,
            )
        )
        windows += closed_windows
    return (
        log,
        sorted(windows + [(*w, n, False) for w, n in open_windows.items()]),
        late_seqs,
    )


@pytest.mark.parametrize(
    "cuts", [(), (0, 1, 2, 150, 150)], ids=["at once", "cut within ticks"]
)
def test_watermark_matches_reference_regardless_of_batch_boundaries(spark, cuts):
    rng = random.Random(5)
    ingest_time = 0
    rows = []
    config = Patience(disorder=3, idle=45)
    for seq in range(300):
        ingest_time += rng.choice([0, 0, 0.5, 1, 2, 3, 8, 50]) * (
            seq not in (1, 2, 150)
        )
        event_time = int(ingest_time) - rng.choice(
            [0, 0, 0, 1, 9, 30, 400, -(10**7), EPOCH - 7]
        )
        rows.append(
            make_report(
                seq,
                event_time,
                rng.choice(["", "a", "b", "É", "é"]),
                ingest_ts=timestamp_at(ingest_time),
            )
        )

    state, log, windows, late_seqs = None, [], [], []
    for start, end in pairwise([0, *cuts, len(rows)]):
        batch_df = make_df(spark, "telemetry", rows[start:end])
        result = advance_watermark(batch_df, state, config, is_last=end == len(rows))
        log += values(result.log, *result.log.columns)
        windows += values(result.windows, "dev_id", "ts_unix", "count", "closed")
        late_seqs += values(result.late, "seq")
        state = checkpoint(result.state)
    assert (log, sorted(windows), late_seqs) == reference_low_watermark(rows, config)
    assert late_seqs and sum(row[-1] for row in log) > 50


def test_lagging_device_reports_are_preserved_across_crash(spark, site):
    def start_query():
        return start_low_watermark(site.follow(), site.path(), site.run)

    def make_delayed_report(seq: int, second: int, **fields) -> dict:
        return make_report(seq, second, ingest_ts=timestamp_at(600 + second), **fields)

    site.deliver(
        start_query,
        make_delayed_report(1, 1),
        make_report(2, 601, "bus"),
        make_report(3, 640, "bus"),
    )
    rows = (
        make_delayed_report(4, 2, speed=99) | {"ingest_ts": timestamp_at(641)},
        make_delayed_report(5, 50),
        make_report(6, 800, "bus"),
    )
    site.deliver_and_crash(
        start_query, "open", False, *rows, make_report(7, 810, "bus")
    )
    columns = "dev_id", "ts", "count", "delta_sum", "is_pirate"
    assert ("van", timestamp_at(10), 2, 0.5, True) in site.stored(*columns)
    state_df = Table(spark, site.path("checkpoint/open")).read()
    assert values(state_df.dropna(subset="window"), "window.ts_unix") == [
        EPOCH + 810,
        EPOCH + 820,
    ]

    site.deliver(start_query, make_report(8, 60, ingest_ts=timestamp_at(811)))
    finish(start_query(), input_ended=True)
    assert site.stored("seq", table="table-late") == [8]
    assert site.stored("closed", "count") == [(False, 1)] * 2 + [(True, 1)] * 3 + [
        (True, 2)
    ]
    log = site.stored("tick", "slowest_dev_id", "n_late", "n_closed", table="table-log")
    assert log == [
        (timestamp_at(610), "van", 0, 0),
        (timestamp_at(650), "van", 0, 0),
        (timestamp_at(660), "van", 0, 1),
        (timestamp_at(810), "bus", 0, 3),
        (timestamp_at(820), "van", 1, 0),
    ]
    with pytest.raises(ValueError, match="has ended"):
        start_query()
