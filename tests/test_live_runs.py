"""Live runs on one checkpoint: open sessions resume, late ticks are reported."""

import datetime as dt
import tempfile

from burstline.streaming import live
from burstline.streaming.sources import tick_stream
from tests.test_stream_source import BASE, write

import pandas as pd


def ticks(rows, offset0):
    # Made-up kept ticks: (key, ms after BASE).
    n = len(rows)
    return pd.DataFrame(
        {
            "key": [k for k, _ in rows],
            "ts": [BASE + dt.timedelta(milliseconds=ms) for _, ms in rows],
            "player_id": ["7"] * n,
            "team_id": ["A"] * n,
            "match_id": ["m"] * n,
            "velocity": [3.0] * n,
            "acceleration": [1.0] * n,
            "partition": pd.Series([0] * n, dtype="int32"),
            "offset": pd.Series(range(offset0, offset0 + n), dtype="int64"),
            "broker_ts": [BASE] * n,
        }
    )


def test_sessions_resume_and_late_ticks_are_named(spark):
    work = tempfile.mkdtemp(prefix="live-")
    deliveries = [
        [("k", 0), ("k", 500), ("k", 1000), ("o", 5000)],
        [("k", 1800), ("o", 30_000)],
        [("z", 100), ("z", 19_500), ("o", 100_000)],
    ]
    offset = 0
    for i, rows in enumerate(deliveries):
        write(ticks(rows, offset), f"{work}/in/{i}", "part.parquet")
        offset += len(rows)
        stream = tick_stream(spark, f"{work}/in/*")
        sessions = live.run_live_sessions(spark, stream, f"{work}/sessions")
        late = live.run_late_tick_report(spark, tick_stream(spark, f"{work}/in/*"), f"{work}/late")
        if i == 0:
            assert sessions.count() == 0
    got = sorted(
        (r.key, r.session_start, r.session_end, r.tick_count)
        for r in sessions.select("key", "session_start", "session_end", "tick_count").collect()
    )
    at = lambda ms: BASE + dt.timedelta(milliseconds=ms)
    assert got == [
        ("k", at(0), at(1800), 4),
        ("o", at(5000), at(5000), 1),
        ("o", at(30_000), at(30_000), 1),
        ("z", at(19_500), at(19_500), 1),
    ]
    # Watermark in the third run: 30 s - 10 s grace; 100 ms + 1 s gap is below it.
    assert [(r.partition, r.offset) for r in late.collect()] == [(0, 6)]


def test_replayed_micro_batch_writes_no_effort_twice(spark):
    import os

    work = tempfile.mkdtemp(prefix="live-")
    # Made-up efforts of three keys, one file each, read one file per micro-batch.
    deliveries = [
        [("a", t) for t in range(0, 1600, 100)],
        [("b", t) for t in range(5000, 6600, 100)],
        [("c", t) for t in range(9000, 10600, 100)] + [("z", 60_000)],
    ]
    offset = 0
    for i, rows in enumerate(deliveries):
        write(ticks(rows, offset), f"{work}/in", f"part-{i}.parquet")
        offset += len(rows)
    out = f"{work}/efforts"
    first = live.run_live_efforts(spark, tick_stream(spark, f"{work}/in", max_files_per_trigger=1), out)
    assert sorted(r.key for r in first.collect()) == ["a", "b", "c"]
    # A failure after the sink wrote its last batch but before the batch was
    # committed: the commit marker is missing, so the restart replays it.
    commits = f"{out}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    again = live.run_live_efforts(spark, tick_stream(spark, f"{work}/in", max_files_per_trigger=1), out)
    assert os.path.exists(f"{commits}/{last}")  # the batch ran again
    assert sorted(r.key for r in again.collect()) == ["a", "b", "c"]
