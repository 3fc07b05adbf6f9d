"""Hand-built cases: batch efforts, live sessions, and arrival-order sessions.

All ticks are made up for the tests. Times are milliseconds after
2024-01-01T00:00:00Z; each batch case has its own key.
"""

import datetime as dt
import math
import tempfile

import pytest

from burstline.functions.timefmt import iso_utc
from burstline.operators import arrival_order as ao
from burstline.operators import efforts as eff
from burstline.params import EffortParams
from burstline.schemas import TICK_SCHEMA
from burstline.streaming import live
from burstline.streaming.sources import tick_stream
from tests.test_stream_source import write

import pandas as pd

BASE = dt.datetime(2024, 1, 1)
NAN = float("nan")

# name: (player, times, velocities, accelerations, type, length, ticks, mva_percent)
BATCH_CASES = {
    "jog": ("1", [0, 600, 1200], [3, 3.5, 4], [0.5, 1, 0.8], "JOG", 1200, 3, 28.5225),
    "incremental_run": ("1", [0, 600, 1200], [3, 5, 7], [0.5, 1, 0.8], "INCREMENTALRUN", 1200, 3, 28.5225),
    "short_acceleration": ("1", [0, 600, 1200], [3, 3.5, 4], [0.5, 3, 0.8], "SHORTACCELERATION", 1200, 3, 85.5676),
    "sprint": ("1", [0, 600, 1200], [3, 5, 7], [0.5, 3, 0.8], "SPRINT", 1200, 3, 85.5676),
    "ball": ("0", [0, 600, 1200], [3] * 3, [1] * 3, None, None, None, None),
    "null_velocity": ("1", [0, 600, 1200], [None] * 3, [1] * 3, None, None, None, None),
    "null_acceleration": ("1", [0, 600, 1200], [3] * 3, [None] * 3, None, None, None, None),
    "nan": ("1", [0, 600, 1200], [NAN] * 3, [1] * 3, None, None, None, None),
    "velocity_at_threshold": ("1", [0, 600, 1200], [2] * 3, [1] * 3, None, None, None, None),
    "acceleration_at_threshold": ("1", [0, 600, 1200], [3] * 3, [0] * 3, None, None, None, None),
    "exactly_the_gap": ("1", [0, 1000, 2000], [3] * 3, [1] * 3, "JOG", 2000, 3, 28.5225),
    "just_over_the_gap": ("1", [0, 1001, 2002], [3] * 3, [1] * 3, None, None, None, None),
    "exactly_the_minimum": ("1", [0, 500, 1000], [3] * 3, [1] * 3, None, None, None, None),
    "just_over_the_minimum": ("1", [0, 500, 1001], [3] * 3, [1] * 3, "JOG", 1001, 3, 28.5225),
    "braking_inside": ("1", [0, 400, 800, 1200], [3, 9, 3, 3], [1, -2, 1, 1], "JOG", 1200, 3, 28.5225),
    "duplicate": ("1", [0, 600, 600, 1200], [3] * 4, [1] * 4, "JOG", 1200, 4, 28.5225),
    "lowest_speed_last": ("1", [0, 600, 1200], [7, 5, 3], [0.5, 3, 0.8], "SPRINT", 1200, 3, 85.5676),
    "negative_limit": ("1", [0, 600, 1200], [8, 8.5, 9], [0.5, 3, 0.8], "JOG", 1200, 3, -473.1861),
    "zero_limit": ("1", [0, 600, 1200], [7.234299516908213] * 3, [1] * 3, "SHORTACCELERATION", 1200, 3, math.inf),
}


def tick_rows(cases):
    rows, offset = [], 0
    for name, (player, times, vs, accs, *_rest) in cases.items():
        for t, v, a in zip(times, vs, accs):
            rows.append(
                (name, BASE + dt.timedelta(milliseconds=t), player, "T", "M",
                 None if v is None else float(v), None if a is None else float(a), 0, offset, BASE)
            )
            offset += 1
    return rows


def test_batch_cases(spark):
    got = {r.key: r for r in eff.detect_efforts(spark.createDataFrame(tick_rows(BATCH_CASES), TICK_SCHEMA)).collect()}
    for name, (_, _, _, _, kind, length, count, pct) in BATCH_CASES.items():
        if kind is None:
            assert name not in got, name
            continue
        r = got[name]
        assert (r.type, r.session_length_ms, r.tick_count) == (kind, length, count), name
        assert r.mva_percent == pct if math.isinf(pct) else round(r.mva_percent, 4) == pct, name


def test_label_boundaries_count_as_high(spark):
    params = EffortParams(mva_slope=0.0, mva_intercept=4.0, vipd=10.0)
    rows = tick_rows({"sprint": BATCH_CASES["sprint"]})
    (r,) = eff.detect_efforts(spark.createDataFrame(rows, TICK_SCHEMA), params).collect()
    assert (r.mva_percent, r.type) == (75.0, "SPRINT")


def test_text_form(spark):
    ms = [1704067200000 + t for t in (0, 40, 1200)]
    got = [r[0] for r in spark.createDataFrame([(m,) for m in ms], "ms long").select(iso_utc("ms")).collect()]
    assert got == ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.040Z", "2024-01-01T00:00:01.200Z"]


# name: (micro-batches of (key, ms), live sessions, arrival-order sessions)
# Sessions are (key, start, end, count) before the duration filter, key z left out.
# "restart" between batches changes nothing for the live job: each batch is its own run.
STREAM_CASES = {
    "closing_time": (
        [[("a", 0), ("a", 600), ("a", 1200)], [("z", 12199)], [("z", 12200)]],
        [("a", 0, 1200, 3)],
        [("a", 0, 1200, 3)],
    ),
    "filtered_ticks_close_nothing": (
        [[("a", 0), ("a", 600), ("a", 1200)], [("ball", 60000)]],
        [],
        [],
    ),
    "bridge": (
        [[("a", 0), ("a", 400), ("a", 800), ("a", 2400), ("a", 2800)], [("a", 1600)], [("z", 60000)]],
        [("a", 0, 2800, 6)],
        [("a", 0, 2800, 3)],
    ),
    "late_boundary": (
        [[("z", 20000)], [("a", 8999), ("b", 9000), ("c", 9001)], [("z", 60000)]],
        [("c", 9001, 9001, 1)],
        [("b", 9000, 9000, 1), ("c", 9001, 9001, 1)],
    ),
    "late_into_an_open_session": (
        [[("a", 7000), ("a", 8000), ("a", 9000), ("a", 10000), ("z", 20000)], [("a", 7500)], [("z", 60000)]],
        [("a", 7000, 10000, 4)],
        [("a", 7000, 10000, 5)],
    ),
    "next_to_an_emitted_session": (
        [[("a", 0), ("a", 600), ("a", 1200), ("z", 12300)], [("a", 2000)], [("z", 60000)]],
        [("a", 0, 1200, 3), ("a", 2000, 2000, 1)],
        [("a", 0, 1200, 3), ("a", 0, 2000, 4)],
    ),
    "restart": (
        [[("a", 0), ("a", 600)], [("a", 1200), ("z", 60000)], [("z", 90000)]],
        [("a", 0, 1200, 3)],
        [("a", 0, 1200, 3)],
    ),
}


def batch_frame(rows, offset0):
    n = len(rows)
    return pd.DataFrame(
        {
            "key": [k for k, _ in rows],
            "ts": [BASE + dt.timedelta(milliseconds=t) for _, t in rows],
            "player_id": ["0" if k == "ball" else "7" for k, _ in rows],
            "team_id": ["A"] * n,
            "match_id": ["m"] * n,
            "velocity": [3.0] * n,
            "acceleration": [1.0] * n,
            "partition": pd.Series([0] * n, dtype="int32"),
            "offset": pd.Series(range(offset0, offset0 + n), dtype="int64"),
            "broker_ts": [BASE] * n,
        }
    )


def as_ms(ts):
    return int((ts - BASE) / dt.timedelta(milliseconds=1))


@pytest.mark.parametrize("name", list(STREAM_CASES))
def test_live_sessions(spark, name):
    batches, want, _ = STREAM_CASES[name]
    work = tempfile.mkdtemp(prefix="case-")
    offset = 0
    for i, rows in enumerate(batches):
        write(batch_frame(rows, offset), f"{work}/in/{i}", "part.parquet")
        offset += len(rows)
        sessions = live.run_live_sessions(spark, tick_stream(spark, f"{work}/in/*"), f"{work}/out")
        if name == "closing_time" and i == 1:
            assert sessions.where("key = 'a'").count() == 0
    got = sorted(
        (r.key, as_ms(r.session_start), as_ms(r.session_end), r.tick_count)
        for r in sessions.where("key <> 'z'").collect()
    )
    assert got == sorted(want)


@pytest.mark.parametrize("name", list(STREAM_CASES))
def test_arrival_order_sessions(spark, name):
    batches, _, want = STREAM_CASES[name]
    frame = pd.concat([batch_frame(rows, 0) for rows in batches], ignore_index=True)
    frame["offset"] = range(len(frame))
    ticks = spark.createDataFrame(frame, TICK_SCHEMA)
    got = sorted(
        (r.key, r.start_ms - 1704067200000, r.end_ms - 1704067200000, r.tick_count)
        for r in ao.arrival_order_sessions(ticks).where("key <> 'z'").collect()
    )
    assert got == sorted(want)
    if name == "bridge":
        (r,) = ao.arrival_order_sessions(ticks).where("key = 'a'").collect()
        assert r.ts_ms - 1704067200000 == 1600
