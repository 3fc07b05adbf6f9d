"""Bucketed merge of partial sessions against a plain interval merge."""

import datetime as dt
import random

from pyspark.sql import functions as F

from burstline.operators import sessions as ses

BASE = dt.datetime(2024, 1, 1)
GAP = 1000


def partial(key, start, end, count):
    ms = lambda x: BASE + dt.timedelta(milliseconds=x)
    last = (ms(end), "p", "t", "m")
    return (key, ms(start), ms(end), count, 1.0, 2.0, 0.5, 1.5, last)


SCHEMA = (
    "key string, session_start timestamp, session_end timestamp, tick_count long, "
    "v_min double, v_max double, a_min double, a_max double, "
    "last struct<ts: timestamp, player_id: string, team_id: string, match_id: string>"
)


def brute(rows):
    out = []
    for key in sorted({r[0] for r in rows}):
        spans = sorted((r[1], r[2], r[3]) for r in rows if r[0] == key)
        cur = None
        for s, e, c in spans:
            if cur and s <= cur[1] + dt.timedelta(milliseconds=GAP):
                cur = [cur[0], max(cur[1], e), cur[2] + c]
            else:
                if cur:
                    out.append((key, *cur))
                cur = [s, e, c]
        out.append((key, *cur))
    return sorted(out)


def test_long_sessions_across_buckets(spark):
    # Made-up partial sessions: a long one crossing two bucket edges and
    # overlapping interior ones of later buckets, neighbours exactly one gap
    # apart, and a second key far away.
    rows = [
        partial("a", 10_000, 130_000, 5),
        partial("a", 90_000, 91_000, 2),
        partial("a", 131_000, 131_500, 1),
        partial("a", 140_000, 140_000, 1),
        partial("a", 141_001, 150_000, 3),
        partial("a", 59_500, 59_900, 1),
        partial("b", 3_600_000, 3_600_100, 4),
        partial("b", 3_600_050, 3_660_000, 2),
    ]
    got = ses.merge_partial_sessions_bucketed(spark.createDataFrame(rows, SCHEMA), GAP)
    got = sorted(tuple(r) for r in got.select("key", "session_start", "session_end", "tick_count").collect())
    assert got == brute(rows)


def test_random_partials_match_interval_merge(spark):
    rng = random.Random(7)
    rows = []
    for key in ("x", "y"):
        t = 0
        for _ in range(400):
            t += rng.choice([200, 900, 1000, 1001, 5000, 59_000])
            length = rng.choice([0, 300, 2000, 70_000])
            rows.append(partial(key, t, t + length, rng.randint(1, 5)))
    got = ses.merge_partial_sessions_bucketed(spark.createDataFrame(rows, SCHEMA), GAP)
    got = sorted(tuple(r) for r in got.select("key", "session_start", "session_end", "tick_count").collect())
    assert got == brute(rows)
