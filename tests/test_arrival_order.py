"""Arrival-order efforts against a whole-partition sequential replay."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from burstline.operators import arrival_order as ao
from burstline.operators.ticks import accelerating_ticks
from burstline.plans import batch
from burstline.schemas import TICK_SCHEMA
from tests.conftest import data_dir

GAP, GRACE, MIN_LEN = 1000, 10000, 1000


def brute_force(kept: pd.DataFrame) -> list[tuple]:
    """Every log partition replayed record by record, all keys together.

    Written as one loop with a store and a publish buffer per partition and
    one stream time per partition, with no chains and no precomputed times.
    """
    published = []
    for _, part in kept.sort_values(["partition", "offset"]).groupby("partition"):
        stream_time = None
        stores = {}
        buffer = {}

        def publish(now):
            for (key, start, end) in sorted(buffer):
                if end + GAP + GRACE <= now:
                    published.append((key, start, end, buffer.pop((key, start, end))))

        for r in part.itertuples(index=False):
            t = int(r.ms)
            stream_time = t if stream_time is None else max(stream_time, t)
            store = stores.setdefault(r.key, {})
            near = sorted(
                [(s, e) for (s, e) in store if e >= t - GAP and s <= t + GAP], key=lambda w: (w[1], w[0])
            )
            start = min([t] + [w[0] for w in near])
            end = max([t] + [w[1] for w in near])
            if end + GAP + GRACE < stream_time:
                continue
            count = store[near[-1]][0] if near else 0
            vs = [r.velocity] + [store[w][1] for w in near] + [store[w][2] for w in near]
            accs = [r.acceleration] + [store[w][3] for w in near] + [store[w][4] for w in near]
            for w in near:
                del store[w]
                buffer.pop((r.key, *w), None)
            value = (count + 1, min(vs), max(vs), min(accs), max(accs), t, r.player_id, r.team_id, r.match_id)
            store[(start, end)] = value
            buffer[(r.key, start, end)] = value
            publish(stream_time)
        if stream_time is not None:
            publish(stream_time)
    rows = []
    for key, start, end, v in published:
        if end - start > MIN_LEN:
            rows.append((key, v[5], v[6], v[7], v[8], v[1], v[2], v[3], v[4], start, end, v[0]))
    return sorted(rows, key=repr)


def spark_rows(df):
    out = df.select(
        "key",
        F.unix_millis("ts").alias("ts"),
        "player_id",
        "team_id",
        "match_id",
        "v_min",
        "v_max",
        "a_min",
        "a_max",
        "session_start_ts",
        "session_end_ts",
        "tick_count",
    ).collect()
    def ms(text):
        t = dt.datetime.strptime(text.replace("Z", "").split(".")[0], "%Y-%m-%dT%H:%M:%S")
        frac = int(text[20:23]) if "." in text else 0
        return int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1000 + frac
    return sorted(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], ms(r[9]), ms(r[10]), r[11]) for r in out],
        key=repr,
    )


def kept_pandas(ticks):
    kept = accelerating_ticks(ticks).withColumn("ms", F.unix_millis("event_time"))
    return kept.select("key", "partition", "offset", "ms", "velocity", "acceleration",
                       "player_id", "team_id", "match_id").toPandas()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whole_tables_match_brute_force(spark, sf):
    got = spark_rows(batch.arrival_order_efforts_job(spark, data_dir(sf)))
    want = brute_force(kept_pandas(spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir(sf)}/ticks.parquet")))
    assert len(want) > 0
    assert got == want


def _ticks(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [
        (key, base + dt.timedelta(milliseconds=ms), pid, "T", "M", v, a, part, off, base)
        for (key, ms, pid, v, a, part, off) in rows
    ]
    return spark.createDataFrame(data, TICK_SCHEMA)


BASE_MS = 1704067200000


def test_hand_built_cases(spark):
    rows = [
        # k1: two sessions, then a tick that joins both: count keeps only the later one's.
        ("k1", 0, "a", 3.0, 1.0, 0, 1),
        ("k1", 900, "a", 3.0, 1.0, 0, 2),
        ("k1", 2800, "b", 4.0, 2.0, 0, 3),
        ("k1", 3700, "c", 5.0, 1.5, 0, 4),
        ("k1", 1900, "d", 3.5, 1.0, 0, 5),
        # k2: the last-arrived tick is older in event time; its ids win.
        ("k2", 0, "x", 3.0, 1.0, 0, 6),
        ("k2", 1500, "y", 3.0, 1.0, 0, 7),
        ("k2", 700, "z", 3.0, 1.0, 0, 8),
        # Far-future kept tick that closes everything before it.
        ("k9", 60_000, "q", 3.0, 1.0, 0, 9),
    ]
    got = ao.arrival_order_efforts(_ticks(spark, rows)).collect()
    by_key = {r.key: r for r in got}
    assert set(by_key) == {"k1", "k2"}
    k1 = by_key["k1"]
    assert (k1.session_start_ts, k1.session_end_ts) == ("2024-01-01T00:00:00Z", "2024-01-01T00:00:03.700Z")
    assert k1.tick_count == 3  # 2 + 2 ticks merged through one tick: the first two are lost
    assert k1.player_id == "d"
    assert (k1.v_min, k1.v_max, k1.a_min, k1.a_max) == (3.0, 5.0, 1.0, 2.0)
    k2 = by_key["k2"]
    assert k2.tick_count == 2  # three ticks, but the joining tick keeps one session's count
    assert k2.player_id == "z"
    assert k2.ts == dt.datetime(2024, 1, 1, 0, 0, 0, 700000)


def test_republished_session(spark):
    rows = [
        ("k", 0, "a", 3.0, 1.0, 0, 1),
        ("k", 1000, "a", 3.0, 1.0, 0, 2),
        ("k", 2000, "a", 3.0, 1.0, 0, 3),
        # Another key moves stream time to exactly end + gap + grace: k's session is published.
        ("o", 13_000, "o", 3.0, 1.0, 0, 4),
        # A tick one gap after the published session is not late and grows it.
        ("k", 3000, "b", 3.0, 1.0, 0, 5),
        ("o", 60_000, "o", 3.0, 1.0, 0, 6),
    ]
    got = sorted(
        (r.session_start_ts, r.session_end_ts, r.tick_count, r.player_id)
        for r in ao.arrival_order_efforts(_ticks(spark, rows)).where("key = 'k'").collect()
    )
    assert got == [
        ("2024-01-01T00:00:00Z", "2024-01-01T00:00:02Z", 3, "a"),
        ("2024-01-01T00:00:00Z", "2024-01-01T00:00:03Z", 4, "b"),
    ]


def test_sessions_are_published_before_their_chain_ends():
    def tick(offset, ms, before):
        return ("k", 0, 0, offset, ms, before, 60_000, 6.0, 3.0, "p", "t", "m")

    columns = [*ao.CHAIN_KEY, "offset", "ms", "st_before", "st_final", "velocity", "acceleration", "player_id", "team_id", "match_id"]
    first = pd.DataFrame([tick(0, 0, None), tick(1, 900, 0), tick(2, 800, 30_000)], columns=columns)
    rest = pd.DataFrame([tick(3, 29_000, 30_000)], columns=columns)
    waiting = iter([first, rest])
    found = ao._replay_batches(ao.DEFAULT_PARAMS)(waiting)
    assert next(found)[["start_ms", "end_ms", "tick_count"]].values.tolist() == [[0, 900, 2]]
    assert next(waiting, None) is rest
