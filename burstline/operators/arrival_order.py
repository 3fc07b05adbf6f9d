"""Efforts exactly as a per-partition, arrival-order session processor emits them.

Such a processor folds each kept tick into per-key session state in the
order the log delivers it, one log partition at a time, and publishes a
session once the partition's stream time passes its close. Efforts
published that way differ from the event-time efforts in four ways that
this replay keeps, so that history published by it can be reproduced and
compared:

- Stream time is per log partition: the latest event time among the kept
  ticks that partition has delivered so far.
- A tick is dropped as late only when the session it would form or join
  could already have closed: its end + gap + grace lies before the stream
  time. An old tick inside an open session still counts.
- Joining a tick to stored sessions keeps only the count of the stored
  session that ends last (plus one for the tick): the counts of the other
  merged sessions are lost.
- Time, player, team and match come from the last tick to arrive, not the
  latest in event time.

A session is published when stream time reaches its end + gap + grace, with
the value it holds then. Published sessions stay in the store, so a tick
within one gap of a published session that is not late joins it, and the
grown session is published again.

Nothing here is global. Stream time before each tick is a prefix maximum
over the partition, computed from block maxima and a running maximum within
each block. A key's ticks only ever meet ticks of the same key and log
partition chained at most one gap apart in event time, so each such chain
is replayed on its own: chains are hashed over the shuffle partitions,
sorted, and replayed in Arrow batches with ``mapInPandas``. A chain is one
burst of movement, however much data the key or the partition holds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstline.functions.timefmt import epoch_ms, iso_utc
from burstline.operators import sessions as ses
from burstline.operators.efforts import score
from burstline.operators.ticks import accelerating_ticks
from burstline.params import DEFAULT_PARAMS, EffortParams
from burstline.schemas import EFFORT_COLUMNS

# Offsets per block of the stream-time prefix maximum.
DEFAULT_BLOCK_OFFSETS = 65_536

CHAIN_COLUMNS = [
    "partition",
    "offset",
    "ms",
    "st_before",
    "st_final",
    "velocity",
    "acceleration",
    "player_id",
    "team_id",
    "match_id",
]

PUBLISHED_SCHEMA = (
    "key string, partition int, ts_ms long, player_id string, team_id string, match_id string, "
    "v_min double, v_max double, a_min double, a_max double, start_ms long, end_ms long, "
    "tick_count long"
)


def with_stream_time(kept: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Adds st_before (partition stream time before the tick) and st_final.

    st_before is null for the first kept tick of a partition.
    """
    blocked = kept.withColumn("block", F.floor(F.col("offset") / F.lit(int(block_offsets))))
    per_block = blocked.groupBy("partition", "block").agg(F.max("ms").alias("block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("partition")
    blocks = per_block.select(
        "partition",
        "block",
        F.max("block_max").over(earlier_blocks).alias("before_block"),
        F.max("block_max").over(whole).alias("st_final"),
    )
    earlier_in_block = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocked.withColumn("in_block", F.max("ms").over(earlier_in_block))
        .join(blocks, ["partition", "block"])
        .withColumn("st_before", F.greatest("before_block", "in_block"))
        .drop("block", "before_block", "in_block")
    )


def with_chain(kept: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Adds chain_start: the first event time of the tick's chain.

    Chains are the event-time sessions of all kept ticks of one key and log
    partition, late or not.
    """
    by_partition = kept.withColumn("record_key", F.col("key")).withColumn(
        "key", F.concat_ws("/", F.col("partition").cast("string"), F.col("record_key"))
    )
    return (
        ses.with_session_start(by_partition, params)
        .withColumn("chain_start", epoch_ms("session_start"))
        .drop("session_start", "key")
        .withColumnRenamed("record_key", "key")
    )


CHAIN_KEY = ["key", "partition", "chain_start"]


class ChainReplay:
    """Replays one chain, tick by tick in arrival order; ``published`` collects its sessions as PUBLISHED_SCHEMA rows.

    Stored sessions are lists: end, start, whether the session waits for
    publication, the aggregate (v_min, v_max, a_min, a_max, tick_count), and
    the last tick's time and ids. They lie more than a gap apart, and few are
    stored, as a chain is one burst of movement.
    """

    def __init__(self, key: str, partition: int, params: EffortParams, published: list[tuple]):
        self.key, self.partition, self.published = key, partition, published
        self.gap, self.close_after = int(params.gap_ms), int(params.gap_ms) + int(params.grace_ms)
        self.store: list[list] = []

    def publish(self, stream_time: float) -> None:
        """Publishes the waiting sessions that stream time has closed; it is NaN before a partition's first tick."""
        for session in self.store:
            end, start, waits, v_min, v_max, a_min, a_max, count, last = session
            if waits and end + self.close_after <= stream_time:
                session[2] = False
                self.published.append((self.key, self.partition, *last, v_min, v_max, a_min, a_max, start, end, count))

    def add(self, before: float, velocity: float, acceleration: float, last: tuple) -> None:
        """Takes the next tick; ``last`` holds its time and ids, ``before`` the stream time that it meets."""
        self.publish(before)
        t, gap = last[0], self.gap
        stream_time = before if before > t else t
        near = [s for s in self.store if s[0] >= t - gap and s[1] <= t + gap]
        end, start, count = t, t, 1
        v_min = v_max = velocity
        a_min = a_max = acceleration
        latest = None
        for s in near:
            end, start = max(end, s[0]), min(start, s[1])
            v_min, v_max, a_min, a_max = min(v_min, s[3]), max(v_max, s[4]), min(a_min, s[5]), max(a_max, s[6])
            if latest is None or s[0] > latest:
                latest, count = s[0], s[7] + 1
        if end + self.close_after < stream_time:
            return
        if near:
            self.store = [s for s in self.store if s not in near] if len(self.store) > len(near) else []
        self.store.append([end, start, True, v_min, v_max, a_min, a_max, count, last])
        self.publish(stream_time)


def _replay_batches(params: EffortParams):
    """A mapInPandas function replaying the chains of sorted partitions.

    Rows arrive sorted by chain, so each chain is contiguous. Its stored
    sessions are all that is kept of it from one batch to the next.
    """
    columns = [c.split(" ")[0] for c in PUBLISHED_SCHEMA.split(", ")]

    def frame_of(published: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(published, columns=columns).astype({"partition": "int32"})

    def run(batches):
        chain, replay, final, published = None, None, None, []
        for frame in batches:
            keys = zip(*(frame[c].tolist() for c in CHAIN_KEY))
            lasts = zip(*(frame[c].tolist() for c in ("ms", "player_id", "team_id", "match_id")))
            values = (frame[c].tolist() for c in ("st_before", "velocity", "acceleration", "st_final"))
            for found, last, before, velocity, acceleration, st_final in zip(keys, lasts, *values):
                if found != chain:
                    if replay is not None:
                        replay.publish(final)
                    chain, final, replay = found, st_final, ChainReplay(found[0], found[1], params, published)
                replay.add(before, velocity, acceleration, last)
            if published:
                yield frame_of(published)
                published.clear()
        if replay is not None:
            replay.publish(final)
        if published:
            yield frame_of(published)

    return run


def arrival_order_sessions(
    ticks: DataFrame,
    params: EffortParams = DEFAULT_PARAMS,
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """Every session publication of arrival-order processing, before the duration filter.

    Returns PUBLISHED_SCHEMA: the record key, log partition, the aggregate
    as published (ts_ms and ids of the last-arrived tick) and the session
    bounds in epoch milliseconds.
    """
    kept = accelerating_ticks(ticks, params).withColumn("ms", epoch_ms("event_time"))
    timed = with_stream_time(kept.select("key", "partition", "offset", "ms", "event_time",
                                         "velocity", "acceleration", "player_id", "team_id",
                                         "match_id"), block_offsets)
    chained = with_chain(timed, params)
    return (
        chained.select(*CHAIN_KEY, *[c for c in CHAIN_COLUMNS if c != "partition"])
        .repartition(*CHAIN_KEY)
        .sortWithinPartitions(*CHAIN_KEY, "offset")
        .mapInPandas(_replay_batches(params), PUBLISHED_SCHEMA)
    )


def arrival_order_efforts(
    ticks: DataFrame,
    params: EffortParams = DEFAULT_PARAMS,
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """Efforts as arrival-order processing publishes them, re-publications included."""
    published = arrival_order_sessions(ticks, params, block_offsets)
    length = F.col("end_ms") - F.col("start_ms")
    efforts = published.where(length > F.lit(int(params.min_length_ms))).select(
        "key",
        F.timestamp_millis("ts_ms").alias("ts"),
        "player_id",
        "team_id",
        "match_id",
        "v_min",
        "v_max",
        "a_min",
        "a_max",
        iso_utc("start_ms").alias("session_start_ts"),
        iso_utc("end_ms").alias("session_end_ts"),
        length.alias("session_length_ms"),
        "tick_count",
    )
    return score(efforts, params).select(*EFFORT_COLUMNS)
