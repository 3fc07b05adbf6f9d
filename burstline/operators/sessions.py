"""Event-time sessions per record key.

A session chains a key's kept ticks whose event times lie at most ``gap_ms``
apart; ticks exactly one gap apart still join. A session runs from its first
to its last tick (not to the last tick plus the gap).

Batch sessionization is split in two levels so that no single key, however
hot, lands in one task with all of its ticks:

1. Ticks are grouped by (key, time bucket) and sessionized per bucket with
   ``session_window``. Buckets of one key go to different tasks.
2. Only the partial sessions that touch a bucket edge (within one gap of it)
   can continue in a neighbouring bucket. Those are merged per key with a
   second ``session_window`` whose gap is stretched by each partial session's
   length, so partial sessions within one gap of each other combine. Interior
   partial sessions are already final and pass through in their own groups.

The per-key work of level 2 is bounded by the key's time span divided by the
bucket width, not by its number of ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline.functions.timefmt import epoch_ms
from burstline.params import DEFAULT_PARAMS, EffortParams

# Width of the level-1 time buckets.
DEFAULT_BUCKET_MS = 60_000

PARTIAL_COLUMNS = [
    "session_start",
    "session_end",
    "tick_count",
    "v_min",
    "v_max",
    "a_min",
    "a_max",
    "last",
]


def gap_interval(gap_ms: int) -> str:
    return f"{int(gap_ms)} milliseconds"


def latest_tick() -> Column:
    """Ordering struct of the latest tick: its time, then the greatest ids.

    ``max`` over it picks the tick with the latest event time and breaks ties by
    the greatest (player_id, team_id, match_id), a null team lowest, the same
    way on every run.
    """
    return F.struct(
        F.col("event_time").alias("ts"),
        F.col("player_id"),
        F.col("team_id"),
        F.col("match_id"),
    )


def tick_aggregates() -> list[Column]:
    """Per-session summary of kept ticks."""
    return [
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("tick_count"),
        F.min("velocity").alias("v_min"),
        F.max("velocity").alias("v_max"),
        F.min("acceleration").alias("a_min"),
        F.max("acceleration").alias("a_max"),
        F.max(latest_tick()).alias("last"),
    ]


def partial_aggregates() -> list[Column]:
    """Combination of partial sessions: bounds widen, counts add, extremes combine."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("tick_count").alias("tick_count"),
        F.min("v_min").alias("v_min"),
        F.max("v_max").alias("v_max"),
        F.min("a_min").alias("a_min"),
        F.max("a_max").alias("a_max"),
        F.max("last").alias("last"),
    ]


def partial_sessions(kept: DataFrame, gap_ms: int, by: list[str] | None = None) -> DataFrame:
    """Sessions of kept ticks per (key, *by), as mergeable summaries."""
    by = list(by or [])
    return (
        kept.groupBy("key", *by, F.session_window("event_time", gap_interval(gap_ms)))
        .agg(*tick_aggregates())
        .select("key", *by, *PARTIAL_COLUMNS)
    )


def merge_partial_sessions(
    partials: DataFrame, gap_ms: int, by: list[str] | None = None
) -> DataFrame:
    """Merges partial sessions of a key that lie at most ``gap_ms`` apart.

    Partial sessions may come from separate buckets or separate deliveries and
    may overlap in time. Each spans [session_start, session_end + gap]; two
    combine when these spans touch or overlap.
    """
    by = list(by or [])
    stretched = F.concat(
        (epoch_ms("session_end") - epoch_ms("session_start") + F.lit(int(gap_ms))).cast("string"),
        F.lit(" milliseconds"),
    )
    return (
        partials.groupBy("key", *by, F.session_window("session_start", stretched))
        .agg(*partial_aggregates())
        .select("key", *by, *PARTIAL_COLUMNS)
    )


def bucket_width(gap_ms: int) -> int:
    """The width of the time buckets that sessions with this gap are built in."""
    return max(DEFAULT_BUCKET_MS, 10 * int(gap_ms))


def sessionize(
    kept: DataFrame,
    params: EffortParams = DEFAULT_PARAMS,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Sessions of kept ticks (batch), every session including lone ticks.

    Returns key, session_start, session_end, tick_count, v_min, v_max, a_min,
    a_max and ``last``, the latest tick's (ts, player_id, team_id, match_id).
    Time buckets are a minute long, or longer for gaps that need it.
    """
    bucket_ms = bucket_ms or bucket_width(params.gap_ms)
    if bucket_ms <= 2 * params.gap_ms:
        raise ValueError("bucket_ms must be more than twice the gap")
    bucket = F.floor(epoch_ms("event_time") / F.lit(int(bucket_ms)))
    partials = partial_sessions(kept.withColumn("bucket", bucket), params.gap_ms, by=["bucket"])
    bucket_start = F.col("bucket") * F.lit(int(bucket_ms))
    near_start = epoch_ms("session_start") - bucket_start <= F.lit(int(params.gap_ms))
    near_end = bucket_start + F.lit(int(bucket_ms)) - epoch_ms("session_end") <= F.lit(
        int(params.gap_ms)
    )
    # Edge sessions of a key share one merge group (null); interior ones keep their own.
    stitch = F.when(near_start | near_end, F.lit(None).cast("long")).otherwise(
        epoch_ms("session_start")
    )
    return merge_partial_sessions(
        partials.withColumn("stitch", stitch).drop("bucket"), params.gap_ms, by=["stitch"]
    ).drop("stitch")


def with_session_start(
    kept: DataFrame,
    params: EffortParams = DEFAULT_PARAMS,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Adds session_start to every kept tick: the first event time of its session.

    Sessions are matched to their ticks through the time buckets a session
    covers, an equi-join on (key, bucket) plus a range check, so a hot key's
    ticks spread over its buckets and a session is repeated only once per
    bucket it spans.
    """
    bucket_ms = bucket_ms or bucket_width(params.gap_ms)
    width = F.lit(int(bucket_ms))
    start, end = epoch_ms("session_start"), epoch_ms("session_end")
    covered = sessionize(kept, params, bucket_ms).select(
        "key",
        "session_start",
        start.alias("_start_ms"),
        end.alias("_end_ms"),
        F.explode(F.sequence(F.floor(start / width), F.floor(end / width))).alias("_bucket"),
    )
    ms = epoch_ms("event_time")
    ticks = kept.withColumn("_ms", ms).withColumn("_bucket", F.floor(ms / width))
    return (
        ticks.join(covered, ["key", "_bucket"])
        .where((F.col("_ms") >= F.col("_start_ms")) & (F.col("_ms") <= F.col("_end_ms")))
        .drop("_bucket", "_ms", "_start_ms", "_end_ms")
    )


def with_session_length(sessions: DataFrame) -> DataFrame:
    """Adds session_length_ms: last minus first event time, 0 for a lone tick."""
    return sessions.withColumn(
        "session_length_ms", epoch_ms("session_end") - epoch_ms("session_start")
    )


def min_duration(sessions: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Sessions lasting strictly longer than ``min_length_ms``: the efforts."""
    if "session_length_ms" not in sessions.columns:
        sessions = with_session_length(sessions)
    return sessions.where(F.col("session_length_ms") > F.lit(int(params.min_length_ms)))


def merge_partial_sessions_bucketed(
    partials: DataFrame, gap_ms: int, bucket_ms: int | None = None
) -> DataFrame:
    """Merges partial sessions per key without putting a key's sessions in one group.

    Level 1 merges the partial sessions that start in the same time bucket.
    A merged session can only connect to another bucket's session if it
    reaches past its bucket's end (last tick + gap) or starts within the
    reach of an earlier bucket's session; only those meet in one merge
    group per key, the rest pass through in groups of their own. At most one
    session per bucket reaches past the bucket's end, so the shared group of
    a key is bounded by its time span over the bucket width.

    The reach into later buckets travels as marker rows in the same shuffle
    as the sessions, so the input is computed once rather than joined to
    itself.
    """
    gap = int(gap_ms)
    width = F.lit(int(bucket_ms or bucket_width(gap_ms)))
    level1 = merge_partial_sessions(
        partials.withColumn("bucket", F.floor(epoch_ms("session_start") / width)), gap, by=["bucket"]
    ).withColumn("reach", epoch_ms("session_end") + F.lit(gap))
    bucket_end = (F.col("bucket") + 1) * width
    # Each session appears once in its own bucket (null marker) and once as a
    # marker in every later bucket it reaches.
    reached = F.when(
        F.col("reach") >= bucket_end, F.sequence(F.col("bucket") + 1, F.floor(F.col("reach") / width))
    ).otherwise(F.array().cast("array<bigint>"))
    rows = level1.select(
        "*", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), reached)).alias("marker")
    ).withColumn("target", F.coalesce("marker", "bucket"))
    in_target = Window.partitionBy("key", "target")
    incoming = F.max(F.when(F.col("marker").isNotNull(), F.col("reach"))).over(in_target)
    tagged = rows.withColumn("incoming", incoming).where(F.col("marker").isNull())
    edge = (F.col("reach") >= bucket_end) | (epoch_ms("session_start") <= F.col("incoming"))
    stitch = F.when(edge, F.lit(None).cast("long")).otherwise(epoch_ms("session_start"))
    return merge_partial_sessions(
        tagged.withColumn("stitch", stitch).drop("bucket", "reach", "marker", "target", "incoming"),
        gap,
        by=["stitch"],
    ).drop("stitch")


def sessions_across_deliveries(
    deliveries: list[DataFrame], params: EffortParams = DEFAULT_PARAMS
) -> DataFrame:
    """Sessions of kept ticks that came in several deliveries, as if they came at once.

    Each delivery is sessionized on its own; its partial sessions are then
    merged with the others' wherever kept ticks lie at most one gap apart:
    counts add, bounds widen, minima and maxima combine.
    """
    if not deliveries:
        raise ValueError("at least one delivery is needed")
    partials = [sessionize(kept, params) for kept in deliveries]
    union = partials[0]
    for more in partials[1:]:
        union = union.unionByName(more)
    return merge_partial_sessions_bucketed(union, params.gap_ms)
