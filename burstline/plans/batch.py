"""Batch jobs over stored ticks: replay the tick history into efforts.

Each job takes (spark, tables_dir) and returns a DataFrame. Jobs that the
data team publishes from (efforts, landed ticks) write their table under
the session's ``spark.checkpoint.dir``, each run to a folder of its own, and
return the written table, so the result is cut from the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from burstline.functions.scoring import classify, mva, mva_percent, vipd_percent
from burstline.functions.timefmt import epoch_ms, event_time, iso_utc
from burstline.operators import efforts as eff
from burstline.operators.arrival_order import arrival_order_efforts
from burstline.operators import sessions as ses
from burstline.operators import ticks as tk
from burstline.params import DEFAULT_PARAMS, EffortParams
from burstline.plans import reference_sql as rs
from burstline.sources.tables import (
    run_dir,
    read_partitioned,
    read_ticks,
    write_effort_table,
    write_partitioned,
)

# Parameters of a squad or sensor other than the default one.
CUSTOM_PARAMS = EffortParams(
    gap_ms=500,
    velocity_threshold=2.5,
    acceleration_threshold=0.5,
    min_length_ms=1500,
    mva_slope=-0.2,
    mva_intercept=6.5,
    vipd=9.0,
    mva_percent_threshold=80.0,
    vipd_percent_threshold=50.0,
)


def efforts_of(spark: SparkSession, tables_dir: str, params: EffortParams = DEFAULT_PARAMS):
    return eff.detect_efforts(read_ticks(spark, tables_dir), params)


def sessions_of(spark: SparkSession, tables_dir: str, params: EffortParams = DEFAULT_PARAMS):
    kept = tk.accelerating_ticks(read_ticks(spark, tables_dir), params)
    return ses.sessionize(kept, params)


# ---------------------------------------------------------------- whole jobs


def detect_efforts_job(
    spark: SparkSession,
    tables_dir: str,
    params: EffortParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """Detects every effort in the tick history and writes the effort table.

    The table is partitioned by match and replaced on every run.
    """
    out_dir = out_dir or run_dir(spark, "efforts", "detect_efforts")
    return write_effort_table(efforts_of(spark, tables_dir, params), out_dir)


DETECT_EFFORTS_SQL = rs.efforts_sql()


def detect_efforts_custom_params_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effort detection with a full non-default parameter set."""
    return detect_efforts_job(
        spark,
        tables_dir,
        CUSTOM_PARAMS,
        out_dir=run_dir(spark, "efforts", "detect_efforts_custom_params"),
    )


DETECT_EFFORTS_CUSTOM_PARAMS_SQL = rs.efforts_sql(CUSTOM_PARAMS)


def rekey_efforts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effort records under their plain input key, no window columns."""
    return efforts_of(spark, tables_dir)


REKEY_EFFORTS_SQL = DETECT_EFFORTS_SQL


# ---------------------------------------------------------------- tick steps


def event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each tick with a time, cut to the millisecond; store time unused."""
    ticks = read_ticks(spark, tables_dir).where(F.col("ts").isNotNull())
    return ticks.select(
        "partition",
        "offset",
        event_time("ts").alias("event_time"),
        epoch_ms(event_time("ts")).alias("event_ms"),
    )


EVENT_TIME_SQL = f"""SELECT "partition", "offset", {rs.instant(rs.floor_ms('ts'))} AS event_time,
       {rs.floor_ms('ts')} AS event_ms
FROM ticks WHERE ts IS NOT NULL"""


def exclude_ball_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ticks only: the ball (player id exactly "0") and missing ids dropped."""
    return tk.exclude_ball(read_ticks(spark, tables_dir)).select("partition", "offset", "player_id")


EXCLUDE_BALL_SQL = """SELECT "partition", "offset", player_id FROM ticks
WHERE player_id IS NOT NULL AND player_id <> '0'"""


def drop_missing_kinematics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks with usable velocity and acceleration: neither null nor NaN."""
    ticks = tk.drop_missing_kinematics(read_ticks(spark, tables_dir))
    return ticks.select("partition", "offset", "velocity", "acceleration")


DROP_MISSING_KINEMATICS_SQL = f"""SELECT "partition", "offset", velocity, acceleration FROM ticks
WHERE {rs.HAS_KINEMATICS}"""


def accelerating_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticks that can form efforts, with their event time."""
    kept = tk.accelerating_ticks(read_ticks(spark, tables_dir))
    return kept.select("partition", "offset", "key", "event_time", "velocity", "acceleration")


ACCELERATING_TICKS_SQL = f"""WITH {rs.kept_ticks_cte()}
SELECT "partition", "offset", key, {rs.instant('ms')} AS event_time, velocity, acceleration
FROM kept"""


def iso_session_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 UTC text of every tick time, also before 1970."""
    ticks = read_ticks(spark, tables_dir).where(F.col("ts").isNotNull())
    return ticks.select("partition", "offset", iso_utc(epoch_ms("ts")).alias("iso"))


ISO_SESSION_BOUNDS_SQL = f"""SELECT "partition", "offset", {rs.iso_text(rs.floor_ms('ts'))} AS iso
FROM ticks WHERE ts IS NOT NULL"""


def quarantine_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that cannot be placed in any session, with the first reason."""
    return tk.quarantine_ticks(read_ticks(spark, tables_dir))


QUARANTINE_TICKS_SQL = """SELECT "partition", "offset", CASE
    WHEN key IS NULL THEN 'null_key'
    WHEN ts IS NULL THEN 'null_ts'
    WHEN ts < TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'ts_before_epoch'
    WHEN player_id IS NULL THEN 'null_player_id' END AS reason
FROM ticks
WHERE key IS NULL OR ts IS NULL OR ts < TIMESTAMPTZ '1970-01-01 00:00:00+00' OR player_id IS NULL"""

LANDED_TICK_COLUMNS = [
    "partition",
    "offset",
    "key",
    "event_time",
    "player_id",
    "team_id",
    "match_id",
    "velocity",
    "acceleration",
]


def land_ticks(ticks: DataFrame) -> DataFrame:
    """Validated ticks with event time cut to the millisecond, other values unchanged."""
    return tk.with_event_time(tk.valid_ticks(ticks)).select(*LANDED_TICK_COLUMNS)


def land_ticks_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Lands validated ticks as a table partitioned by match, ready for replay."""
    out_dir = out_dir or run_dir(spark, "landed_ticks")
    landed = land_ticks(read_ticks(spark, tables_dir))
    schema = StructType([StructField(f.name, f.dataType) for f in landed.schema.fields])
    write_partitioned(landed, out_dir)
    return read_partitioned(spark, out_dir, schema, LANDED_TICK_COLUMNS)


LAND_TICKS_SQL = f"""SELECT "partition", "offset", key, {rs.instant(rs.floor_ms('ts'))} AS event_time,
       player_id, team_id, match_id, velocity, acceleration
FROM ticks WHERE {rs.VALID_TICK}"""


# ---------------------------------------------------------------- session steps


def sessionize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session of kept ticks before the duration filter, lone ticks included."""
    return sessions_of(spark, tables_dir).select(
        "key", "session_start", "session_end", "tick_count"
    )


SESSIONIZE_SQL = rs.session_table_sql(
    f"s.key, {rs.instant('s.start_ms')} AS session_start, {rs.instant('s.end_ms')} AS session_end, "
    "s.tick_count"
)


def session_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end (the last tick) and length in milliseconds of every session."""
    sessions = ses.with_session_length(sessions_of(spark, tables_dir))
    return sessions.select("key", "session_start", "session_end", "session_length_ms")


SESSION_BOUNDS_SQL = rs.session_table_sql(
    f"s.key, {rs.instant('s.start_ms')} AS session_start, {rs.instant('s.end_ms')} AS session_end, "
    "s.end_ms - s.start_ms AS session_length_ms"
)


def min_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions lasting strictly more than the minimum length."""
    sessions = ses.min_duration(sessions_of(spark, tables_dir))
    return sessions.select("key", "session_start", "session_end", "session_length_ms")


MIN_DURATION_SQL = rs.session_table_sql(
    f"s.key, {rs.instant('s.start_ms')} AS session_start, {rs.instant('s.end_ms')} AS session_end, "
    "s.end_ms - s.start_ms AS session_length_ms",
    "WHERE s.end_ms - s.start_ms > 1000",
)


def session_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity and acceleration extremes of every session."""
    return sessions_of(spark, tables_dir).select(
        "key", "session_start", "session_end", "v_min", "v_max", "a_min", "a_max"
    )


SESSION_EXTREMES_SQL = rs.session_table_sql(
    f"s.key, {rs.instant('s.start_ms')} AS session_start, {rs.instant('s.end_ms')} AS session_end, "
    "s.v_min, s.v_max, s.a_min, s.a_max"
)


def session_tick_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept ticks of every session, repeated rows counted each time."""
    return sessionize_job(spark, tables_dir)


SESSION_TICK_COUNT_SQL = SESSIONIZE_SQL


def session_last_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time, player, team and match of every session's latest tick."""
    return sessions_of(spark, tables_dir).select(
        "key",
        "session_start",
        "session_end",
        F.col("last.ts").alias("ts"),
        F.col("last.player_id").alias("player_id"),
        F.col("last.team_id").alias("team_id"),
        F.col("last.match_id").alias("match_id"),
    )


SESSION_LAST_VALUES_SQL = rs.session_table_sql(
    f"s.key, {rs.instant('s.start_ms')} AS session_start, {rs.instant('s.end_ms')} AS session_end, "
    f"{rs.instant('l.last_ms')} AS ts, l.player_id, l.team_id, l.match_id"
)


# ---------------------------------------------------------------- scores


def mva_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attainable acceleration at each effort's lowest speed."""
    efforts = efforts_of(spark, tables_dir)
    return efforts.select("key", "session_start_ts", "v_min", mva("v_min").alias("mva"))


def _effort_select(select: str) -> str:
    return f"SELECT {select} FROM ({DETECT_EFFORTS_SQL}) e"


MVA_SQL = _effort_select(f"key, session_start_ts, v_min, {rs.mva_sql('v_min')} AS mva")


def mva_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak acceleration of each effort as a percentage of the attainable one."""
    efforts = efforts_of(spark, tables_dir)
    return efforts.select(
        "key", "session_start_ts", "a_max", mva_percent("v_min", "a_max").alias("mva_percent")
    )


MVA_PERCENT_SQL = _effort_select(
    f"key, session_start_ts, a_max, {rs.mva_percent_sql('v_min', 'a_max')} AS mva_percent"
)


def vipd_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed range of each effort as a percentage of the reference range."""
    efforts = efforts_of(spark, tables_dir)
    return efforts.select(
        "key", "session_start_ts", vipd_percent("v_min", "v_max").alias("vipd_percent")
    )


VIPD_PERCENT_SQL = _effort_select(
    f"key, session_start_ts, {rs.vipd_percent_sql('v_min', 'v_max')} AS vipd_percent"
)


def classify_efforts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each effort from its two scores."""
    efforts = efforts_of(spark, tables_dir).withColumn(
        "vipd_percent", vipd_percent("v_min", "v_max")
    )
    return efforts.select(
        "key",
        "session_start_ts",
        "mva_percent",
        "vipd_percent",
        classify("mva_percent", "vipd_percent").alias("type"),
    )


CLASSIFY_EFFORTS_SQL = _effort_select(
    f"key, session_start_ts, mva_percent, {rs.vipd_percent_sql('v_min', 'v_max')} AS vipd_percent, "
    "type"
)


# ---------------------------------------------------------------- reports


def effort_counts(efforts: DataFrame) -> DataFrame:
    """Efforts, total duration and top intensity per match, team, player and type."""
    return efforts.groupBy("match_id", "team_id", "player_id", "type").agg(
        F.count(F.lit(1)).alias("efforts"),
        F.sum("session_length_ms").alias("total_length_ms"),
        F.max("mva_percent").alias("max_mva_percent"),
    )


def effort_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effort counts and durations per match, team, player and type."""
    return effort_counts(efforts_of(spark, tables_dir))


EFFORT_COUNTS_SQL = f"""SELECT match_id, team_id, player_id, type, count(*) AS efforts,
       sum(session_length_ms) AS total_length_ms, max(mva_percent) AS max_mva_percent
FROM ({DETECT_EFFORTS_SQL}) e GROUP BY match_id, team_id, player_id, type"""


def week_start(ms: str = "ts") -> F.Column:
    """The Monday (UTC) of the ISO week holding an instant, whatever the session time zone."""
    days = F.floor(epoch_ms(ms) / F.lit(86_400_000))
    return F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))


def effort_load_by_week(efforts: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Weekly effort load per player: efforts, sprints, high-intensity efforts, effort seconds.

    An effort belongs to the ISO week of its last tick. High intensity means
    mva_percent at or above the label threshold (short accelerations and
    sprints).
    """
    high = F.col("mva_percent") >= F.lit(float(params.mva_percent_threshold))
    return efforts.groupBy(week_start("ts").alias("week"), "team_id", "player_id").agg(
        F.count(F.lit(1)).alias("efforts"),
        F.count(F.when(F.col("type") == "SPRINT", 1)).alias("sprints"),
        F.count(F.when(high, 1)).alias("high_intensity"),
        (F.sum("session_length_ms") / F.lit(1000.0)).alias("effort_seconds"),
    )


def effort_load_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly effort load per player over the whole tick history."""
    return effort_load_by_week(efforts_of(spark, tables_dir))


EFFORT_LOAD_BY_WEEK_SQL = f"""SELECT CAST(to_timestamp(0) + to_days(
         CAST(floor(epoch_ms(ts) / 86400000) - ((CAST(floor(epoch_ms(ts) / 86400000) AS BIGINT) + 3) % 7 + 7) % 7 AS INTEGER)
       ) AS DATE) AS week,
       team_id, player_id, count(*) AS efforts,
       count(*) FILTER (WHERE type = 'SPRINT') AS sprints,
       count(*) FILTER (WHERE mva_percent >= CAST(75.0 AS DOUBLE)) AS high_intensity,
       sum(session_length_ms) / CAST(1000.0 AS DOUBLE) AS effort_seconds
FROM ({DETECT_EFFORTS_SQL}) e GROUP BY ALL"""


def effort_distance(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate distance of each effort: speed integrated over its kept ticks.

    Between consecutive kept ticks the speed is taken as the mean of their
    two speeds (trapezoid rule); ticks at the same instant add nothing. The
    window runs per session, so a hot key spreads over its sessions.
    Distance in metres and mean speed in m/s are rounded to the millimetre.
    """
    kept = tk.accelerating_ticks(ticks, params).select(
        "key", "event_time", "velocity", "acceleration", "player_id", "team_id", "match_id"
    )
    tagged = ses.with_session_start(kept, params)
    order = Window.partitionBy("key", "session_start").orderBy("event_time", "velocity")
    ms = epoch_ms("event_time")
    took = ms - F.lag(ms).over(order)
    mean = (F.col("velocity") + F.lag("velocity").over(order)) / F.lit(2.0)
    step = F.when(took == 0, F.lit(0.0)).otherwise(mean * (took / F.lit(1000.0)))
    per_session = tagged.withColumn("step", step).groupBy("key", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("tick_count"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance"),
    )
    length = epoch_ms("session_end") - epoch_ms("session_start")
    return per_session.where(length > F.lit(int(params.min_length_ms))).select(
        "key",
        iso_utc(epoch_ms("session_start")).alias("session_start_ts"),
        length.alias("session_length_ms"),
        "tick_count",
        F.round("distance", 3).alias("distance_m"),
        F.round(F.col("distance") / (length / F.lit(1000.0)), 3).alias("mean_speed"),
    )


def effort_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and mean speed of every effort in the tick history."""
    return effort_distance(read_ticks(spark, tables_dir))


EFFORT_DISTANCE_SQL = f"""WITH {rs.kept_ticks_cte()},
{rs.sessions_cte()},
steps AS (
  SELECT key, sid,
         CASE WHEN ms = lag(ms) OVER w THEN CAST(0.0 AS DOUBLE)
              ELSE (velocity + lag(velocity) OVER w) / CAST(2.0 AS DOUBLE)
                   * ((ms - lag(ms) OVER w) / CAST(1000.0 AS DOUBLE)) END AS step
  FROM numbered
  WINDOW w AS (PARTITION BY key, sid ORDER BY ms, velocity)
),
dist AS (SELECT key, sid, coalesce(sum(step), CAST(0.0 AS DOUBLE)) AS d FROM steps GROUP BY key, sid)
SELECT s.key, {rs.iso_text('s.start_ms')} AS session_start_ts, s.end_ms - s.start_ms AS session_length_ms,
       s.tick_count, round(d.d, 3) AS distance_m,
       round(d.d / ((s.end_ms - s.start_ms) / CAST(1000.0 AS DOUBLE)), 3) AS mean_speed
FROM sessions s JOIN dist d ON s.key = d.key AND s.sid = d.sid
WHERE s.end_ms - s.start_ms > 1000"""


def effort_distance_by_match(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Efforts, effort distance and effort time per match, team, player and effort type.

    Distances come from effort_distance and are joined to the labelled
    efforts by session (key and start); sums are rounded to the millimetre.
    """
    labels = eff.detect_efforts(ticks, params).select(
        "key", "session_start_ts", "match_id", "team_id", "player_id", "type"
    )
    distances = effort_distance(ticks, params).select(
        "key", "session_start_ts", "session_length_ms", "distance_m"
    )
    return (
        labels.join(distances, ["key", "session_start_ts"])
        .groupBy("match_id", "team_id", "player_id", "type")
        .agg(
            F.count(F.lit(1)).alias("efforts"),
            F.round(F.sum("distance_m"), 3).alias("distance_m"),
            F.sum("session_length_ms").alias("effort_ms"),
        )
    )


def effort_distance_by_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effort distance per match, team, player and effort type over the tick history."""
    return effort_distance_by_match(read_ticks(spark, tables_dir))


EFFORT_DISTANCE_BY_MATCH_SQL = f"""SELECT e.match_id, e.team_id, e.player_id, e.type, count(*) AS efforts,
       round(sum(d.distance_m), 3) AS distance_m, sum(d.session_length_ms) AS effort_ms
FROM ({DETECT_EFFORTS_SQL}) e
JOIN ({EFFORT_DISTANCE_SQL}) d ON e.key = d.key AND e.session_start_ts = d.session_start_ts
GROUP BY e.match_id, e.team_id, e.player_id, e.type"""


# Sprints at most this far apart (end to next start) form one bout.
BOUT_GAP_MS = 30_000
MIN_BOUT_SPRINTS = 3


def repeated_sprint_bouts(
    ticks: DataFrame,
    params: EffortParams = DEFAULT_PARAMS,
    gap_ms: int = BOUT_GAP_MS,
    min_sprints: int = MIN_BOUT_SPRINTS,
) -> DataFrame:
    """Runs of at least ``min_sprints`` sprints of a key, each within ``gap_ms`` of the last.

    A sprint joins a bout when it starts at most ``gap_ms`` after the end of
    the bout so far. Sprints are taken as partial sessions (one count each)
    and combined with the bucketed partial-session merge, so a key with many
    sprints never sits in one task. Bout bounds are the first sprint's start
    and the last sprint's end; match and player come from the bout's latest
    tick.
    """
    kept = tk.accelerating_ticks(ticks, params)
    efforts = ses.min_duration(ses.sessionize(kept, params), params)
    sprints = eff.score(efforts, params).where(F.col("type") == "SPRINT").select(
        "key",
        "session_start",
        "session_end",
        F.lit(1).cast("long").alias("tick_count"),
        "v_min",
        "v_max",
        "a_min",
        "a_max",
        "last",
    )
    bouts = ses.merge_partial_sessions_bucketed(sprints, gap_ms, bucket_ms=10 * int(gap_ms))
    return bouts.where(F.col("tick_count") >= F.lit(int(min_sprints))).select(
        "key",
        F.col("last.match_id").alias("match_id"),
        F.col("last.player_id").alias("player_id"),
        iso_utc(epoch_ms("session_start")).alias("bout_start_ts"),
        iso_utc(epoch_ms("session_end")).alias("bout_end_ts"),
        F.col("tick_count").alias("sprints"),
        (epoch_ms("session_end") - epoch_ms("session_start")).alias("bout_length_ms"),
        "v_max",
    )


def repeated_sprint_bouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated-sprint bouts of every key over the tick history."""
    return repeated_sprint_bouts(read_ticks(spark, tables_dir))


REPEATED_SPRINT_BOUTS_SQL = f"""WITH e AS ({DETECT_EFFORTS_SQL}),
sprints AS (
  SELECT key, ts, player_id, team_id, match_id, v_max,
         epoch_ms(CAST(session_start_ts AS TIMESTAMPTZ)) AS s_ms,
         epoch_ms(CAST(session_end_ts AS TIMESTAMPTZ)) AS e_ms
  FROM e WHERE type = 'SPRINT'
),
marked AS (
  SELECT *, CASE WHEN s_ms - max(e_ms) OVER (PARTITION BY key ORDER BY s_ms
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= {BOUT_GAP_MS}
            THEN 0 ELSE 1 END AS brk
  FROM sprints
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY s_ms ROWS UNBOUNDED PRECEDING) AS bout
  FROM marked
),
bouts AS (
  SELECT key, bout, min(s_ms) AS b_start, max(e_ms) AS b_end, count(*) AS sprints, max(v_max) AS v_max,
         arg_max(match_id, (ts, player_id, team_id, match_id)) AS match_id,
         arg_max(player_id, (ts, player_id, team_id, match_id)) AS player_id
  FROM numbered GROUP BY key, bout
)
SELECT key, match_id, player_id, {rs.iso_text('b_start')} AS bout_start_ts, {rs.iso_text('b_end')} AS bout_end_ts,
       sprints, b_end - b_start AS bout_length_ms, v_max
FROM bouts WHERE sprints >= {MIN_BOUT_SPRINTS}"""


# ---------------------------------------------------------------- arrival order


def arrival_order_efforts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efforts as arrival-order processing of the tick log publishes them.

    Keeps its per-partition stream time, lost counts on merges,
    last-arrived ids and re-published sessions; see operators.arrival_order.
    """
    return arrival_order_efforts(read_ticks(spark, tables_dir))
