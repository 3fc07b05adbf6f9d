"""Reports on matches and players, and corrections of published efforts, over the stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstline.operators import corrections, feed_quality, intensity, mva_fit
from burstline.operators.efforts import finish_efforts
from burstline.operators.sessions import sessionize
from burstline.operators.ticks import accelerating_ticks
from burstline.params import DEFAULT_PARAMS, EffortParams
from burstline.plans import reference_sql as rs
from burstline.schemas import EFFORT_COLUMNS
from burstline.sources.tables import read_ticks, run_dir, write_effort_table


def correct_efforts_job(spark: SparkSession, tables_dir: str, params: EffortParams = DEFAULT_PARAMS, out_dir: str | None = None) -> DataFrame:
    """What ticks that came too late for the live job change in the published efforts.

    Writes the sessions and efforts known in time (``sessions``,
    ``published``) and the corrected effort table (``corrected``), which
    equals that of all ticks, each to a folder of its own under ``out_dir``.
    Efforts of keys without late ticks are taken over as they are.
    """
    out_dir = out_dir or run_dir(spark, "efforts", "corrections")
    kept = accelerating_ticks(read_ticks(spark, tables_dir), params)
    is_late = corrections.arrived_late(params)

    def stored(sessions: DataFrame, name: str) -> DataFrame:
        sessions.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(sessions.schema).parquet(f"{out_dir}/{name}")

    sessions = stored(sessionize(kept.where(~is_late), params), "sessions")
    late = stored(sessionize(kept.where(is_late), params), "late")
    published = write_effort_table(finish_efforts(sessions, params), f"{out_dir}/published")
    touched = late.select("key").distinct()
    untouched = published.join(touched, "key", "left_anti").select(*EFFORT_COLUMNS)
    corrected = finish_efforts(corrections.merge_late_sessions(sessions, late, params), params)
    corrected = write_effort_table(untouched.unionByName(corrected), f"{out_dir}/corrected")
    return corrections.effort_changes(*(table.join(touched, "key", "left_semi") for table in (published, corrected)))


CORRECT_EFFORTS_SQL = f"""WITH published AS ({rs.efforts_sql(source="(SELECT * FROM ticks WHERE epoch_us(broker_ts) - epoch_us(ts) <= 10000000)")}),
corrected AS ({rs.efforts_sql()})
SELECT key, session_start_ts,
       CASE WHEN p.type IS NULL THEN 'added' WHEN c.type IS NULL THEN 'removed' ELSE 'changed' END AS change,
       p.type AS old_type, c.type AS new_type, p.tick_count AS old_tick_count, c.tick_count AS new_tick_count
FROM published p FULL JOIN corrected c USING (key, session_start_ts)
WHERE p IS DISTINCT FROM c"""


def peak_effort_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's five minutes with the most effort time in every match."""
    return intensity.peak_periods(intensity.timed_efforts(read_ticks(spark, tables_dir)))


_TIMED_EFFORTS_SQL = rs.session_table_sql(
    "l.match_id, l.team_id, l.player_id, s.start_ms, s.end_ms", "WHERE s.end_ms - s.start_ms > 1000"
)

PEAK_EFFORT_PERIODS_SQL = f"""WITH e AS ({_TIMED_EFFORTS_SQL}),
period AS (
  SELECT a.match_id, a.player_id, a.start_ms, count(*) AS efforts, sum(b.end_ms - b.start_ms) AS effort_ms
  FROM (SELECT DISTINCT match_id, player_id, start_ms FROM e) a
  JOIN e b ON a.match_id = b.match_id AND a.player_id = b.player_id
          AND b.start_ms >= a.start_ms AND b.start_ms < a.start_ms + 300000
  GROUP BY ALL
)
SELECT match_id, player_id, {rs.instant("start_ms")} AS period_start, efforts, CAST(effort_ms AS BIGINT) AS effort_ms
FROM period
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY effort_ms DESC, start_ms) = 1"""


def collective_efforts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moments in which two or more players of a team make an effort at once."""
    return intensity.collective_efforts(intensity.timed_efforts(read_ticks(spark, tables_dir)))


COLLECTIVE_EFFORTS_SQL = f"""WITH e AS (SELECT * FROM ({_TIMED_EFFORTS_SQL}) WHERE team_id IS NOT NULL),
point AS (
  SELECT match_id, team_id, start_ms AS moment FROM e UNION SELECT match_id, team_id, end_ms + 1 FROM e
),
stretch AS (SELECT *, lead(moment) OVER (PARTITION BY match_id, team_id ORDER BY moment) AS until FROM point),
active AS (
  SELECT s.match_id, s.team_id, s.moment, s.until, count(DISTINCT e.player_id) AS players
  FROM stretch s JOIN e ON s.match_id = e.match_id AND s.team_id = e.team_id AND e.start_ms <= s.moment AND e.end_ms >= s.moment
  GROUP BY ALL HAVING count(DISTINCT e.player_id) >= 2
),
marked AS (
  SELECT *, CASE WHEN lag(until) OVER (PARTITION BY match_id, team_id ORDER BY moment) = moment THEN 0 ELSE 1 END AS begins
  FROM active
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY match_id, team_id ORDER BY moment) AS run FROM marked)
SELECT match_id, team_id, {rs.instant("min(moment)")} AS start_time, {rs.instant("max(until) - 1")} AS end_time,
       max(players) AS players
FROM numbered GROUP BY match_id, team_id, run"""


def fit_mva_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's own limit of acceleration by speed, fitted to all their ticks."""
    return mva_fit.fit_mva(read_ticks(spark, tables_dir))


FIT_MVA_MODEL_SQL = f"""WITH {rs.kept_ticks_cte()},
peak AS (
  SELECT player_id, floor(velocity * 2) AS band, velocity * CAST(3.6 AS DOUBLE) AS x, acceleration AS y
  FROM kept WHERE isfinite(velocity) AND isfinite(acceleration)
  QUALIFY row_number() OVER (PARTITION BY player_id, floor(velocity * 2) ORDER BY acceleration DESC, velocity DESC) = 1
)
SELECT player_id, count(*) AS bands,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept
FROM peak GROUP BY player_id"""


def tick_feed_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete and punctual the tick feed of every match was."""
    return feed_quality.feed_quality(read_ticks(spark, tables_dir))


TICK_FEED_QUALITY_SQL = f"""WITH t AS (
  SELECT *, epoch_us(broker_ts) - epoch_us(ts) AS delay FROM ticks
),
ranked AS (
  SELECT match_id, delay, row_number() OVER (PARTITION BY match_id ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY match_id) AS total
  FROM t WHERE delay IS NOT NULL
),
kept AS (SELECT match_id, min(delay) AS delay FROM ranked WHERE place * 100 >= total * 99 GROUP BY match_id)
SELECT t.match_id, count(*) AS ticks,
       count(*) - count(DISTINCT (key, ts, player_id, team_id, velocity, acceleration)) AS repeated_ticks,
       count(*) FILTER (NOT ({rs.HAS_KINEMATICS})) AS missing_ticks,
       count(*) FILTER (NOT ({rs.VALID_TICK})) AS invalid_ticks,
       count(*) FILTER (t.delay > 10000000) AS late_ticks,
       CAST(floor(any_value(kept.delay) / 1000) AS BIGINT) AS delay_p99_ms
FROM t LEFT JOIN kept ON t.match_id = kept.match_id GROUP BY t.match_id"""
