"""Building blocks of the reference SQL: sessions by gaps and islands.

The reference SQL sessionizes without session windows: a kept tick more than
one gap after the previous one starts a session, and a running sum numbers
the sessions. All constants are cast to DOUBLE so that DuckDB computes in
doubles like Spark.
"""

from __future__ import annotations

from burstline.params import DEFAULT_PARAMS, EffortParams


def floor_ms(col: str) -> str:
    """Epoch milliseconds of a timestamp, rounded toward the past."""
    return f"((epoch_us({col}) - ((epoch_us({col}) % 1000) + 1000) % 1000) // 1000)"


def iso_text(ms: str) -> str:
    """ISO-8601 UTC text of epoch milliseconds, without .000 on whole seconds."""
    frac = f"((({ms}) % 1000) + 1000) % 1000"
    return (
        f"(strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN {frac} = 0 THEN 'Z' "
        f"ELSE '.' || lpad(CAST({frac} AS VARCHAR), 3, '0') || 'Z' END)"
    )


def instant(ms: str) -> str:
    return f"(to_timestamp(0) + to_milliseconds({ms}))"


def double(value: float) -> str:
    return f"CAST({float(value)!r} AS DOUBLE)"


VALID_TICK = (
    "key IS NOT NULL AND ts IS NOT NULL AND ts >= TIMESTAMPTZ '1970-01-01 00:00:00+00' "
    "AND player_id IS NOT NULL"
)

HAS_KINEMATICS = (
    "velocity IS NOT NULL AND acceleration IS NOT NULL "
    "AND NOT isnan(velocity) AND NOT isnan(acceleration)"
)


def kept_ticks_cte(
    params: EffortParams = DEFAULT_PARAMS, source: str = "ticks", name: str = "kept"
) -> str:
    return f"""{name} AS (
  SELECT "partition", "offset", key, player_id, team_id, match_id, velocity, acceleration,
         ts, {floor_ms('ts')} AS ms
  FROM {source}
  WHERE {VALID_TICK} AND player_id <> '0' AND {HAS_KINEMATICS}
    AND velocity > {double(params.velocity_threshold)}
    AND acceleration > {double(params.acceleration_threshold)}
)"""


def sessions_cte(params: EffortParams = DEFAULT_PARAMS) -> str:
    """CTEs numbered (ticks with session ids), sessions and last_tick, after kept."""
    return f"""marked AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) <= {int(params.gap_ms)}
            THEN 0 ELSE 1 END AS brk
  FROM kept
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY ms
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
),
sessions AS (
  SELECT key, sid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS tick_count,
         min(velocity) AS v_min, max(velocity) AS v_max,
         min(acceleration) AS a_min, max(acceleration) AS a_max
  FROM numbered GROUP BY key, sid
),
last_tick AS (
  SELECT key, sid, ms AS last_ms, player_id, team_id, match_id FROM (
    SELECT *, row_number() OVER (PARTITION BY key, sid
      ORDER BY ms DESC, player_id DESC, team_id DESC NULLS LAST, match_id DESC) AS rn
    FROM numbered) WHERE rn = 1
)"""


def mva_sql(v_min: str, params: EffortParams = DEFAULT_PARAMS) -> str:
    return (
        f"({double(params.mva_slope)} * ({v_min} * CAST(3.6 AS DOUBLE)) "
        f"+ {double(params.mva_intercept)})"
    )


def mva_percent_sql(v_min: str, a_max: str, params: EffortParams = DEFAULT_PARAMS) -> str:
    m = mva_sql(v_min, params)
    return (
        f"(CASE WHEN {m} = 0 THEN CAST('Infinity' AS DOUBLE) * {a_max} "
        f"ELSE CAST(100 AS DOUBLE) / {m} * {a_max} END)"
    )


def vipd_percent_sql(v_min: str, v_max: str, params: EffortParams = DEFAULT_PARAMS) -> str:
    return f"(CAST(100 AS DOUBLE) / {double(params.vipd)} * ({v_max} - {v_min}))"


def type_sql(mva_pct: str, vipd_pct: str, params: EffortParams = DEFAULT_PARAMS) -> str:
    mt = double(params.mva_percent_threshold)
    vt = double(params.vipd_percent_threshold)
    return (
        f"(CASE WHEN {mva_pct} < {mt} THEN "
        f"(CASE WHEN {vipd_pct} < {vt} THEN 'JOG' ELSE 'INCREMENTALRUN' END) "
        f"ELSE (CASE WHEN {vipd_pct} < {vt} THEN 'SHORTACCELERATION' ELSE 'SPRINT' END) END)"
    )


def closed(params: EffortParams = DEFAULT_PARAMS) -> str:
    """Sessions a live run has closed: last tick + gap + grace <= latest kept tick."""
    return f"s.end_ms + {int(params.gap_ms) + int(params.grace_ms)} <= (SELECT max(ms) FROM kept)"


def efforts_sql(
    params: EffortParams = DEFAULT_PARAMS,
    source: str = "ticks",
    only_closed: bool = False,
    kept: str | None = None,
) -> str:
    """Every effort of the tick table, as the batch effort job computes it.

    With ``only_closed``, only the efforts a live run has emitted by the end
    of its input. ``kept`` replaces the CTEs that define the kept ticks.
    """
    mp = mva_percent_sql("s.v_min", "s.a_max", params)
    vp = vipd_percent_sql("s.v_min", "s.v_max", params)
    return f"""WITH {kept or kept_ticks_cte(params, source)},
{sessions_cte(params)}
SELECT s.key, {instant('l.last_ms')} AS ts, l.player_id, l.team_id, l.match_id,
       s.v_min, s.v_max, s.a_min, s.a_max,
       {iso_text('s.start_ms')} AS session_start_ts, {iso_text('s.end_ms')} AS session_end_ts,
       s.end_ms - s.start_ms AS session_length_ms, s.tick_count,
       {mp} AS mva_percent, {type_sql(mp, vp, params)} AS type
FROM sessions s JOIN last_tick l ON s.key = l.key AND s.sid = l.sid
WHERE s.end_ms - s.start_ms > {int(params.min_length_ms)}{" AND " + closed(params) if only_closed else ""}"""


def session_table_sql(
    select: str, where: str = "", params: EffortParams = DEFAULT_PARAMS, kept: str | None = None
) -> str:
    """A select over sessions s joined to their last_tick l."""
    return f"""WITH {kept or kept_ticks_cte(params)},
{sessions_cte(params)}
SELECT {select}
FROM sessions s JOIN last_tick l ON s.key = l.key AND s.sid = l.sid
{where}"""
