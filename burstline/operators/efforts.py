"""From sessions to scored and labelled effort records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.functions.scoring import classify, mva_percent, vipd_percent
from burstline.functions.timefmt import epoch_ms, iso_utc
from burstline.operators.sessions import min_duration, sessionize, with_session_length
from burstline.operators.ticks import accelerating_ticks
from burstline.params import DEFAULT_PARAMS, EffortParams
from burstline.schemas import EFFORT_COLUMNS


def score(efforts: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Adds mva_percent and type from v_min, v_max and a_max."""
    pct = mva_percent("v_min", "a_max", params)
    return efforts.withColumn("mva_percent", pct).withColumn(
        "type", classify("mva_percent", vipd_percent("v_min", "v_max", params), params)
    )


def rekey_efforts(sessions: DataFrame) -> DataFrame:
    """Plain effort records under their input key, without window or session columns.

    Takes summaries with session bounds, length and ``last`` and returns the
    effort columns before scoring.
    """
    return sessions.select(
        "key",
        F.col("last.ts").alias("ts"),
        F.col("last.player_id").alias("player_id"),
        F.col("last.team_id").alias("team_id"),
        F.col("last.match_id").alias("match_id"),
        "v_min",
        "v_max",
        "a_min",
        "a_max",
        iso_utc(epoch_ms("session_start")).alias("session_start_ts"),
        iso_utc(epoch_ms("session_end")).alias("session_end_ts"),
        F.col("session_length_ms").cast("long").alias("session_length_ms"),
        F.col("tick_count").cast("long").alias("tick_count"),
    )


def finish_efforts(sessions: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Duration filter, rekey, score and label: sessions in, effort records out."""
    efforts = rekey_efforts(min_duration(with_session_length(sessions), params))
    return score(efforts, params).select(*EFFORT_COLUMNS)


def detect_efforts(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Every effort in a batch of stored ticks, in any input order."""
    return finish_efforts(sessionize(accelerating_ticks(ticks, params), params), params)
