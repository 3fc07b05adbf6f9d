"""Validation and filtering of ticks.

A tick that cannot be placed in any session is invalid and is set aside with
a reason. Ball ticks, ticks without usable measurements and ticks below the
motion thresholds are merely filtered. All predicates are plain column
comparisons so that they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstline.functions.timefmt import event_time
from burstline.params import DEFAULT_PARAMS, EffortParams

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Player id of the ball.
BALL_PLAYER_ID = "0"

# Reasons a tick is set aside, in the order they are checked.
TICK_REASONS = ["null_key", "null_ts", "ts_before_epoch", "null_player_id"]


def invalid_reason(key: str = "key", ts: str = "ts", player_id: str = "player_id") -> Column:
    """The first validation rule a tick breaks, or null for a valid tick."""
    return (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col(ts).isNull(), F.lit("null_ts"))
        .when(F.col(ts) < F.lit(EPOCH), F.lit("ts_before_epoch"))
        .when(F.col(player_id).isNull(), F.lit("null_player_id"))
    )


def is_valid(key: str = "key", ts: str = "ts", player_id: str = "player_id") -> Column:
    return (
        F.col(key).isNotNull()
        & F.col(ts).isNotNull()
        & (F.col(ts) >= F.lit(EPOCH))
        & F.col(player_id).isNotNull()
    )


def quarantine_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that fail validation: partition, offset and the first reason."""
    # Plain comparisons, which reach the scan; the reason of each tick follows.
    invalid = (
        F.col("key").isNull()
        | F.col("ts").isNull()
        | (F.col("ts") < F.lit(EPOCH))
        | F.col("player_id").isNull()
    )
    return ticks.where(invalid).select("partition", "offset", invalid_reason().alias("reason"))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that pass validation, every column kept."""
    return ticks.where(is_valid())


def with_event_time(ticks: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds event_time: the payload time cut to the millisecond."""
    return ticks.withColumn("event_time", event_time(ts))


def is_player() -> Column:
    """Not the ball; a null player id is not a player either."""
    return F.col("player_id") != F.lit(BALL_PLAYER_ID)


def exclude_ball(ticks: DataFrame) -> DataFrame:
    """Drops ball ticks (player id exactly "0") and ticks without a player id."""
    return ticks.where(is_player())


def has_kinematics() -> Column:
    return (
        F.col("velocity").isNotNull()
        & F.col("acceleration").isNotNull()
        & ~F.isnan("velocity")
        & ~F.isnan("acceleration")
    )


def drop_missing_kinematics(ticks: DataFrame) -> DataFrame:
    """Drops ticks whose velocity or acceleration is null or NaN."""
    return ticks.where(has_kinematics())


def is_accelerating(params: EffortParams = DEFAULT_PARAMS) -> Column:
    return (F.col("velocity") > F.lit(float(params.velocity_threshold))) & (
        F.col("acceleration") > F.lit(float(params.acceleration_threshold))
    )


def accelerating_ticks(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid player ticks above both motion thresholds, with event_time added.

    These are the ticks that can form efforts. Repeated rows are kept: a
    repeated sample counts again in its session.
    """
    kept = ticks.where(is_valid() & is_player() & has_kinematics() & is_accelerating(params))
    return with_event_time(kept)
