"""How efforts lie in time: a player's most demanding period, and efforts of a team's players at once.

Both work on ``timed_efforts``. Time is cut into slices, so that a player or
team with a season of efforts is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstline.functions.timefmt import epoch_ms
from burstline.operators.sessions import min_duration, sessionize
from burstline.operators.ticks import accelerating_ticks
from burstline.params import DEFAULT_PARAMS, EffortParams

PERIOD_MS = 300_000
SLICE_MS = 3_600_000


def timed_efforts(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Every effort's match, team and player with ``start_ms`` and ``end_ms``, its first and last event time."""
    sessions = min_duration(sessionize(accelerating_ticks(ticks, params), params), params)
    return sessions.select(
        "last.match_id",
        "last.team_id",
        "last.player_id",
        epoch_ms("session_start").alias("start_ms"),
        epoch_ms("session_end").alias("end_ms"),
    )


def peak_periods(efforts: DataFrame, period_ms: int = PERIOD_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Each player's period of a match with the most effort time; the earliest of several.

    A period begins with an effort and holds every effort of the player that
    starts within ``period_ms`` from then, in full. Each slice also gets the
    efforts that start up to a period after it, so it can judge all periods
    that begin in it.
    """
    if slice_ms < period_ms:
        raise ValueError("slice_ms must not be shorter than period_ms")
    own, before = F.floor(F.col("start_ms") / slice_ms), F.floor((F.col("start_ms") - period_ms) / slice_ms)
    slices = F.when(own == before, F.array(own)).otherwise(F.array(own, before))
    within = Window.partitionBy("match_id", "player_id", "slice").orderBy("start_ms").rangeBetween(0, period_ms - 1)
    periods = (
        efforts.withColumn("own", own)
        .withColumn("slice", F.explode(slices))
        .withColumn("efforts", F.count("*").over(within))
        .withColumn("effort_ms", F.sum(F.col("end_ms") - F.col("start_ms")).over(within))
        .where("slice = own")
    )
    best = F.max(F.struct("effort_ms", (-F.col("start_ms")).alias("earliest"), "efforts")).alias("best")
    return periods.groupBy("match_id", "player_id").agg(best).select(
        "match_id",
        "player_id",
        F.timestamp_millis(-F.col("best.earliest")).alias("period_start"),
        "best.efforts",
        "best.effort_ms",
    )


def collective_efforts(efforts: DataFrame, least_players: int = 2, slice_ms: int = SLICE_MS) -> DataFrame:
    """The longest runs of milliseconds in which at least ``least_players`` players of a team make an effort.

    Each player's efforts are united first, so one player counts once
    whatever keys the efforts have. The players active then change only where
    such a stretch begins or ends, and a running sum over these changes gives
    their number. Only runs that touch the edge of a slice are joined with
    those of the next one. Efforts without a team are left out.
    """
    first, last = F.floor(F.col("start_ms") / slice_ms), F.floor(F.col("end_ms") / slice_ms)
    # From here on, "end" is the first millisecond after.
    cut = (
        efforts.where("team_id is not null")
        .withColumn("slice", F.explode(F.sequence(first, last)))
        .withColumn("start", F.greatest("start_ms", F.col("slice") * slice_ms))
        .withColumn("end", F.least(F.col("end_ms") + 1, (F.col("slice") + 1) * slice_ms))
    )
    player = Window.partitionBy("match_id", "team_id", "slice", "player_id").orderBy("start", "end")
    covered = F.coalesce(F.max("end").over(player.rowsBetween(Window.unboundedPreceding, -1)), F.col("start"))
    stretches = cut.withColumn("start", F.greatest("start", covered)).where("start < end")
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    changes = stretches.select("match_id", "team_id", "slice", change.alias("change")).groupBy("match_id", "team_id", "slice", "change.at").agg(F.sum("change.by").alias("by"))
    team = Window.partitionBy("match_id", "team_id", "slice").orderBy("at")
    active = changes.withColumn("players", F.sum("by").over(team)).withColumn("end", F.lead("at").over(team))
    enough = active.where(F.col("players") >= least_players)
    runs = _joined(enough.withColumnRenamed("at", "start"), ["slice"])
    at_edge = (F.col("start") == F.col("slice") * slice_ms) | (F.col("end") == (F.col("slice") + 1) * slice_ms)
    whole = _joined(runs.withColumn("part", F.when(~at_edge, F.col("slice"))), ["part"])
    return whole.select(
        "match_id",
        "team_id",
        F.timestamp_millis("start").alias("start_time"),
        F.timestamp_millis(F.col("end") - 1).alias("end_time"),
        "players",
    )


def _joined(runs: DataFrame, by: list[str]) -> DataFrame:
    """Runs of a team that follow each other without a gap, as one."""
    ordered = Window.partitionBy("match_id", "team_id", *by).orderBy("start")
    begins = F.when(F.lag("end").over(ordered) == F.col("start"), 0).otherwise(1)
    numbered = runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(ordered))
    return numbered.groupBy("match_id", "team_id", *by, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("players").alias("players")).drop("run")
