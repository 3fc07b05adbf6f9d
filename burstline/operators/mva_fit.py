"""Each player's own limit of acceleration by speed, fitted to the tick history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.functions.scoring import KMH_PER_MS
from burstline.operators.ticks import accelerating_ticks
from burstline.params import DEFAULT_PARAMS, EffortParams


def fit_mva(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS, band: float = 0.5) -> DataFrame:
    """The least-squares line through every player's peak accelerations, one for each speed band.

    Columns: ``player_id``, ``bands``, and ``slope`` and ``intercept`` as in
    EffortParams; both are null for a player seen in one band only. Peaks and
    the sums of the fit are built up within tasks before anything is shuffled,
    so a player with most of the ticks is no one task's work. Repeated ticks
    change nothing.
    """
    infinite = F.lit(float("inf"))
    kept = accelerating_ticks(ticks, params).where((F.col("velocity") < infinite) & (F.col("acceleration") < infinite))
    peaks = kept.groupBy("player_id", F.floor(F.col("velocity") / F.lit(band)).alias("band")).agg(
        F.max(F.struct("acceleration", "velocity")).alias("peak")
    )
    speed = F.col("peak.velocity") * F.lit(KMH_PER_MS)
    enough = F.count("*") > 1
    return peaks.groupBy("player_id").agg(
        F.count("*").alias("bands"),
        F.when(enough, F.regr_slope("peak.acceleration", speed)).alias("slope"),
        F.when(enough, F.regr_intercept("peak.acceleration", speed)).alias("intercept"),
    )
