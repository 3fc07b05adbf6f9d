"""Corrects published efforts when late ticks have arrived, without reading the old ticks again.

Sessions can be merged, so it is enough to keep the session table: the
sessions of the late ticks are merged into those of the same keys, and only
these keys' efforts are worked out anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstline.operators.efforts import finish_efforts
from burstline.operators.sessions import merge_partial_sessions_bucketed
from burstline.params import DEFAULT_PARAMS, EffortParams
from burstline.schemas import EFFORT_COLUMNS

SAME_EFFORT = ["key", "session_start_ts"]


def arrived_late(params: EffortParams = DEFAULT_PARAMS) -> Column:
    """Whether a tick was stored more than the grace period after its event time."""
    return F.unix_micros("broker_ts") - F.unix_micros("ts") > F.lit(params.grace_ms * 1000)


def merge_late_sessions(sessions: DataFrame, late: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """All sessions of the keys that ``late`` touches, as if its ticks had come in time.

    Both are session tables as ``sessionize`` gives them; ``late`` is that of
    the late ticks alone.
    """
    touched = sessions.join(late.select("key").distinct(), "key", "left_semi")
    return merge_partial_sessions_bucketed(touched.unionByName(late), params.gap_ms)


def effort_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Efforts that were added, removed or changed between two effort tables, with type and tick count in each."""
    rest = [c for c in EFFORT_COLUMNS if c not in SAME_EFFORT]
    old, new = (df.select(*SAME_EFFORT, F.struct(*rest).alias(side)) for df, side in ((old, "old"), (new, "new")))
    both = old.join(new, SAME_EFFORT, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        *SAME_EFFORT,
        change.alias("change"),
        F.col("old.type").alias("old_type"),
        F.col("new.type").alias("new_type"),
        F.col("old.tick_count").alias("old_tick_count"),
        F.col("new.tick_count").alias("new_tick_count"),
    )
