"""How complete and punctual the tick feed of each match was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline.operators.ticks import has_kinematics, invalid_reason
from burstline.params import DEFAULT_PARAMS, EffortParams

# Delays are first counted in ranges of so many milliseconds, then one by one in the range that matters.
RANGE_MS = 1 << 16
# Ticks that one task counts; their samples are kept in its memory.
TASK_TICKS = 1 << 20

# What makes a tick a repetition of another one: everything but its place in the log and when it arrived.
SAMPLE = ["key", "ts", "player_id", "team_id", "velocity", "acceleration"]


def delay_percentile(delays: DataFrame, by: str, percent: int) -> DataFrame:
    """The smallest ``delay_ms`` per group that at least ``percent`` % of its delays don't exceed.

    ``delays`` has a row count ``n`` for each value. The value is found by
    counting, exactly and without sorting a group's rows: a group is summed up
    as counts per range of delays, and only the range that holds the value is
    looked at more closely.
    """
    counts = delays.withColumn("range", F.floor(F.col("delay_ms") / RANGE_MS))
    ranges = counts.groupBy(by, "range").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy(by).orderBy("range")
    ranges = ranges.withColumn("before", F.sum("n").over(upto) - F.col("n")).withColumn("total", F.sum("n").over(Window.partitionBy(by)))

    def holds(n: Column, before: Column) -> Column:
        return (before * 100 < F.col("total") * percent) & ((before + n) * 100 >= F.col("total") * percent)

    found = ranges.where(holds(F.col("n"), F.col("before"))).select(F.col(by).alias("_by"), F.col("range").alias("_range"), "before", "total")
    inside = counts.join(found, F.col(by).eqNullSafe(F.col("_by")) & (F.col("range") == F.col("_range")))
    upto = Window.partitionBy(by).orderBy("delay_ms")
    inside = inside.withColumn("before", F.col("before") + F.sum("n").over(upto) - F.col("n"))
    return inside.where(holds(F.col("n"), F.col("before"))).select(by, "delay_ms")


def feed_quality(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Per match: ticks, repeated, incomplete, invalid and late ones, and the delay that 99 % of ticks keep.

    A tick is late if it was stored more than the grace period after its
    event time. Ticks without an event time have no delay.

    Nearly all ticks differ, so they are dealt out before they are counted:
    a task's share of them is the same however large the table is.
    """
    delay_us = F.unix_micros("broker_ts") - F.unix_micros("ts")
    tasks = max(ticks.sparkSession.sparkContext.defaultParallelism, ticks.count() // TASK_TICKS + 1)
    dealt = ticks.select("match_id", *SAMPLE, "broker_ts").repartition(tasks, "match_id", *SAMPLE)
    samples = dealt.groupBy("match_id", *SAMPLE).agg(F.count("*").alias("n"), F.count(F.when(delay_us > params.grace_ms * 1000, 1)).alias("late"))
    report = samples.groupBy("match_id").agg(
        F.sum("n").alias("ticks"),
        (F.sum("n") - F.count("*")).alias("repeated_ticks"),
        F.coalesce(F.sum(F.when(~has_kinematics(), F.col("n"))), F.lit(0)).alias("missing_ticks"),
        F.coalesce(F.sum(F.when(invalid_reason().isNotNull(), F.col("n"))), F.lit(0)).alias("invalid_ticks"),
        F.sum("late").alias("late_ticks"),
    )
    delays = ticks.where("ts is not null").groupBy("match_id", F.floor(delay_us / 1000).alias("delay_ms")).agg(F.count("*").alias("n"))
    kept = delay_percentile(delays, "match_id", 99).select(F.col("match_id").alias("_match"), F.col("delay_ms").alias("delay_p99_ms"))
    return report.join(kept, F.col("match_id").eqNullSafe(F.col("_match")), "left").drop("_match")
