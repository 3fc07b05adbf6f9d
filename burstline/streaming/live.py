"""Live sessions and efforts with Structured Streaming.

Kept ticks carry an event-time watermark of ``grace_ms`` behind the latest
kept event time; filtered ticks never move it. Sessions are Spark session
windows per record key with a ``gap_ms`` gap. In append mode a session is
written once, when the watermark reaches its window end (last tick plus the
gap): last event time + gap + grace <= latest kept event time. A session is
never written half-built and never updated.

Each run is an ``availableNow`` run: it reads whatever the source holds that
the checkpoint has not seen, then a final batch without data moves the
watermark and flushes the sessions that closed. Stopping and rerunning on
the same checkpoint continues the open sessions from the state store; the
file sink's commit log writes each micro-batch's rows once even when a batch
is replayed after a failure.

A hot key keeps its open sessions in one state partition. Leave
``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition`` off:
it merges ticks before Spark looks for late ones, so a late tick could join a
session through an on-time tick of the same file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from burstline.operators import efforts as eff
from burstline.operators import sessions as ses
from burstline.operators import ticks as tk
from burstline.params import DEFAULT_PARAMS, EffortParams
from burstline.schemas import EFFORT_SCHEMA

LATE_TICK_SCHEMA = "partition int, offset bigint, event_time timestamp"
SESSION_SUMMARY_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("tick_count", LongType()),
        StructField("v_min", DoubleType()),
        StructField("v_max", DoubleType()),
        StructField("a_min", DoubleType()),
        StructField("a_max", DoubleType()),
        StructField(
            "last",
            StructType(
                [
                    StructField("ts", TimestampType()),
                    StructField("player_id", StringType()),
                    StructField("team_id", StringType()),
                    StructField("match_id", StringType()),
                ]
            ),
        ),
    ]
)


def grace_interval(params: EffortParams) -> str:
    return f"{int(params.grace_ms)} milliseconds"


def kept_with_watermark(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Accelerating ticks with the event-time watermark set after the filters."""
    return tk.accelerating_ticks(ticks, params).withWatermark("event_time", grace_interval(params))


def live_sessions(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Closed session summaries of a tick stream, each appended once."""
    return ses.partial_sessions(kept_with_watermark(ticks, params), params.gap_ms)


def live_efforts(ticks: DataFrame, params: EffortParams = DEFAULT_PARAMS) -> DataFrame:
    """Efforts of a tick stream: closed sessions past the duration filter, scored."""
    return eff.finish_efforts(live_sessions(ticks, params), params)


def run_available(stream: DataFrame, out_dir: str, partition_by: list[str] | None = None) -> None:
    """Appends what the source holds now to the Parquet table in ``out_dir``.

    The checkpoint lives in ``out_dir/_checkpoint``; calling again with the
    same folder continues where the last run stopped.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(f"{out_dir}/table").awaitTermination()


def read_sink(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The rows a sink folder committed, read through its commit log."""
    columns = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(f"{out_dir}/table").select(*columns)


def run_live_sessions(
    spark: SparkSession, ticks: DataFrame, out_dir: str, params: EffortParams = DEFAULT_PARAMS
) -> DataFrame:
    """One run of the live session job; returns every session committed so far."""
    run_available(live_sessions(ticks, params), out_dir)
    return read_sink(spark, out_dir, SESSION_SUMMARY_SCHEMA)


def run_live_efforts(
    spark: SparkSession, ticks: DataFrame, out_dir: str, params: EffortParams = DEFAULT_PARAMS
) -> DataFrame:
    """One run of the live effort job; returns the effort table so far.

    The table is partitioned by match like the batch effort table.
    """
    efforts = live_efforts(ticks, params).withColumn("match_id_partition", F.col("match_id"))
    run_available(efforts, out_dir, partition_by=["match_id_partition"])
    return read_sink(spark, out_dir, EFFORT_SCHEMA)


# ---------------------------------------------------------------- late ticks


def _report_late_ticks(out_dir: str, params: EffortParams):
    """A foreachBatch function naming the kept ticks the live job drops as late.

    Spark drops a kept tick whose window end (event time + gap) is at or
    below the watermark, and the watermark of a micro-batch is the latest
    kept event time of all earlier micro-batches minus the grace. Each call
    writes its late ticks and its own latest event time under its batch id,
    replacing what a replay of the same batch wrote, so the report is exact
    after failures too. The marks table holds one row per micro-batch.
    """
    marks_dir = f"{out_dir}/marks"
    late_dir = f"{out_dir}/table"

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = None
        try:
            earlier = spark.read.parquet(marks_dir).where(F.col("batch_id") < F.lit(batch_id))
            latest = earlier.agg(F.max("latest")).first()[0]
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
        batch.persist()
        try:
            if latest is not None:
                watermark = F.lit(latest) - F.expr(f"INTERVAL {int(params.grace_ms)} MILLISECONDS")
                window_end = F.col("event_time") + F.expr(f"INTERVAL {int(params.gap_ms)} MILLISECONDS")
                late = batch.where(window_end <= watermark)
            else:
                late = batch.limit(0)
            (
                late.select("partition", "offset", "event_time")
                .write.mode("overwrite")
                .parquet(f"{late_dir}/batch_id={batch_id}")
            )
            (
                batch.agg(F.max("event_time").alias("latest"))
                .where(F.col("latest").isNotNull())
                .write.mode("overwrite")
                .parquet(f"{marks_dir}/batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    return report


def run_late_tick_report(
    spark: SparkSession, ticks: DataFrame, out_dir: str, params: EffortParams = DEFAULT_PARAMS
) -> DataFrame:
    """One run of the late-tick report over the same source as the live job.

    Run it on the same deliveries as the live job; it names the kept ticks
    the live job discards as too late. Returns all late ticks reported so far.
    """
    (
        tk.accelerating_ticks(ticks, params)
        .writeStream.foreachBatch(_report_late_ticks(out_dir, params))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(LATE_TICK_SCHEMA + ", batch_id bigint").parquet(
        f"{out_dir}/table"
    ).select("partition", "offset", "event_time")
