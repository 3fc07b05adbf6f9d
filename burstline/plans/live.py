"""Live jobs: the tick table replayed through the streaming effort job.

Each job reads a stored table as a file stream under a declared schema and
runs to the end of what it holds (an ``availableNow`` run), writing to a
fresh folder under the session's checkpoint folder, and returns the table
its sink committed. Over a landing folder that keeps receiving files, the
same functions run again on the same folder continue from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from burstline.params import DEFAULT_PARAMS, EffortParams
from burstline.schemas import SESSION_COLUMNS, TICK_SCHEMA
from burstline.plans import reference_sql as rs
from burstline.plans.records import STAGED_RECORD_SCHEMA, effort_schema, read_stage
from burstline.sources import records as rec
from burstline.sources.tables import read_table, run_dir
from burstline.streaming import ingest, live
from burstline.streaming.sources import file_source, record_stream, registry_stream, tick_stream

# Records of the effort log.
PUBLISHED_SCHEMA = StructType([StructField("key", BinaryType()), StructField("value", BinaryType())])

STAGED_RECORD_COLUMNS = [*rec.TICK_COLUMNS, "reason"]


def detect_efforts_stream_job(
    spark: SparkSession, tables_dir: str, params: EffortParams = DEFAULT_PARAMS
) -> DataFrame:
    """Efforts of the tick table as the live job appends them: closed sessions only."""
    out_dir = run_dir(spark, "live", "efforts")
    ticks = tick_stream(spark, file_source(tables_dir, "ticks"))
    return live.run_live_efforts(spark, ticks, out_dir, params)


DETECT_EFFORTS_STREAM_SQL = rs.efforts_sql(only_closed=True)


def emit_on_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions the live job has closed and written, each once and final."""
    out_dir = run_dir(spark, "live", "sessions")
    ticks = tick_stream(spark, file_source(tables_dir, "ticks"))
    return live.run_live_sessions(spark, ticks, out_dir).select(*SESSION_COLUMNS)


EMIT_ON_CLOSE_SQL = rs.session_table_sql(
    f"s.key, {rs.instant('s.start_ms')} AS session_start, {rs.instant('s.end_ms')} AS session_end, "
    "s.tick_count",
    f"WHERE {rs.closed()}",
)


def tick_stream_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the tick table read through the declared-schema stream source."""
    out_dir = run_dir(spark, "live", "ticks")
    live.run_available(tick_stream(spark, file_source(tables_dir, "ticks")), out_dir)
    return live.read_sink(spark, out_dir, TICK_SCHEMA)


TICK_STREAM_SOURCE_SQL = (
    'SELECT key, ts, player_id, team_id, match_id, velocity, acceleration, "partition", '
    '"offset", broker_ts FROM ticks'
)


def effort_stream_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live effort table after a run and a restart on the same checkpoint.

    The restart finds the source fully read and the sessions flushed, so it
    commits nothing again: the table holds each effort once.
    """
    out_dir = run_dir(spark, "live", "effort_sink")
    path = file_source(tables_dir, "ticks")
    live.run_live_efforts(spark, tick_stream(spark, path), out_dir)
    return live.run_live_efforts(spark, tick_stream(spark, path), out_dir)


EFFORT_STREAM_SINK_SQL = DETECT_EFFORTS_STREAM_SQL


def stage_record_stream(spark: SparkSession, records: DataFrame, avro_schemas: DataFrame, out_dir: str) -> DataFrame:
    """Decodes a raw record stream once into a staged table, partitioned by reason.

    Decoded ticks land under a null reason, undecodable records under theirs.
    Only schemas registered when the query starts are known. Where they may
    come later than their records, use ``streaming.ingest`` instead.
    """
    decoded = rec.decode_tick_records(records, avro_schemas).select(*STAGED_RECORD_COLUMNS)
    live.run_available(decoded, out_dir, partition_by=["reason"])
    return read_stage(spark, f"{out_dir}/table")


def detect_efforts_from_records_stream_job(
    spark: SparkSession, tables_dir: str, params: EffortParams = DEFAULT_PARAMS
) -> DataFrame:
    """Efforts straight from the raw Avro record log, decoded as records arrive.

    The first query decodes records into the stage; the second streams the
    stage's decoded ticks through the live effort job. Quarantined records
    stay in the stage under their reason.
    """
    out_dir = run_dir(spark, "live", "records")
    records = record_stream(spark, file_source(tables_dir, "tick_records"))
    stage_record_stream(spark, records, read_table(spark, tables_dir, "avro_schemas"), f"{out_dir}/stage")
    ticks = (
        spark.readStream.schema(STAGED_RECORD_SCHEMA)
        .parquet(f"{out_dir}/stage/table")
        .where(F.col("reason").isNull())
        .select(*rec.TICK_COLUMNS)
    )
    return live.run_live_efforts(spark, ticks, f"{out_dir}/efforts", params)


def run_effort_publishing(
    spark: SparkSession,
    records: DataFrame,
    avro_schemas: DataFrame,
    schema_json: str,
    out_dir: str,
    params: EffortParams = DEFAULT_PARAMS,
) -> DataFrame:
    """One run of the whole live worker; returns the effort records published so far.

    Raw records are decoded as they arrive, those that can't be are set
    aside, and every effort whose session has closed is appended to the log
    in ``out_dir`` as a keyed Avro record (``schema_json``). Calling again on
    the same folder continues: open sessions and waiting records are kept,
    and nothing is published twice.
    """
    ingest.start_record_ingest(records, avro_schemas, f"{out_dir}/ingest", available_now=True).awaitTermination()
    efforts = live.live_efforts(ingest.ingested_tick_stream(spark, f"{out_dir}/ingest"), params)
    live.run_available(rec.effort_records(efforts, schema_json), f"{out_dir}/published")
    return live.read_sink(spark, f"{out_dir}/published", PUBLISHED_SCHEMA)


def publish_efforts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efforts of the raw tick log as the live worker publishes them: keyed Avro records of closed sessions."""
    records = record_stream(spark, file_source(tables_dir, "tick_records"))
    avro_schemas = registry_stream(spark, file_source(tables_dir, "avro_schemas"))
    out_dir = run_dir(spark, "live", "published")
    return run_effort_publishing(spark, records, avro_schemas, effort_schema(spark, tables_dir), out_dir)
