"""Live ingest of raw tick records whose schemas may come later than they do.

Records and registered schemas are two streams of one query, so every schema
reaches the job exactly once, whenever it is registered. A record that names
an unknown schema waits with its value and is decoded in the micro-batch that
brings the schema, also if that brings no new record.

Each micro-batch writes folders of its own, named by its id, and only reads
those of earlier ones. A batch that is repeated after a failure replaces what
it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstline.sources import records as rec

# Every record of the log as ingest leaves it. ``value`` is kept only while a record waits for its schema.
INGESTED_SCHEMA = (
    "partition int, offset bigint, key string, ts timestamp, player_id string, team_id string, match_id string, "
    "velocity double, acceleration double, sensor_id string, raw_key binary, value binary, reason string, batch_id bigint"
)
_SEEN_SCHEMA = "schema_id int, schema string, batch_id bigint"

WAITING = "unknown_schema"


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{out_dir}/records")


def _registered(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_SEEN_SCHEMA).parquet(f"{out_dir}/schemas")


def _ingest_batch(out_dir: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            arrived = batch.where("schema_id is not null").groupBy("schema_id").agg(F.max("schema").alias("schema"))
            records = batch.where("schema_id is null").select("partition", "offset", "key", "value")
            if batch_id:
                earlier = _registered(spark, out_dir).where(F.col("batch_id") < batch_id)
                arrived = arrived.join(earlier, "schema_id", "left_anti")
            arrived.write.mode("overwrite").parquet(f"{out_dir}/schemas/batch_id={batch_id}")
            known = _registered(spark, out_dir).where(F.col("batch_id") <= batch_id)
            new = known.where(F.col("batch_id") == batch_id).select(F.col("schema_id").cast("long").alias("_new"))
            if batch_id and new.first():
                waiting = _ingested(spark, out_dir).where((F.col("reason") == WAITING) & (F.col("batch_id") < batch_id))
                released = waiting.join(new, rec.header_schema_id() == F.col("_new"), "left_semi")
                records = records.union(released.select("partition", "offset", F.col("raw_key"), "value"))
            waits = F.col("reason") == WAITING
            decoded = rec.decode_tick_records(records.withColumn("raw_key", F.col("key")), known, "raw_key", "value")
            (
                decoded.withColumns({c: F.when(waits, F.col(c)) for c in ("raw_key", "value")})
                .write.mode("overwrite")
                .partitionBy("reason")
                .parquet(f"{out_dir}/records/batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    return ingest


def start_record_ingest(records: DataFrame, avro_schemas: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Starts decoding a stream of raw tick records into the table in ``out_dir``.

    ``avro_schemas`` is a stream of the schema registry; a schema id counts as
    registered from its first row on, and later rows of it change nothing.
    The query runs until it is stopped, or with ``available_now`` to the end
    of what both streams hold. Started again on the same folder it continues,
    with all waiting records.
    """
    nothing = {"schema_id": F.lit(None).cast("int"), "schema": F.lit(None).cast("string")}
    both = records.select("partition", "offset", "key", "value").withColumns(nothing)
    both = both.unionByName(avro_schemas.select("schema_id", "schema"), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(_ingest_batch(out_dir)).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingested_ticks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed tick rows decoded so far, each with the ``batch_id`` of the micro-batch that decoded it."""
    return _ingested(spark, out_dir).where("reason is null").select(*rec.TICK_COLUMNS, "batch_id")


def ingested_tick_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The same tick rows as a stream. Run it when no ingest is writing, so that it never reads an unfinished batch."""
    stream = spark.readStream.schema(INGESTED_SCHEMA).parquet(f"{out_dir}/records")
    return stream.where("reason is null").select(*rec.TICK_COLUMNS)


def unreadable_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records that have given no tick so far: partition, offset and reason. Those of an unknown schema still wait."""
    known = _registered(spark, out_dir).select(F.col("schema_id").cast("long").alias("_known"))
    left = _ingested(spark, out_dir).where("reason is not null")
    decoded_since = (F.col("reason") == WAITING) & (rec.header_schema_id() == F.col("_known"))
    return left.join(known, decoded_since, "left_anti").select("partition", "offset", "reason")
