"""Stream sources over tick files, raw tick records and the schema registry.

Streams read a folder (or a glob) of Parquet files under a declared schema,
never an inferred one, so a file whose columns do not fit stops the query
instead of changing its output. Source progress is kept in the query's
checkpoint, so a restarted query reads each file once.

Spark reads a column that a file lacks as its default value, normally null.
The tick stream declares a default that no tick can have, which tells a
missing column from one that is null in every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from burstline.schemas import MISSPELT_ACCELERATION, TICK_SCHEMA

# Raw log records: the columns the decoder needs.
RECORD_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# The schema registry: the columns the decoder needs.
REGISTRY_SCHEMA = StructType([StructField("schema_id", IntegerType()), StructField("schema", StringType())])

# What a column reads as if the file lacks it, as SQL: values that no tick has.
LACKING = {
    StringType(): "'<the file has no such column>'",
    DoubleType(): "double('-1.7976931348623157E308')",
    IntegerType(): "int('-2147483648')",
    LongType(): "bigint('-9223372036854775808')",
    TimestampType(): "timestamp_micros(-9223372036854775807L)",
}


def file_source(tables_dir: str, name: str) -> str:
    """A stream path for one stored table file: a glob matching just that file.

    A file stream source takes a folder or a glob; a landing folder of tick
    files can be passed to the readers below as it is.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _or_lacking(field: StructField) -> StructField:
    """The field with its value of LACKING as the default, in the form in which Spark stores column defaults."""
    default = LACKING[field.dataType]
    return StructField(field.name, field.dataType, True, {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default})


def _is_lacking(field: StructField) -> Column:
    return F.col(field.name).eqNullSafe(F.expr(LACKING[field.dataType]))


def tick_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticks as a stream under the tick schema.

    A file that lacks one of its columns, or stores it as another type, stops
    the query. Files that spell the acceleration field ``accelleration`` are
    read too: whichever name the file holds becomes ``acceleration``. Other
    columns of a file are ignored.
    """
    misspelt = StructField(MISSPELT_ACCELERATION, DoubleType())
    reader = spark.readStream.schema(StructType([_or_lacking(f) for f in [*TICK_SCHEMA.fields, misspelt]]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    acceleration = F.when(_is_lacking(TICK_SCHEMA["acceleration"]), F.col(misspelt.name)).otherwise(F.col("acceleration"))
    ticks = reader.parquet(path).withColumn("acceleration", acceleration)
    lacking = F.coalesce(*[F.when(_is_lacking(f), F.lit(f.name)) for f in TICK_SCHEMA.fields])
    stop = F.raise_error(F.concat(F.lit("a tick file has no column "), lacking)).cast("boolean")
    return ticks.where(F.when(lacking.isNotNull(), stop).otherwise(F.lit(True))).select(*TICK_SCHEMA.names)


def record_stream(spark: SparkSession, path: str) -> DataFrame:
    """Raw tick log records as a stream: partition, offset, key and value bytes."""
    return spark.readStream.schema(RECORD_SCHEMA).parquet(path)


def registry_stream(spark: SparkSession, path: str) -> DataFrame:
    """The schema registry as a stream: schema id and schema text of every file that arrives."""
    return spark.readStream.schema(REGISTRY_SCHEMA).parquet(path)
