"""Parquet tables of a tracking data set and the folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burstline.schemas import EFFORT_COLUMNS, EFFORT_SCHEMA, TICK_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks under the declared tick schema."""
    return spark.read.schema(TICK_SCHEMA).parquet(table_path(tables_dir, "ticks"))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs keep their output.

    A cluster must name a shared folder. Only a single-machine session
    (``local`` master) without one gets a fresh folder of its own, which is
    then set as the session's checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="burstline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job under the work root, so no run replaces what another one returned."""
    return "/".join([work_root(spark), "burstline", *parts, uuid.uuid4().hex])


def write_partitioned(df: DataFrame, path: str, partition_col: str = "match_id") -> None:
    """Writes a table partitioned by the values of one column, replacing what ``path`` held.

    The folders are named by a copy of the column (``<column>_partition``),
    because folder names can't tell empty text from null; the column itself
    stays in the files as it is. Filter on the copy to skip folders.

    The rebalance hint lets adaptive execution split a hot partition value
    (a season-long training feed) over several writers and coalesce small
    ones, so files stay near the advisory size.
    """
    (
        df.withColumn(f"{partition_col}_partition", F.col(partition_col))
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .partitionBy(f"{partition_col}_partition")
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, columns: list[str]
) -> DataFrame:
    """Reads a table written by write_partitioned, in its declared column order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_effort_table(efforts: DataFrame, path: str) -> DataFrame:
    """Writes efforts partitioned by match and returns the written table."""
    write_partitioned(efforts, path)
    return read_effort_table(efforts.sparkSession, path)


def read_effort_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, EFFORT_SCHEMA, EFFORT_COLUMNS)
