"""Values at the edges: long gaps, NaN and null, times no timestamp holds, empty match ids."""

import datetime

import pytest
from pyspark.sql import functions as F

from burstline.operators import sessions
from burstline.operators.ticks import quarantine_ticks
from burstline.params import EffortParams
from burstline.plans import batch
from burstline.schemas import TICK_SCHEMA
from burstline.session import recommended_conf
from burstline.sources.tables import read_partitioned, write_partitioned
from tests.conftest import data_dir

SCHEMA = """{"type": "record", "name": "tick", "fields": [{"name": "ts", "type": "long"},
 {"name": "velocity", "type": ["null", "double"]}, {"name": "accelleration", "type": ["null", "double"]}]}"""


@pytest.mark.parametrize("gap_s", [30, 600])
def test_long_gaps_chain_ticks(spark, gap_s):
    start = datetime.datetime(2025, 1, 1)
    seconds = [0, gap_s, 2 * gap_s, 3 * gap_s + 1, 20 * gap_s]
    rows = [("k", start + datetime.timedelta(seconds=s), 5.0, 3.0, "p", "t", "m") for s in seconds]
    kept = spark.createDataFrame(rows, "key string, ts timestamp, velocity double, acceleration double, player_id string, team_id string, match_id string")
    kept = kept.withColumn("event_time", F.col("ts"))
    found = sessions.sessionize(kept, EffortParams(gap_ms=gap_s * 1000)).orderBy("session_start")
    assert [r["tick_count"] for r in found.collect()] == [3, 1, 1]


def test_partitioned_tables_keep_empty_text_and_null(spark, scratch_dir):
    rows = [("", 1), (None, 2), ("m 1", 3)]
    df = spark.createDataFrame(rows, "match_id string, n int")
    write_partitioned(df, scratch_dir + "/table")
    found = read_partitioned(spark, scratch_dir + "/table", df.schema, df.columns)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == rows


def test_results_of_two_data_sets_stay_readable(spark):
    first = batch.detect_efforts_job(spark, data_dir("sf0.001"))
    count = first.count()
    batch.detect_efforts_job(spark, data_dir("sf0.01"))
    assert len(first.collect()) == count


def test_invalid_ticks_are_found_by_the_scan(spark, scratch_dir):
    spark.createDataFrame([], TICK_SCHEMA).write.parquet(scratch_dir + "/ticks")
    plan = quarantine_ticks(spark.read.parquet(scratch_dir + "/ticks"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan


def test_late_ticks_are_not_merged_before_spark_looks_for_them():
    assert not any("merge.sessions.in.local.partition" in name for name in recommended_conf())
