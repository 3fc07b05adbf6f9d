"""Live jobs over the tick table against their reference SQL."""

import pytest

from burstline.plans import live
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("detect_efforts_stream", live.detect_efforts_stream_job, live.DETECT_EFFORTS_STREAM_SQL),
    ("emit_on_close", live.emit_on_close_job, live.EMIT_ON_CLOSE_SQL),
    ("tick_stream_source", live.tick_stream_source_job, live.TICK_STREAM_SOURCE_SQL),
    ("effort_stream_sink", live.effort_stream_sink_job, live.EFFORT_STREAM_SINK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_live_job_matches_sql(spark, sf, name, job, sql):
    tables = data_dir(sf)
    n = assert_same(job(spark, tables), duck(tables), sql)
    assert n > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_equals_batch_after_a_flush_tick(spark, sf, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from burstline.plans import batch
    from burstline.schemas import TICK_SCHEMA
    from burstline.streaming import live as stream_live
    from burstline.streaming.sources import file_source, tick_stream

    tables = data_dir(sf)
    latest = spark.read.parquet(f"{tables}/ticks.parquet").agg(F.max("ts")).first()[0]
    # One made-up kept tick of its own key, a day after the last tick: it closes every session.
    flush = [("flush", latest + dt.timedelta(days=1), "1", "A", "m", 3.0, 1.0, 0, -1, latest)]
    spark.createDataFrame(flush, TICK_SCHEMA).write.parquet(str(tmp_path / "flush"))
    ticks = tick_stream(spark, file_source(tables, "ticks")).unionByName(
        tick_stream(spark, str(tmp_path / "flush"))
    )
    got = stream_live.run_live_efforts(spark, ticks, str(tmp_path / "out"))
    want = batch.efforts_of(spark, tables)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    assert got.count() > 0
