"""The tick stream source: declared schema, misspelt field, mismatching files."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from burstline.schemas import TICK_SCHEMA
from burstline.streaming import live
from burstline.streaming.sources import tick_stream

BASE = dt.datetime(2024, 1, 1)


def tick_frame(n, acceleration_name="acceleration", offset0=0):
    # Made-up ticks of one player, 40 ms apart.
    return pd.DataFrame(
        {
            "key": ["m-7"] * n,
            "ts": [BASE + dt.timedelta(milliseconds=40 * i) for i in range(n)],
            "player_id": ["7"] * n,
            "team_id": ["A"] * n,
            "match_id": ["m"] * n,
            "velocity": [3.0] * n,
            acceleration_name: [0.5 + i for i in range(n)],
            "partition": pd.Series([0] * n, dtype="int32"),
            "offset": pd.Series(range(offset0, offset0 + n), dtype="int64"),
            "broker_ts": [BASE] * n,
        }
    )


def write(frame, folder, name):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(frame, preserve_index=False)
    table = table.set_column(
        table.schema.get_field_index("ts"), "ts", table.column("ts").cast(pa.timestamp("us", tz="UTC"))
    )
    table = table.set_column(
        table.schema.get_field_index("broker_ts"),
        "broker_ts",
        table.column("broker_ts").cast(pa.timestamp("us", tz="UTC")),
    )
    pq.write_table(table, os.path.join(folder, name))


def test_misspelt_acceleration_lands_as_acceleration(spark):
    work = tempfile.mkdtemp(prefix="src-")
    write(tick_frame(3), f"{work}/in", "a.parquet")
    write(tick_frame(2, "accelleration", offset0=10), f"{work}/in", "b.parquet")
    live.run_available(tick_stream(spark, f"{work}/in"), f"{work}/out")
    got = live.read_sink(spark, f"{work}/out", TICK_SCHEMA)
    assert got.columns == [f.name for f in TICK_SCHEMA.fields]
    rows = sorted((r.offset, r.acceleration) for r in got.collect())
    assert rows == [(0, 0.5), (1, 1.5), (2, 2.5), (10, 0.5), (11, 1.5)]


@pytest.mark.parametrize("column", [f.name for f in TICK_SCHEMA.fields])
def test_file_without_a_declared_column_stops_the_query(spark, column):
    work = tempfile.mkdtemp(prefix="src-")
    write(tick_frame(3), f"{work}/in", "a.parquet")
    write(tick_frame(2, offset0=10), f"{work}/lacking", "b.parquet")
    table = pq.read_table(f"{work}/lacking/b.parquet").drop_columns([column])
    pq.write_table(table, f"{work}/in/b.parquet")
    with pytest.raises(StreamingQueryException, match=f"no column {column}"):
        live.run_available(tick_stream(spark, f"{work}/in"), f"{work}/out")


def test_columns_of_nulls_and_unknown_columns_are_no_mismatch(spark):
    work = tempfile.mkdtemp(prefix="src-")
    frame = tick_frame(2).assign(velocity=pd.Series([None, None], dtype="float64"), battery=[90, 91])
    frame["acceleration"] = pd.Series([None, 1.0], dtype="float64")
    write(frame, f"{work}/in", "a.parquet")
    live.run_available(tick_stream(spark, f"{work}/in"), f"{work}/out")
    got = sorted((r.offset, r.velocity, r.acceleration) for r in live.read_sink(spark, f"{work}/out", TICK_SCHEMA).collect())
    assert got == [(0, None, None), (1, None, 1.0)]


def test_file_that_does_not_fit_stops_the_query(spark):
    work = tempfile.mkdtemp(prefix="src-")
    bad = tick_frame(2)
    bad["velocity"] = ["fast", "slow"]
    write(bad, f"{work}/in", "bad.parquet")
    with pytest.raises(StreamingQueryException):
        live.run_available(tick_stream(spark, f"{work}/in"), f"{work}/out")
