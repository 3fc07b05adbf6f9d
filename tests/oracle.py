"""Comparison of Spark results with reference SQL run by DuckDB."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["ticks", "tick_records", "avro_schemas", "effort_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm_value(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    columns = df.columns
    return columns, rows([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    return rows([dict(zip(names, r)) for r in data], columns)


def assert_same(df, con, sql):
    columns, got = spark_rows(df)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != SQL {w}"
    return len(got)
