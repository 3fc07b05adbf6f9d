"""Properties of sessionization and the plan of effort detection."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from burstline.operators import efforts as eff
from burstline.operators import sessions as ses
from burstline.operators.ticks import accelerating_ticks
from burstline.plans import batch
from burstline.schemas import TICK_SCHEMA
from tests.conftest import data_dir

BASE = dt.datetime(2024, 1, 1)

# Made-up ticks: a few keys, times within a few minutes so that sessions cross
# one-minute buckets, speeds and accelerations around the thresholds.
tick = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(min_value=0, max_value=200_000),
    st.sampled_from([1.5, 2.0, 2.5, 4.0, 7.5]),
    st.sampled_from([-1.0, 0.0, 0.5, 3.0]),
)


def frame(spark, rows, partitions):
    data = [
        (k, BASE + dt.timedelta(milliseconds=t), "7", "A", "m", v, a, 0, i, BASE)
        for i, (k, t, v, a) in enumerate(rows)
    ]
    return spark.createDataFrame(data, TICK_SCHEMA).repartition(partitions)


def session_rows(df):
    return sorted(
        (r.key, r.session_start, r.session_end, r.tick_count, r.v_min, r.v_max, r.a_min, r.a_max)
        for r in ses.sessionize(accelerating_ticks(df), bucket_ms=5_000).collect()
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(tick, min_size=1, max_size=60), partitions=st.integers(min_value=1, max_value=5))
def test_order_and_partitioning_change_nothing(spark, rows, partitions):
    assert session_rows(frame(spark, rows, partitions)) == session_rows(frame(spark, rows[::-1], 1))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(tick, min_size=1, max_size=60))
def test_sessions_are_apart_and_counts_add_up(spark, rows):
    got = session_rows(frame(spark, rows, 3))
    kept = [(k, t) for k, t, v, a in rows if v > 2.0 and a > 0.0]
    assert sum(r[3] for r in got) == len(kept)
    for key in {r[0] for r in got}:
        spans = sorted((r[1], r[2]) for r in got if r[0] == key)
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert s2 - e1 > dt.timedelta(milliseconds=1000)
    # Each session is a gap-chain of its kept ticks: every kept tick lies in exactly one.
    for k, t in kept:
        at = BASE + dt.timedelta(milliseconds=t)
        assert sum(1 for r in got if r[0] == k and r[1] <= at <= r[2]) == 1


def test_effort_plan_stays_in_the_jvm_and_prunes_the_scan(spark):
    df = batch.efforts_of(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(key), IsNotNull(ts)" in scan
    assert "partition" not in scan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("Exchange") <= 2
