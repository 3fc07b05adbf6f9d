"""Match and player reports: against their SQL, and on hand-built cases with ties and edges."""

import math

import pytest
from pyspark.sql import functions as F

from burstline.operators import feed_quality, intensity, mva_fit
from burstline.plans import batch, reports
from burstline.plans.batch import efforts_of
from burstline.schemas import EFFORT_COLUMNS, TICK_SCHEMA
from burstline.sources.tables import read_effort_table
from tests.conftest import data_dir, epoch_ms
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = [
    ("correct_efforts", reports.correct_efforts_job, reports.CORRECT_EFFORTS_SQL),
    ("peak_effort_periods", reports.peak_effort_periods_job, reports.PEAK_EFFORT_PERIODS_SQL),
    ("collective_efforts", reports.collective_efforts_job, reports.COLLECTIVE_EFFORTS_SQL),
    ("tick_feed_quality", reports.tick_feed_quality_job, reports.TICK_FEED_QUALITY_SQL),
]
HOUR, MINUTE = intensity.SLICE_MS, 60_000


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf, name, job, sql):
    tables = data_dir(sf)
    assert assert_same(job(spark, tables), duck(tables), sql) > 0


def test_fitted_limits_match_sql(spark):
    tables = data_dir("sf0.01")
    columns, got = spark_rows(reports.fit_mva_model_job(spark, tables))
    want = duck_rows(duck(tables), reports.FIT_MVA_MODEL_SQL, columns)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(math.isclose(a, b, rel_tol=1e-9) for g, w in zip(got, want) for a, b in zip(g[2:], w[2:]))


def test_corrected_table_is_that_of_all_ticks(spark, scratch_dir):
    tables = data_dir("odd")
    reports.correct_efforts_job(spark, tables, out_dir=f"{scratch_dir}/out").count()
    corrected = read_effort_table(spark, f"{scratch_dir}/out/corrected").select(*EFFORT_COLUMNS)
    assert sorted(map(str, corrected.collect())) == sorted(map(str, efforts_of(spark, tables).collect()))


def timed(spark, rows):
    return spark.createDataFrame(rows, "match_id string, team_id string, player_id string, start_ms long, end_ms long")


def test_peak_period_ties_and_edges(spark):
    at = HOUR - MINUTE  # periods that reach into the next slice
    rows = [
        # An effort exactly five minutes later belongs to no period that begins here; one a millisecond earlier does, in full.
        ("m", "A", "1", at, at + 2000), ("m", "A", "1", at + 5 * MINUTE - 1, at + 5 * MINUTE + 8999), ("m", None, "1", at + 5 * MINUTE, at + 5 * MINUTE + 3000),
        # Two equal periods: the earlier one counts. Equal starts are in one period.
        ("m", "A", "2", 0, 1500), ("m", "A", "2", 0, 1500), ("m", "A", "2", 2 * HOUR, 2 * HOUR + 3000),
        ("n", "A", "2", 7, 1008),
    ]
    found = {(r.match_id, r.player_id): (epoch_ms(r.period_start), r.efforts, r.effort_ms) for r in intensity.peak_periods(timed(spark, rows)).collect()}
    assert found == {("m", "1"): (at + 5 * MINUTE - 1, 2, 12_000), ("m", "2"): (0, 2, 3000), ("n", "2"): (7, 1, 1001)}


def test_collective_efforts_join_across_slices(spark):
    rows = [
        # One player under two keys is one player.
        ("m", "A", "1", 0, 5000), ("m", "A", "1", 2000, 9000),
        # The second player overlaps in the last millisecond alone; the third follows without a gap.
        ("m", "A", "2", 9000, 9500), ("m", "A", "3", 9001, 9400), ("m", "B", "4", 0, 9000),
        # Two players over several slices, a third one in between; no team, no row.
        ("m", "C", "1", HOUR - 10, 3 * HOUR), ("m", "C", "2", HOUR - 5, 3 * HOUR - 1), ("m", "C", "3", 2 * HOUR - 1, 2 * HOUR), ("m", None, "8", 0, 9), ("m", None, "9", 0, 9),
        # A player who takes over in the next millisecond keeps the run unbroken; a millisecond alone ends it.
        ("n", "A", "1", HOUR - 9, HOUR + 9), ("n", "A", "2", HOUR - 9, HOUR - 1), ("n", "A", "3", HOUR, HOUR + 3), ("n", "A", "2", HOUR + 5, HOUR + 20),
    ]
    found = sorted((r.match_id, r.team_id, epoch_ms(r.start_time), epoch_ms(r.end_time), r.players) for r in intensity.collective_efforts(timed(spark, rows)).collect())
    assert found == [
        ("m", "A", 9000, 9400, 2), ("m", "C", HOUR - 5, 3 * HOUR - 1, 3), ("n", "A", HOUR - 9, HOUR + 3, 2), ("n", "A", HOUR + 5, HOUR + 9, 2),
    ]


def ticks(spark, rows):
    """Ticks of (match, player, speed, acceleration, delay in microseconds), one a second."""
    made = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "offset long, match_id string, player_id string, velocity double, acceleration double, delay long")
    ts = F.timestamp_seconds("offset")
    made = made.withColumns({"key": F.lit("k"), "ts": ts, "team_id": F.lit("A"), "partition": F.lit(0), "broker_ts": F.timestamp_micros(F.unix_micros(ts) + F.col("delay"))})
    return made.select(*TICK_SCHEMA.names)


def test_fit_takes_one_peak_for_each_band(spark):
    rows = [("m", "1", 2.5, 3.0, 0), ("m", "1", 2.9, 3.0, 0), ("m", "1", 2.6, 1.0, 0), ("n", "1", 3.9, 2.0, 0), ("m", "1", 3.9, 2.0, 0), ("m", "2", 3.0, 1.0, 0), ("m", "1", math.inf, 9.0, 0), ("m", "3", 1.0, 1.0, 0)]
    found = {r.player_id: (r.bands, r.slope, r.intercept) for r in mva_fit.fit_mva(ticks(spark, rows)).collect()}
    slope = (2.0 - 3.0) / (3.6 * 3.9 - 3.6 * 2.9)
    assert found["2"] == (1, None, None) and set(found) == {"1", "2"}
    assert found["1"] == (2, pytest.approx(slope), pytest.approx(3.0 - slope * 3.6 * 2.9))


def test_delay_percentile_is_exact(spark):
    # 200 delays: 198 of them up to 7000.999 ms, so 99 % keep that; negative delays count too.
    rows = [("m", "1", 3.0, 1.0, -1500)] + [("m", "1", 3.0, 1.0, 5_000_000)] * 196 + [("m", "1", 3.0, 1.0, 7_000_999)] + [("m", "1", 3.0, 1.0, 90_000_000_000)] * 2
    [r] = feed_quality.feed_quality(ticks(spark, rows + [])).collect()
    assert (r.ticks, r.repeated_ticks, r.late_ticks, r.delay_p99_ms) == (200, 0, 2, 7000)
    [r] = feed_quality.feed_quality(ticks(spark, [("m", "0", None, math.nan, 10_000_000), ("m", None, 1.0, 1.0, -1500)])).collect()
    assert (r.missing_ticks, r.invalid_ticks, r.late_ticks, r.delay_p99_ms) == (1, 1, 0, 10_000)


def test_more_ticks_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(feed_quality, "TASK_TICKS", 10)
    report = feed_quality.feed_quality(ticks(spark, [("m", "1", 3.0, 1.0, i) for i in range(405)] * 2))
    assert [(r.ticks, r.late_ticks) for r in report.collect()] == [(810, 0)]
    assert ", 82)" in report._jdf.queryExecution().sparkPlan().toString()


def test_ticks_of_one_instant_add_no_distance(spark):
    # The last two ticks share an instant, and one of them has an impossible speed.
    rows = ticks(spark, [("m", "1", 4.0, 1.0, 0), ("m", "1", 6.0, 1.0, 0), ("m", "1", 8.0, 1.0, 0), ("m", "1", math.inf, 1.0, 0)])
    same = rows.withColumn("ts", F.timestamp_seconds(F.least("offset", F.lit(2))))
    [r] = batch.effort_distance(same).collect()
    assert (r.tick_count, r.distance_m) == (4, 12.0)
