"""Batch jobs against their reference SQL on the stored tables."""

import pytest

from burstline.plans import batch
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("detect_efforts", batch.detect_efforts_job, batch.DETECT_EFFORTS_SQL),
    (
        "detect_efforts_custom_params",
        batch.detect_efforts_custom_params_job,
        batch.DETECT_EFFORTS_CUSTOM_PARAMS_SQL,
    ),
    ("rekey_efforts", batch.rekey_efforts_job, batch.REKEY_EFFORTS_SQL),
    ("event_time", batch.event_time_job, batch.EVENT_TIME_SQL),
    ("exclude_ball", batch.exclude_ball_job, batch.EXCLUDE_BALL_SQL),
    ("drop_missing_kinematics", batch.drop_missing_kinematics_job, batch.DROP_MISSING_KINEMATICS_SQL),
    ("accelerating_ticks", batch.accelerating_ticks_job, batch.ACCELERATING_TICKS_SQL),
    ("iso_session_bounds", batch.iso_session_bounds_job, batch.ISO_SESSION_BOUNDS_SQL),
    ("quarantine_ticks", batch.quarantine_ticks_job, batch.QUARANTINE_TICKS_SQL),
    ("land_ticks", batch.land_ticks_job, batch.LAND_TICKS_SQL),
    ("sessionize", batch.sessionize_job, batch.SESSIONIZE_SQL),
    ("session_bounds", batch.session_bounds_job, batch.SESSION_BOUNDS_SQL),
    ("min_duration", batch.min_duration_job, batch.MIN_DURATION_SQL),
    ("session_extremes", batch.session_extremes_job, batch.SESSION_EXTREMES_SQL),
    ("session_tick_count", batch.session_tick_count_job, batch.SESSION_TICK_COUNT_SQL),
    ("session_last_values", batch.session_last_values_job, batch.SESSION_LAST_VALUES_SQL),
    ("mva", batch.mva_job, batch.MVA_SQL),
    ("mva_percent", batch.mva_percent_job, batch.MVA_PERCENT_SQL),
    ("vipd_percent", batch.vipd_percent_job, batch.VIPD_PERCENT_SQL),
    ("classify_efforts", batch.classify_efforts_job, batch.CLASSIFY_EFFORTS_SQL),
    ("effort_counts", batch.effort_counts_job, batch.EFFORT_COUNTS_SQL),
    ("effort_load_by_week", batch.effort_load_by_week_job, batch.EFFORT_LOAD_BY_WEEK_SQL),
    ("effort_distance", batch.effort_distance_job, batch.EFFORT_DISTANCE_SQL),
    ("effort_distance_by_match", batch.effort_distance_by_match_job, batch.EFFORT_DISTANCE_BY_MATCH_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    tables = data_dir(sf)
    n = assert_same(job(spark, tables), duck(tables), sql)
    assert n > 0
