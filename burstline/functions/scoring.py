"""Scores and labels of an effort.

The attainable acceleration ("mva") falls linearly with the effort's lowest
speed in km/h. An effort's intensity is its peak acceleration as a percentage
of that limit; its speed range is measured against a reference range
("vipd", 8.33 m/s by default). The operations keep the order in which the
formulas are written so that every engine gets the same doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burstline.params import DEFAULT_PARAMS, EffortParams

# m/s to km/h
KMH_PER_MS = 3.6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mva(v_min: Column | str, params: EffortParams = DEFAULT_PARAMS) -> Column:
    """Attainable acceleration at the lowest speed: slope * (v_min * 3.6) + intercept."""
    return F.lit(float(params.mva_slope)) * (_col(v_min) * F.lit(KMH_PER_MS)) + F.lit(
        float(params.mva_intercept)
    )


def mva_percent(
    v_min: Column | str, a_max: Column | str, params: EffortParams = DEFAULT_PARAMS
) -> Column:
    """100 / mva * a_max, unclamped; a zero limit gives Infinity times a_max."""
    limit = mva(v_min, params)
    a_max = _col(a_max)
    return F.when(limit == 0, F.lit(float("inf")) * a_max).otherwise(F.lit(100.0) / limit * a_max)


def vipd_percent(
    v_min: Column | str, v_max: Column | str, params: EffortParams = DEFAULT_PARAMS
) -> Column:
    """Speed range as a percentage of the reference range: 100 / vipd * (v_max - v_min)."""
    return F.lit(100.0) / F.lit(float(params.vipd)) * (_col(v_max) - _col(v_min))


def classify(
    mva_pct: Column | str, vipd_pct: Column | str, params: EffortParams = DEFAULT_PARAMS
) -> Column:
    """JOG, INCREMENTALRUN, SHORTACCELERATION or SPRINT; a score equal to its threshold is high."""
    low_speed_range = _col(vipd_pct) < F.lit(float(params.vipd_percent_threshold))
    low_intensity = _col(mva_pct) < F.lit(float(params.mva_percent_threshold))
    return F.when(
        low_intensity,
        F.when(low_speed_range, F.lit("JOG")).otherwise(F.lit("INCREMENTALRUN")),
    ).otherwise(F.when(low_speed_range, F.lit("SHORTACCELERATION")).otherwise(F.lit("SPRINT")))
