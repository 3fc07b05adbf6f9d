"""Parameters of effort detection and scoring, validated once up front."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class EffortParams:
    """The whole tuning surface of effort detection.

    gap_ms: inactivity gap; kept ticks at most this far apart share a session.
    grace_ms: how long a live run waits for late ticks before closing a session.
    velocity_threshold, acceleration_threshold: a tick is kept only when both
        values are strictly above these (m/s and m/s^2).
    min_length_ms: a session becomes an effort only if it lasts strictly longer.
    mva_slope, mva_intercept: linear model of the attainable acceleration,
        slope in m/s^2 per km/h of the session's lowest speed.
    vipd: reference speed range in m/s (8.33 m/s = 30 km/h).
    mva_percent_threshold, vipd_percent_threshold: label boundaries in percent;
        a value equal to a threshold counts as high.
    """

    gap_ms: int = 1000
    grace_ms: int = 10000
    velocity_threshold: float = 2.0
    acceleration_threshold: float = 0.0
    min_length_ms: int = 1000
    mva_slope: float = -0.23
    mva_intercept: float = 5.99
    vipd: float = 8.33
    mva_percent_threshold: float = 75.0
    vipd_percent_threshold: float = 40.0

    def __post_init__(self) -> None:
        for name in ("gap_ms", "grace_ms", "min_length_ms"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int):
                raise TypeError(f"{name} must be an integer number of milliseconds")
            if value < 0:
                raise ValueError(f"{name} must not be negative, got {value}")
        if self.gap_ms == 0:
            raise ValueError("gap_ms must be positive")
        for name in (
            "velocity_threshold",
            "acceleration_threshold",
            "mva_slope",
            "mva_intercept",
            "vipd",
            "mva_percent_threshold",
            "vipd_percent_threshold",
        ):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, (int, float)):
                raise TypeError(f"{name} must be a number")
            if not math.isfinite(value):
                raise ValueError(f"{name} must be finite, got {value}")
        if self.vipd <= 0:
            raise ValueError(f"vipd must be positive, got {self.vipd}")


DEFAULT_PARAMS = EffortParams()
