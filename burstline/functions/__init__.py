"""Column expressions shared by batch and streaming jobs."""

from burstline.functions.scoring import classify, mva, mva_percent, vipd_percent
from burstline.functions.timefmt import epoch_ms, event_time, iso_utc, iso_utc_to_ms

__all__ = [
    "classify",
    "epoch_ms",
    "event_time",
    "iso_utc",
    "iso_utc_to_ms",
    "mva",
    "mva_percent",
    "vipd_percent",
]
