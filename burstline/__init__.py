"""Detect, score and label running efforts in player-tracking data with Spark.

Ticks (per-player speed and acceleration samples) are filtered, chained into
event-time sessions per record key, summarised, scored against the
acceleration attainable at the session's lowest speed and labelled. The same
DataFrame transforms serve batch replays of stored ticks and Structured
Streaming jobs.
"""

from burstline.params import EffortParams

__all__ = ["EffortParams"]
