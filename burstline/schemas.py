"""Column layouts of the tick input and the effort output."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored ticks as landed from the keyed tick log.
TICK_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("ts", TimestampType()),
        StructField("player_id", StringType()),
        StructField("team_id", StringType()),
        StructField("match_id", StringType()),
        StructField("velocity", DoubleType()),
        StructField("acceleration", DoubleType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("broker_ts", TimestampType()),
    ]
)

# Some producers spell the acceleration field "accelleration"; stream sources
# declare both names and keep whichever is present.
MISSPELT_ACCELERATION = "accelleration"

EFFORT_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("ts", TimestampType()),
        StructField("player_id", StringType()),
        StructField("team_id", StringType()),
        StructField("match_id", StringType()),
        StructField("v_min", DoubleType()),
        StructField("v_max", DoubleType()),
        StructField("a_min", DoubleType()),
        StructField("a_max", DoubleType()),
        StructField("session_start_ts", StringType()),
        StructField("session_end_ts", StringType()),
        StructField("session_length_ms", LongType()),
        StructField("tick_count", LongType()),
        StructField("mva_percent", DoubleType()),
        StructField("type", StringType()),
    ]
)

EFFORT_COLUMNS = [f.name for f in EFFORT_SCHEMA.fields]

SESSION_COLUMNS = ["key", "session_start", "session_end", "tick_count"]

# The four effort labels, from the lowest intensity to the highest.
EFFORT_TYPES = ["JOG", "INCREMENTALRUN", "SHORTACCELERATION", "SPRINT"]
