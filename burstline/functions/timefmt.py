"""Event time and its ISO-8601 text form, independent of the session time zone.

Instants are printed the way java.time.Instant prints whole milliseconds:
``2024-01-01T00:00:01.200Z``, with the fraction left out on a whole second
(``2024-01-01T00:00:00Z``). Everything is integer arithmetic on epoch
milliseconds, so the text never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Shape of the text iso_utc prints; a parsed value must also print back the same.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts: Column | str) -> Column:
    """The timestamp cut down to the whole millisecond, toward the past."""
    return F.date_trunc("millisecond", _col(ts))


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z, rounded toward the past."""
    return F.unix_millis(_col(ts))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def iso_utc(ms: Column | str) -> Column:
    """ISO-8601 UTC text of epoch milliseconds."""
    ms = _col(ms).cast("long")
    ms_of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    days = ((ms - ms_of_day) / F.lit(MS_PER_DAY)).cast("int")
    millis = ms_of_day % 1000
    seconds = (ms_of_day / 1000).cast("long")
    clock = F.concat_ws(
        ":",
        _two((seconds / 3600).cast("long")),
        _two(((seconds / 60).cast("long")) % 60),
        _two(seconds % 60),
    )
    fraction = F.when(millis == 0, F.lit("Z")).otherwise(
        F.concat(F.lit("."), F.lpad(millis.cast("string"), 3, "0"), F.lit("Z"))
    )
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit("T"), clock, fraction)


def iso_utc_to_ms(text: Column | str) -> Column:
    """Epoch milliseconds of text printed by iso_utc, or null for any other text.

    The text must have the printed shape and must print back unchanged, which
    rejects impossible dates and clock values as well as a spelled-out ``.000``.
    """
    text = _col(text)
    date = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    clock_ms = (
        F.substring(text, 12, 2).cast("long") * 3_600_000
        + F.substring(text, 15, 2).cast("long") * 60_000
        + F.substring(text, 18, 2).cast("long") * 1000
        + F.when(F.substring(text, 20, 1) == ".", F.substring(text, 21, 3).cast("long")).otherwise(
            F.lit(0)
        )
    )
    ms = F.unix_date(date).cast("long") * MS_PER_DAY + clock_ms
    shaped = text.rlike(ISO_UTC_PATTERN)
    return F.when(shaped & date.isNotNull() & (iso_utc(ms) == text), ms)
