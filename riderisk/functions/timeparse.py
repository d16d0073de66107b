"""Lenient, zone-less parsing of exported date and time text.

All timestamps are wall-clock values without a zone (``timestamp_ntz``), so a
daylight-saving gap never shifts or drops a value. Text is first checked against
an anchored pattern, then cast with ``try_*`` so junk becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO wall clock: yyyy-MM-dd, a space or 'T', HH:mm:ss, optional fractional seconds.
ISO_WALLCLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# Collision date as exported: MM/dd/yyyy.
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Collision time: H:mm or HH:mm, hour 0-23, minute 00-59.
CLOCK_TIME = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: Column | str) -> Column:
    """ISO wall-clock text to ``timestamp_ntz``; anything else (or an impossible date) is null."""
    c = _col(c)
    return F.when(c.rlike(ISO_WALLCLOCK),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def parse_us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text to ``date``; null when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(US_DATE), F.try_to_date(c, "MM/dd/yyyy"))


def clock_hour(c: Column | str) -> Column:
    """Hour of a well-formed ``H:mm`` text, 0 for a null time, null when malformed."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(0))
            .when(c.rlike(CLOCK_TIME), F.regexp_extract(c, CLOCK_TIME, 1).cast("int")))


def clock_minute(c: Column | str) -> Column:
    """Minute of a well-formed ``H:mm`` text, 0 for a null time, null when malformed."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(0))
            .when(c.rlike(CLOCK_TIME), F.regexp_extract(c, CLOCK_TIME, 2).cast("int")))


def date_at_clock(date_col: Column, time_text: Column | str) -> Column:
    """Wall-clock timestamp of a date plus an ``H:mm`` text (00:00 when the text is null)."""
    hour = clock_hour(time_text)
    minute = clock_minute(time_text)
    return (date_col.cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)))


def iso_weekday(c: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + 1


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Elapsed whole seconds from start to end, fraction truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def duration_minutes(start: Column, end: Column) -> Column:
    """Elapsed whole seconds divided by 60, null when either end is null."""
    return whole_seconds_between(start, end).cast("double") / F.lit(60.0)
