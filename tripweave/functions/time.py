"""Time helpers that work on zone-less timestamps without touching the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def duration_micros(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end)


def duration_minutes(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return duration_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def month_label(ts: Column) -> Column:
    """``'YYYY-MM'`` of a timestamp, computed from its fields rather than a format pattern."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def month_start(label: Column) -> Column:
    """First instant of a ``'YYYY-MM'`` month label as a zone-less timestamp; NULL if malformed."""
    ok = label.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(
        ok,
        F.make_timestamp_ntz(
            F.substring(label, 1, 4).try_cast("int"),
            F.substring(label, 6, 2).try_cast("int"),
            F.lit(1), F.lit(0), F.lit(0), F.lit(0),
        ),
    )


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_as_utc(ts: Column) -> Column:
    """A zone-less wall-clock time as the zone-aware instant with the same reading in UTC.

    Event-time watermarks need zone-aware timestamps; this conversion uses
    epoch arithmetic, so it does not depend on the session time zone.
    """
    return F.timestamp_micros(duration_micros(_epoch(), ts))


def utc_as_wall_clock(ts: Column) -> Column:
    """Inverse of ``wall_clock_as_utc``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
