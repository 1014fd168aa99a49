"""Row-validity predicates of the cleanup, returned as Spark ``Column`` objects.

The predicates never yield NULL: a NULL input makes them false, so they can be
used both in ``filter`` and to label the first rule a row fails.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class DayWindow:
    """An inclusive calendar-day window: ``start 00:00:00`` to ``end 23:59:59``.

    The upper bound is the last whole second of the end date, so a time of
    ``23:59:59.5`` on that date lies outside the window.
    """

    start: dt.date
    end: dt.date

    @property
    def lower_text(self) -> str:
        return f"{self.start.isoformat()} 00:00:00"

    @property
    def upper_text(self) -> str:
        return f"{self.end.isoformat()} 23:59:59"

    @property
    def lower(self) -> dt.datetime:
        return dt.datetime.combine(self.start, dt.time(0, 0, 0))

    @property
    def upper(self) -> dt.datetime:
        return dt.datetime.combine(self.end, dt.time(23, 59, 59))


def parse_day_window(start: str | dt.date, end: str | dt.date) -> DayWindow:
    """Validate two ``YYYY-MM-DD`` dates before any data is touched.

    A malformed date or an end before the start raises ``ValueError``; without
    this check a bad bound would silently select no rows and a job would
    replace its output with an empty table.
    """

    def _parse(value: str | dt.date, what: str) -> dt.date:
        if isinstance(value, dt.datetime):
            raise ValueError(f"{what} must be a date, not a datetime: {value!r}")
        if isinstance(value, dt.date):
            return value
        text = str(value).strip()
        if len(text) != 10:
            raise ValueError(f"{what} must look like YYYY-MM-DD, got {value!r}")
        try:
            return dt.date.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"{what} is not a valid date: {value!r}") from exc

    lo, hi = _parse(start, "start date"), _parse(end, "end date")
    if hi < lo:
        raise ValueError(f"end date {hi} is before start date {lo}")
    return DayWindow(lo, hi)


def _bound(text: str, dtype: T.DataType) -> Column:
    # Build the literal in the column's own type, so Catalyst folds it to a
    # constant, the comparison needs no per-row cast and the Parquet scan gets
    # the bound as a pushed filter.  A zone-less column compares wall-clock
    # time; a zone-aware one is pinned to UTC rather than the session zone.
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(text).cast("timestamp_ntz")
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def times_in_window(df: DataFrame, window: DayWindow,
                    columns: tuple[str, ...] = ("pickup_datetime", "dropoff_datetime")) -> Column:
    """True when every listed time is non-NULL and inside ``window``, bounds included."""
    cond = F.lit(True)
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        cond = cond & c.isNotNull() & c.between(_bound(window.lower_text, dtype),
                                                 _bound(window.upper_text, dtype))
    return cond


def charges_valid(df: DataFrame, charges: list[str], missing_ok: bool = False) -> Column:
    """True when every listed charge the frame has is non-NULL (unless ``missing_ok``) and ``>= 0``.

    Names are matched case-insensitively, as Spark resolves them, so a column
    spelled ``Airport_fee`` is checked rather than silently skipped.  Listed
    charges the frame lacks are skipped.  Zero, negative zero, NaN and
    infinity pass.
    """
    present = {name.lower(): name for name in df.columns}
    cond = F.lit(True)
    for name in charges:
        actual = present.get(name.lower())
        if actual is not None:
            c = F.col(actual)
            valid = c >= F.lit(0.0)
            cond = cond & (c.isNull() | valid if missing_ok else c.isNotNull() & valid)
    return cond
