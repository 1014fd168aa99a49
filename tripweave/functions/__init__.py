"""Column expressions shared by the operators: predicates, keys and time helpers."""

from tripweave.functions.keys import zone_key
from tripweave.functions.predicates import (
    DayWindow,
    charges_valid,
    parse_day_window,
    times_in_window,
)
from tripweave.functions.time import (
    duration_minutes,
    duration_micros,
    month_label,
    month_start,
)

__all__ = [
    "DayWindow",
    "charges_valid",
    "duration_micros",
    "duration_minutes",
    "month_label",
    "month_start",
    "parse_day_window",
    "times_in_window",
    "zone_key",
]
