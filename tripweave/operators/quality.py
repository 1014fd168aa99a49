"""The cleanup's row rules, as filters and as labels of the first rule a row fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.predicates import DayWindow, charges_valid, times_in_window
from tripweave.schemas import CHECKED_CHARGES

# Reasons a raw trip is rejected, in the order the rules are applied.
REJECT_REASONS = ["bad_charge", "out_of_window", "unknown_pickup_zone", "unknown_dropoff_zone"]


def filter_non_negative(trips: DataFrame, charges: list[str] = CHECKED_CHARGES) -> DataFrame:
    """Keep trips whose checked charges are all present and ``>= 0``."""
    return trips.filter(charges_valid(trips, charges))


def filter_time_window(trips: DataFrame, window: DayWindow) -> DataFrame:
    """Keep trips whose pickup and dropoff are both non-NULL and inside ``window``.

    A trip crossing either bound is dropped; a dropoff before its pickup is kept.
    """
    return trips.filter(times_in_window(trips, window))


def clean(trips: DataFrame, window: DayWindow, charges: list[str] = CHECKED_CHARGES,
          missing_ok: bool = False) -> DataFrame:
    """Both rules as one filter, which Catalyst pushes into the Parquet scan.

    With ``missing_ok`` a NULL charge does not drop a trip.
    """
    return trips.filter(charges_valid(trips, charges, missing_ok) & times_in_window(trips, window))


def first_failed_rule(trips: DataFrame, window: DayWindow, pickup_known: Column,
                      dropoff_known: Column, charges: list[str] = CHECKED_CHARGES) -> Column:
    """Name of the first rule a conformed trip fails, NULL when it passes all four.

    ``pickup_known`` and ``dropoff_known`` are non-NULL booleans telling whether
    the trip's zone ids resolve in the lookup.
    """
    return (F.when(~charges_valid(trips, charges), F.lit("bad_charge"))
            .when(~times_in_window(trips, window), F.lit("out_of_window"))
            .when(~pickup_known, F.lit("unknown_pickup_zone"))
            .when(~dropoff_known, F.lit("unknown_dropoff_zone")))
