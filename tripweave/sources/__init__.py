"""Readers of raw trip files and the zone lookup, and writers of landed and prepared tables."""

from tripweave.sources.trips import (
    SchemaDriftError,
    read_green_trips,
    read_trips,
    read_yellow_trips,
)
from tripweave.sources.zones import read_zone_lookup

__all__ = [
    "SchemaDriftError",
    "read_green_trips",
    "read_trips",
    "read_yellow_trips",
    "read_zone_lookup",
]
