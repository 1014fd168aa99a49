"""File names of the three input tables inside a data folder."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TripTables:
    """Paths of the raw yellow feed, the raw green feed and the zone lookup.

    A feed can be several paths; ``nested`` also takes the files in their sub-folders.
    """

    yellow: str | list[str]
    green: str | list[str]
    zones: str
    nested: bool = False

    @classmethod
    def in_folder(cls, folder: str) -> "TripTables":
        base = folder.rstrip("/")
        return cls(yellow=f"{base}/yellow_trips.parquet",
                   green=f"{base}/green_trips.parquet",
                   zones=f"{base}/taxi_zones.parquet")
