"""Bringing fleet feeds with different layouts to one trip schema.

A fleet is described by data, not code: which columns are renamed, which get
a constant, which NULLs get a default and which are dropped.  ``conform``
applies a description as a single projection, so Catalyst sees one
``Project`` it can push filters through and prune against the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.schemas import TRIP_COLUMNS


@dataclass(frozen=True)
class FleetSpec:
    """How one fleet's raw feed maps to the common trip schema."""

    tag: str
    renames: dict[str, str] = field(default_factory=dict)
    constants: dict[str, float] = field(default_factory=dict)
    null_defaults: dict[str, float] = field(default_factory=dict)
    drops: tuple[str, ...] = ()


# The street-hail fleet: meter times are tpep_*, it has no app-booking fee.
YELLOW = FleetSpec(
    tag="yellow",
    renames={"tpep_pickup_datetime": "pickup_datetime",
             "tpep_dropoff_datetime": "dropoff_datetime"},
    constants={"ehail_fee": 0.0},
    drops=("store_and_fwd_flag", "payment_type", "RatecodeID"),
)

# The outer-area fleet: meter times are lpep_*, it has no airport fee and its
# app-booking fee is NULL when none was charged.
GREEN = FleetSpec(
    tag="green",
    renames={"lpep_pickup_datetime": "pickup_datetime",
             "lpep_dropoff_datetime": "dropoff_datetime"},
    constants={"airport_fee": 0.0},
    null_defaults={"ehail_fee": 0.0},
    drops=("store_and_fwd_flag", "payment_type", "RatecodeID", "trip_type"),
)

FLEETS = {spec.tag: spec for spec in (YELLOW, GREEN)}


def conform(raw: DataFrame, spec: FleetSpec) -> DataFrame:
    """Apply ``spec`` to a raw feed without filtering any row.

    Renamed columns take their new names, ``taxi_type`` is set to the fleet's
    tag, constants overwrite any existing column of that name, NULL defaults
    replace only NULLs, and dropped columns disappear.  Names match
    case-insensitively, as Spark resolves them.  Columns the description does
    not mention pass through unchanged, after the common trip columns.
    """
    renames = {k.lower(): v for k, v in spec.renames.items()}
    drops = {d.lower() for d in spec.drops}
    constants = {k.lower(): (k, v) for k, v in spec.constants.items()}
    defaults = {k.lower(): v for k, v in spec.null_defaults.items()}

    present = {name.lower() for name in raw.columns}
    missing = [k for k in defaults if k not in present and k not in constants]
    if missing:
        raise ValueError(f"{spec.tag} feed lacks columns that need a NULL default: {missing}")

    out: dict[str, Column] = {}
    for name in raw.columns:
        key = name.lower()
        if key in drops or key in constants or key == "taxi_type":
            continue
        target = renames.get(key, name)
        c = F.col(name)
        if key in defaults:
            c = F.coalesce(c, F.lit(float(defaults[key])))
        out[target] = c.alias(target)
    out["taxi_type"] = F.lit(spec.tag).alias("taxi_type")
    for original, value in constants.values():
        out[original] = F.lit(float(value)).alias(original)

    order = [c for c in TRIP_COLUMNS if c in out] + [c for c in out if c not in TRIP_COLUMNS]
    return raw.select([out[c] for c in order])


def union_fleets(*frames: DataFrame) -> DataFrame:
    """Stack conformed fleets by column name, keeping every row.

    All frames must have the same set of columns: a column present in one
    fleet only is an error rather than a silently NULL-filled column.  Column
    order follows the first frame and numeric types widen as Spark does.
    """
    if not frames:
        raise ValueError("no frames to union")
    first = frames[0]
    names = {c.lower() for c in first.columns}
    out = first
    for frame in frames[1:]:
        other = {c.lower() for c in frame.columns}
        if other != names:
            raise ValueError(
                "fleets have different columns: only in the first "
                f"{sorted(names - other)}, only in another {sorted(other - names)}")
        out = out.unionByName(frame)
    return out
