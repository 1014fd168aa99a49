"""Attaching zone attributes from the lookup to trips, once per role.

The lookup is a dimension keyed by text.  Its key is parsed once
(``zone_key``), rows whose key does not parse are dropped, and the result is
joined to the trips under each role (pickup, dropoff) with role-prefixed
columns.  A key listed twice yields one row per match, as an inner equi-join
does.

The lookup is broadcast only after its row count and size are checked
against bounds, with one aggregation over at most ``bound + 1`` rows.
A lookup above the bound is joined with a salted shuffle join instead: each
trip gets a salt from a hash of its own values (so a retried task salts the
same way), the lookup is replicated once per salt, and the join key includes
the salt.  A zone holding a large share of all trips is then spread over
``salts`` tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.functions.keys import zone_key
from tripweave.schemas import ZONE_ATTRIBUTES

# Largest lookup, in rows, that is shipped whole to every executor.  Even at
# several hundred bytes a row this stays far below executor memory.
MAX_BROADCAST_ROWS = 200_000

# Largest lookup, in bytes of its values, that is shipped whole to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

ROLES = (("PULocationID", "pickup"), ("DOLocationID", "dropoff"))

# Ways a hot key is split when the lookup is too large to broadcast.
JOIN_SALTS = 16


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The lookup with its key parsed to a bigint ``zone_key``; unparsable keys removed."""
    return (zones
            .select(zone_key(F.col("LocationID")).alias("zone_key"),
                    *[F.col(src) for src, _ in ZONE_ATTRIBUTES])
            .where(F.col("zone_key").isNotNull()))


def fits_broadcast(frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``frame`` has at most ``max_rows`` rows and about ``max_bytes`` of data.

    One distributed aggregation counts the rows and adds up their size (the bytes of text columns, 8 for any other column), so
    a lookup with few but very long values is not shipped to every executor.
    """
    def size(field: T.StructField) -> Column:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        return F.lit(8)

    fields = frame.schema.fields
    row_bytes = sum((size(f) for f in fields[1:]), size(fields[0])) if fields else F.lit(0)
    stats = frame.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes


def join_statistics(trips: DataFrame, side: DataFrame, on: Sequence[str], broadcast: bool,
                    how: str = "inner", salts: int = JOIN_SALTS) -> DataFrame:
    """Join trips to one row per key, on columns named alike in both.

    A side that is not broadcast is copied once per salt, so that a key with a
    large share of the trips (or the trips without one) is spread over tasks.
    """
    if broadcast:
        return trips.join(F.broadcast(side), list(on), how)
    salted = trips.withColumn("_salt", F.pmod(F.xxhash64(*trips.columns), F.lit(salts)).cast("int"))
    copies = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def _role_columns(dim: DataFrame, prefix: str) -> DataFrame:
    matches = [F.col("matches").alias(f"_{prefix}_matches")] if "matches" in dim.columns else []
    return dim.select(F.col("zone_key").alias(f"_{prefix}_zone_key"),
                      *[F.col(src).alias(f"{prefix}_{dst}") for src, dst in ZONE_ATTRIBUTES], *matches)


def attach_zone(trips: DataFrame, dim: DataFrame, foreign_key: str, prefix: str,
                broadcast: bool, salts: int = JOIN_SALTS) -> DataFrame:
    """Inner-join one role of the parsed lookup; trips with a NULL or unknown id drop out."""
    side = _role_columns(dim, prefix)
    key = f"_{prefix}_zone_key"
    if broadcast:
        side = F.broadcast(side)
        return trips.join(side, trips[foreign_key] == side[key], "inner").drop(key)
    salt = f"_{prefix}_salt"
    salted_trips = trips.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in trips.columns]), F.lit(salts)).cast("int"))
    salted_side = side.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    on = (salted_trips[foreign_key] == salted_side[key]) & (salted_trips[salt] == salted_side[salt])
    return salted_trips.join(salted_side, on, "inner").drop(key, salt)


def attach_zones(trips: DataFrame, zones: DataFrame,
                 roles: Sequence[tuple[str, str]] = ROLES,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS, salts: int = JOIN_SALTS,
                 distinct_lookup: bool = False, copies: str | None = None) -> DataFrame:
    """Attach ``<prefix>_borough``, ``<prefix>_zone`` and ``<prefix>_service_zone`` per role.

    ``distinct_lookup`` collapses lookup rows that are equal once the key is
    parsed (such as ``'045'`` and ``'45'`` with the same names), for callers
    that want each distinct enriched row once.  ``copies`` names a column that counts
    the copies of each trip: equal lookup rows then multiply it instead of the rows.
    """
    dim = zone_dimension(zones)
    if distinct_lookup:
        dim = dim.distinct()
    if copies:
        dim = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("matches"))
    small = fits_broadcast(dim, max_broadcast_rows)
    out = trips
    for foreign_key, prefix in roles:
        out = attach_zone(out, dim, foreign_key, prefix, small, salts)
        if copies:
            out = out.withColumn(copies, F.col(copies) * F.col(f"_{prefix}_matches")).drop(f"_{prefix}_matches")
    return out


def known_zone_keys(zones: DataFrame) -> DataFrame:
    """Distinct parsed lookup keys, for membership tests that must not multiply rows."""
    return zone_dimension(zones).select("zone_key").distinct()


def flag_known(trips: DataFrame, keys: DataFrame, foreign_key: str, flag: str,
               broadcast: bool) -> DataFrame:
    """Add a non-NULL boolean ``flag``: does ``foreign_key`` resolve in the lookup?"""
    marker = keys.select(F.col("zone_key").alias(foreign_key), F.lit(True).alias(f"_{flag}_hit"))
    return (join_statistics(trips, marker, [foreign_key], broadcast, "left")
            .select(*trips.columns, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False)).alias(flag)))


def zone_matches(zones: DataFrame) -> DataFrame:
    """How many lookup rows each parsed key has, as ``zone_key`` and ``matches``."""
    return zone_dimension(zones).groupBy("zone_key").agg(F.count(F.lit(1)).alias("matches"))
