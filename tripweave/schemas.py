"""Declared schemas of the raw feeds, the zone lookup and the conformed trip table."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _NTZ = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Charges that the cleanup requires to be present and non-negative.
CHECKED_CHARGES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

YELLOW_SCHEMA = _struct([
    ("VendorID", _L),
    ("tpep_pickup_datetime", _NTZ),
    ("tpep_dropoff_datetime", _NTZ),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("RatecodeID", _D),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("file_month", _S),
])

GREEN_SCHEMA = _struct([
    ("VendorID", _L),
    ("lpep_pickup_datetime", _NTZ),
    ("lpep_dropoff_datetime", _NTZ),
    ("store_and_fwd_flag", _S),
    ("RatecodeID", _D),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("ehail_fee", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("payment_type", _L),
    ("trip_type", _D),
    ("congestion_surcharge", _D),
    ("file_month", _S),
])

ZONE_SCHEMA = _struct([
    ("LocationID", _S),
    ("Borough", _S),
    ("Zone", _S),
    ("service_zone", _S),
])

# Column order of a conformed trip of either fleet.
TRIP_COLUMNS = [
    "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "PULocationID", "DOLocationID", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "file_month", "taxi_type", "ehail_fee",
]

ZONE_ATTRIBUTES = [("Borough", "borough"), ("Zone", "zone"), ("service_zone", "service_zone")]

# Column order of a prepared trip: a conformed trip with both zones attached.
PREPARED_COLUMNS = TRIP_COLUMNS + [
    f"{role}_{suffix}" for role in ("pickup", "dropoff") for _, suffix in ZONE_ATTRIBUTES
]

# Columns of the landed raw table: partition columns, then the union by name of both feeds.
LANDED_COLUMNS = ["taxi_type", "year", "month"] + YELLOW_SCHEMA.names + [
    name for name in GREEN_SCHEMA.names if name not in YELLOW_SCHEMA.names
]
