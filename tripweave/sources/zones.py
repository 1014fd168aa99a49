"""Reading the zone lookup, a hand-kept table whose every column is text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.schemas import ZONE_SCHEMA


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup with all four columns as strings, exactly as stored.

    A path ending in ``.csv`` is read as CSV with a header and no type
    inference (an empty unquoted field becomes NULL, as Spark's CSV reader
    does); anything else is read as Parquet.  Keys are not trimmed or parsed
    here, and a key listed twice stays twice.
    """
    if path.lower().endswith(".csv"):
        return (spark.read.schema(ZONE_SCHEMA)
                .option("header", "true")
                .option("enforceSchema", "false")
                .csv(path))
    return spark.read.schema(ZONE_SCHEMA).parquet(path)
