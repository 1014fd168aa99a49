"""Streaming reads of raw trip files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripweave.schemas import GREEN_SCHEMA, YELLOW_SCHEMA


def stream_path(path: str) -> str:
    """The path a file stream source should watch.

    A folder (or a glob) is watched as given.  A single ``.parquet`` file is
    turned into a glob that matches only that file, because the file source
    watches folders; the character-class form keeps the name unchanged.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def trip_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trips read as a stream with a declared schema; new files become new micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def yellow_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return trip_stream(spark, path, YELLOW_SCHEMA, max_files_per_trigger)


def green_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return trip_stream(spark, path, GREEN_SCHEMA, max_files_per_trigger)
