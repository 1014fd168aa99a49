"""Reading raw trip files under a declared schema.

Monthly trip files are not always written with the same physical types: an id
stored as 32-bit in one month and 64-bit in the next, or a passenger count
stored as an integer in some months and a double in others.  Spark's Parquet
reader refuses an integer column read as a double, and reads a column that a
file lacks as NULL.  So the footers are compared with the declared schema
before any row is read: files of one physical layout are read together, cast
to the declared types where no value can change, and the groups are unioned.
Anything else fails.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.schemas import GREEN_SCHEMA, YELLOW_SCHEMA


class SchemaDriftError(ValueError):
    """A file has a column that cannot be read losslessly as its declared type, or lacks one."""


# File names read from a trip folder.
PARQUET_FILES = "*.parquet"

# Types whose every value the declared type holds exactly; 64-bit integers are checked as they are read.
_WIDENS = {T.IntegerType: (T.ByteType, T.ShortType),
           T.LongType: (T.ByteType, T.ShortType, T.IntegerType),
           T.DoubleType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType)}
_LARGEST_EXACT = 2**53

# Part files of one Spark write carry its id and share one layout.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
_FOOTER_THREADS = 16


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _files_by_layout(spark: SparkSession, uris: Iterable[str]) -> dict[T.StructType, list[str]]:
    """Files grouped by the schema in their footers; one footer is opened per file or Spark write."""
    writes: dict[str, list[str]] = {}
    for uri in uris:
        found = _WRITE_ID.search(uri)
        writes.setdefault(found[1] if found else uri, []).append(unquote(uri))
    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        layouts = pool.map(lambda files: spark.read.parquet(files[0]).schema, writes.values())
        groups: dict[T.StructType, list[str]] = {}
        for layout, files in zip(layouts, writes.values(), strict=True):
            groups.setdefault(layout, []).extend(files)
    return groups


def _as_declared(field: T.StructField, layout: T.StructType, example: str) -> Column:
    """The column of ``layout`` that holds ``field``, cast to its declared type."""
    found = next((f for f in layout.fields if f.name.lower() == field.name.lower()), None)
    if found is None:
        raise SchemaDriftError(f"column {field.name} missing from {example}")
    column, stored, declared = F.col(f"`{found.name}`"), found.dataType, field.dataType
    if stored == declared:
        return column.alias(field.name)
    if not isinstance(stored, _WIDENS.get(type(declared), ())):
        raise SchemaDriftError(f"column {field.name} is stored as {stored.simpleString()} in {example} "
                               f"and cannot be read as {declared.simpleString()}")
    cast = column.cast(declared)
    if isinstance(stored, T.LongType):
        too_large = F.raise_error(F.lit(f"column {field.name} has a value too large for a double"))
        cast = F.when(~column.between(-_LARGEST_EXACT, _LARGEST_EXACT), too_large).otherwise(cast)
    return cast.alias(field.name)


def read_trips(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType,
               recursive: bool = False) -> DataFrame:
    """Read Parquet trip files as one table of declared types, whatever types each file stores.

    ``paths`` are files or directories; in a directory only ``*.parquet`` files
    are read (other files, such as notes or checksums, are ignored), and
    ``recursive=True`` also descends into sub-folders such as ``<fleet>/<year>/``.
    A declared column that a file lacks or that does not widen losslessly raises
    ``SchemaDriftError`` before any row is read.  Further columns are ignored.
    """
    def reader() -> DataFrameReader:
        return (spark.read.option("pathGlobFilter", PARQUET_FILES)
                .option("recursiveFileLookup", str(recursive).lower()))

    declared = reader().schema(schema).parquet(*_paths(paths))
    groups = [(files, layout, [_as_declared(field, layout, files[0]) for field in schema.fields])
              for layout, files in _files_by_layout(spark, declared.inputFiles()).items()]
    types = {field.name: field.dataType for field in schema.fields}
    if all(types.items() <= {f.name: f.dataType for f in layout.fields}.items() for _, layout, _ in groups):
        return declared
    return reduce(DataFrame.unionByName,
                  (spark.read.schema(layout).parquet(*files).select(columns) for files, layout, columns in groups))


def read_yellow_trips(spark: SparkSession, paths: str | Iterable[str],
                      recursive: bool = False) -> DataFrame:
    """Raw street-hail fleet trips with their declared types."""
    return read_trips(spark, paths, YELLOW_SCHEMA, recursive)


def read_green_trips(spark: SparkSession, paths: str | Iterable[str],
                     recursive: bool = False) -> DataFrame:
    """Raw outer-area fleet trips with their declared types."""
    return read_trips(spark, paths, GREEN_SCHEMA, recursive)
