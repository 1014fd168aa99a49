"""Comparing whole rows across a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Types whose equal values always hash alike; 0.0 and -0.0 are equal but differ.
_EXACT = (T.IntegralType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)


def equal_rows_together(frame: DataFrame) -> DataFrame:
    """Move equal rows to one partition, so that a grouping over every column needs no further shuffle.

    Trips seldom repeat. A grouping that starts where the rows are read would hold nearly all
    rows of a task in memory without making them fewer.
    """
    keys = [f"`{f.name}`" for f in frame.schema.fields if isinstance(f.dataType, _EXACT)]
    return frame.repartition(*keys) if keys else frame
