"""Parsing of the zone lookup key, which is stored as hand-typed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is an optionally signed run of decimal digits once surrounding spaces are removed.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def zone_key(text: Column) -> Column:
    """Read a lookup key as a bigint.

    Surrounding spaces are trimmed and leading zeros are allowed, so ``' 12 '``
    and ``'045'`` read as 12 and 45.  Anything else that is not a plain
    integer, such as ``'1.0'`` or ``'x'``, and integers that overflow a bigint
    give NULL, so they join to nothing instead of raising under ANSI mode.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))
