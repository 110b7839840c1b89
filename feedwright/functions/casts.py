"""Typed conversions of extracted JSON text, and the test for a failed conversion.

A load reads every field as text and converts afterwards, because exports send
numbers and booleans both quoted and bare. A conversion that fails gives NULL;
:func:`cast_failed` tells such a NULL apart from a value that was absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, IntegerType, LongType, TimestampNTZType

from feedwright.functions.dates import epoch_datetime, legacy_epoch_datetime


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_boolean(text: Column | str) -> Column:
    """``true`` or ``false`` in any letter case; anything else gives NULL."""
    folded = F.lower(_col(text))
    return F.when(folded == "true", F.lit(True)).when(folded == "false", F.lit(False))


def to_type(text: Column | str, data_type: DataType, dates: str = "exact") -> Column:
    """Convert text to ``data_type``, NULL when it does not convert.

    Integers need a whole number in range, decimals a number that fits the
    precision (rounded half up to the scale), booleans ``true``/``false``.
    Timestamps read the text as epoch milliseconds, converted the ``exact`` way
    or the ``legacy`` day-based way (see :mod:`feedwright.functions.dates`).
    """
    t = _col(text)
    if isinstance(data_type, BooleanType):
        return to_boolean(t)
    if isinstance(data_type, TimestampNTZType):
        ms = t.try_cast("bigint")
        return legacy_epoch_datetime(ms) if dates == "legacy" else epoch_datetime(ms)
    if isinstance(data_type, (IntegerType, LongType, DecimalType)):
        return t.try_cast(data_type)
    return t.cast(data_type)


def cast_failed(text: Column | str, typed: Column) -> Column:
    """True when the text was present but its conversion gave NULL."""
    return _col(text).isNotNull() & typed.isNull()
