"""Epoch-millisecond dates as wall-clock timestamps.

Exports wrap dates as ``{"$date": <epoch milliseconds>}``. Two conversions exist:

* :func:`epoch_datetime` gives the true UTC instant as a ``TIMESTAMP_NTZ``.
* :func:`legacy_epoch_datetime` reproduces the day-based formula older loads
  used. It keeps the day but replaces the time of day with a few milliseconds
  derived from the day number, so loads that must match those older tables can
  still do so.

Both are plain arithmetic on Spark built-ins and do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch milliseconds of the first and last moment of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Exact integer division of a bigint by ``b > 0``, rounding toward negative infinity."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b).cast("bigint"))


def _in_range(ms: Column) -> Column:
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def _plus_millis(ms: Column) -> Column:
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))


def epoch_datetime(ms: Column | str) -> Column:
    """Epoch milliseconds (bigint) to the UTC wall-clock ``TIMESTAMP_NTZ``; NULL outside the years 1 to 9999."""
    return _plus_millis(_in_range(_col(ms)))


def legacy_day_offset_ms(ms: Column | str) -> Column:
    """Milliseconds after the epoch that the legacy formula yields for ``ms``.

    With ``d = floor(ms / 86400000)`` it is ``d`` days plus
    ``e = floor((floor((3d + 5) / 10) * 10 + 1) / 3)`` milliseconds.
    """
    m = _col(ms).cast("bigint")
    d = floor_div(m, MS_PER_DAY)
    e = floor_div(floor_div(d * 3 + 5, 10) * 10 + 1, 3)
    return d * MS_PER_DAY + e


def legacy_epoch_datetime(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp with the legacy day-based formula; NULL outside the years 1 to 9999."""
    return _plus_millis(legacy_day_offset_ms(_in_range(_col(ms))))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, for two ``TIMESTAMP_NTZ`` values."""
    return F.timestamp_diff("MILLISECOND", _col(earlier), _col(later))


def register_date_function(spark: SparkSession, name: str = "FN_CalculateDateTime") -> None:
    """Let SQL call the legacy date conversion by ``name`` for the rest of the session.

    The argument is epoch milliseconds, as a number or as text. NULL, text that is not a
    whole number, and dates outside the years 1 to 9999 give NULL.
    """
    floored = lambda n, by: f"(({n}) - pmod({n}, {by}L)) DIV {by}L"
    days = floored("try_cast(millis AS BIGINT)", MS_PER_DAY)
    extra = floored(f"{floored(f'3 * ({days}) + 5', 10)} * 10 + 1", 3)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(millis STRING) RETURNS TIMESTAMP_NTZ
        RETURN CASE WHEN try_cast(millis AS BIGINT) BETWEEN {FIRST_MS}L AND {LAST_MS}L THEN
            timestampadd(MILLISECOND, {extra}, timestampadd(DAY, {days}, TIMESTAMP_NTZ '1970-01-01 00:00:00')) END""")
