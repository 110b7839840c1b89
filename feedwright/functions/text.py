"""Text comparison and key selection.

Feeds spell the same identifier in different ways (``ABC``, ``abc``, ``abc ``).
All grouping, joining, deduplication and uniqueness in this library compare text
through :func:`fold`, which ignores letter case and trailing spaces but keeps
leading spaces and accents. Results still show original text: each group shows
its smallest original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(text: Column | str, case_sensitive: bool = False) -> Column:
    """Comparison key: lower case without trailing spaces.

    With ``case_sensitive=True`` the text is compared character for character.
    """
    t = _col(text)
    return t if case_sensitive else F.lower(F.rtrim(t))


def trimmed_length(text: Column | str) -> Column:
    """Length in characters, not counting trailing spaces."""
    return F.length(F.rtrim(_col(text)))


def conditional_key(flag: Column | str, value: str, then: Column | str, otherwise: Column | str) -> Column:
    """``then`` where ``flag`` equals ``value`` (folded), else ``otherwise``.

    This is a choice, not a fallback: when the flag matches and ``then`` is NULL
    the result is NULL even if ``otherwise`` has a value.
    """
    return F.when(fold(flag) == fold(F.lit(value)), _col(then)).otherwise(_col(otherwise))
