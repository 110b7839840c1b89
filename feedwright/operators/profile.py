"""Completeness profiles: how many rows lack given columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_missing(columns: Sequence[str]) -> Column:
    """True where every one of ``columns`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def rows_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where all of ``columns`` are NULL."""
    return df.filter(all_missing(columns))


def missing_profile(df: DataFrame, measures: Mapping[str, Sequence[str]], total_name: str = "rows") -> DataFrame:
    """One row: the row count, then for each measure the rows lacking all its
    columns, then each count's share of the rows (NULL when there are none).
    One aggregate computes everything."""
    counts = [F.count_if(all_missing(cols)).alias(name) for name, cols in measures.items()]
    totals = df.agg(F.count(F.lit(1)).alias(total_name), *counts)
    shares = [F.try_divide(F.col(name).cast("double"), F.col(total_name)).alias(f"{name}_share")
              for name in measures]
    return totals.select(total_name, *measures, *shares)
