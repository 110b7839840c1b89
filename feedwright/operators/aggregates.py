"""Business aggregates over typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import fold


def average_by_status(df: DataFrame, status: str, value: str, statuses: Sequence[str]) -> DataFrame:
    """Mean of ``value`` per status in ``statuses``, compared folded.

    One row per listed status, in that order: ``status`` and ``avg_spend``, the
    mean over rows with a non-null value, or 0 when there are none. Spark's
    decimal average keeps the exact sum and rounds half up to six places.
    All statuses are computed in one aggregate, with no join.
    """
    folded = fold(status)
    means = [F.avg(F.when(folded == fold(F.lit(s)), F.col(value))).alias(f"_m{i}") for i, s in enumerate(statuses)]
    rows = F.array(*[F.struct(F.lit(s).alias("status"), F.col(f"_m{i}").alias("avg_spend"))
                     for i, s in enumerate(statuses)])
    answer = df.agg(*means).select(F.inline(rows))
    return answer.select("status", F.coalesce(F.col("avg_spend"), F.lit(0)).cast("decimal(14,6)").alias("avg_spend"))
