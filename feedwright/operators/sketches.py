"""Bounded-memory summaries: frequent keys (Misra-Gries).

Each task keeps at most ``counters`` key counters for its partition, folding
in one Arrow batch at a time; Spark then adds the per-task summaries up by key
(a partial aggregate) and compares them with the total count. A summary with
``k`` counters undercounts any key by at most ``N / (k + 1)``, where ``N`` is
the number of rows, and the undercounts of separate partitions add up to no
more than that bound, so the merged estimate keeps the same guarantee.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The summary runs in Python workers; ship this module's code with the task
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], key: str, counters: int) -> Iterator[pd.DataFrame]:
    summary = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        total += len(batch)
        summary = pd.concat([summary, batch[key].value_counts()]).groupby(level=0).sum()
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    keys = [str(k) for k in summary.index] + [None]
    yield pd.DataFrame({key: keys, "_n": list(summary.astype("int64")) + [total]})


def heavy_hitters(df: DataFrame, key: str, share: float, count_name: str = "approx_rows",
                  counters: int | None = None) -> DataFrame:
    """Keys on at least ``share`` of the rows of ``df`` (``key`` must be non-null text).

    Every key on at least ``share * N`` rows is returned, and none on fewer than
    ``share * N - 2N/(k + 1)``. ``count_name`` estimates each key's row count to
    within ``N / (2(k + 1))``. The default ``k`` keeps that error at a twentieth
    of ``share * N``.
    """
    k = counters or int(math.ceil(20 / share))
    summaries = df.select(key).mapInPandas(lambda it: _misra_gries(it, key, k), f"{key} string, _n bigint")
    merged = summaries.groupBy(key).agg(F.sum("_n").alias("_n"))
    total = merged.filter(F.col(key).isNull()).select(F.col("_n").alias("_total"), F.lit(1).alias("_one"))
    bound = F.col("_total") / F.lit(k + 1)
    # ``total`` is one row, so broadcasting it is safe whatever the data size.
    return (merged.filter(F.col(key).isNotNull()).withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .filter(F.col("_n") >= F.lit(share) * F.col("_total") - bound)
            .select(key, F.round(F.col("_n") + bound / 2).cast("bigint").alias(count_name)))
