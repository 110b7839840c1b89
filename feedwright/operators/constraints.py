"""Pre-write checks: the constraints a relational target would enforce.

Parquet enforces none of them, so each check is a Spark job that returns the
violations, and a load writes only when all come back empty. Counting checks
(NOT NULL, widths) run as one aggregate over the batch; the unique check is a
partial aggregate per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedwright.functions.text import fold, trimmed_length


def _explode_counts(totals: DataFrame, entries: list[tuple[str, str]], value_cols: Sequence[str]) -> DataFrame:
    """Turn one row of ``<alias>`` totals into one row per entry."""
    rows = F.array(*[F.struct(F.lit(label).alias("column_name"),
                              *[F.col(f"{alias}_{v}").alias(v) for v in value_cols])
                     for label, alias in entries])
    return totals.select(F.inline(rows))


def null_violations(batch: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required column holding NULLs: ``column_name``, ``violations``."""
    if not required:
        return batch.sparkSession.createDataFrame([], "column_name string, violations bigint")
    totals = batch.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}_violations") for i, c in enumerate(required)])
    out = _explode_counts(totals, [(c, f"c{i}") for i, c in enumerate(required)], ["violations"])
    return out.filter(F.col("violations") > 0)


def length_violations(batch: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row per column with values longer than its width (trailing spaces not
    counted): ``column_name``, ``violations``, ``max_length``."""
    if not widths:
        return batch.sparkSession.createDataFrame(
            [], "column_name string, violations bigint, max_length int")
    aggs: list[Column] = []
    for i, (c, w) in enumerate(widths.items()):
        n = trimmed_length(c)
        aggs += [F.count_if(n > w).alias(f"c{i}_violations"),
                 F.max(F.when(n > w, n)).alias(f"c{i}_max_length")]
    out = _explode_counts(batch.agg(*aggs), [(c, f"c{i}") for i, c in enumerate(widths)],
                          ["violations", "max_length"])
    return out.filter(F.col("violations") > 0)


def unique_violations(batch: DataFrame, keys: Sequence[str], existing: DataFrame | None = None,
                      case_sensitive: bool = False, texts: bool = True) -> DataFrame:
    """Key values held by two or more rows of ``batch`` (plus ``existing`` rows,
    when given). NULLs are equal to each other, as in a unique index.

    Output: ``key_1``, ``key_2`` (the smallest original texts of up to two key
    columns, other types as text), ``rows``. With ``texts=False`` only ``rows``,
    for callers that count the violations: that takes one grouping instead of two.
    """
    def norm(df: DataFrame) -> DataFrame:
        cols = []
        for i, k in enumerate(keys):
            is_text = isinstance(df.schema[k].dataType, StringType)
            cols += [(fold(k, case_sensitive) if is_text else F.col(k)).alias(f"_k{i}"),
                     F.col(k).cast("string").alias(f"_o{i}")]
        return df.select(*cols)

    rows = norm(batch)
    if existing is not None:
        rows = rows.unionByName(norm(existing))
    n = len(keys)
    if not texts:
        return rows.groupBy(*[f"_k{i}" for i in range(n)]).agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)
    # Rows per spelling first (a hash aggregate); only spellings meet to pick the smallest.
    spelled = rows.groupBy(*[f"_k{i}" for i in range(n)], *[f"_o{i}" for i in range(n)]).count()
    grouped = (spelled.groupBy(*[f"_k{i}" for i in range(n)])
               .agg(*[F.min(f"_o{i}").alias(f"key_{i + 1}") for i in range(n)],
                    F.sum("count").alias("rows"))
               .filter(F.col("rows") > 1))
    if len(keys) == 1:
        grouped = grouped.withColumn("key_2", F.lit(None).cast("string"))
    return grouped.select("key_1", "key_2", "rows")


def missing_parents(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
                    case_sensitive: bool = False) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent row: an enforced reference."""
    pk = parent_key or key
    parents = (parent.select(fold(pk, case_sensitive).alias("_parent"))
               .filter(F.col("_parent").isNotNull()).distinct())
    return (child.filter(F.col(key).isNotNull())
            .join(parents, fold(key, case_sensitive) == F.col("_parent"), "left_anti"))
