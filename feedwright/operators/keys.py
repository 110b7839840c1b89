"""Key audits: frequencies, duplicates, deduplication and candidate keys.

Text compares through :func:`feedwright.functions.text.fold` (case and trailing
spaces ignored), NULL is a group value of its own, and each group shows its
smallest original text. Every audit is a ``groupBy`` with map-side partial
aggregation, so a key that holds a large share of the rows costs no more than
any other: no window or collect ever gathers a group into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedwright.functions.text import fold


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def comparison_keys(df: DataFrame, columns: Sequence[str], case_sensitive: bool = False) -> list[Column]:
    """One comparison key per column: folded text, other types as they are."""
    return [fold(c, case_sensitive) if _is_text(df, c) else F.col(c) for c in columns]


def key_frequency(df: DataFrame, keys: Sequence[str], count_name: str = "lines",
                  case_sensitive: bool = False) -> DataFrame:
    """Rows per key value: the smallest original text of each key column and a count.

    Rows are first counted per original spelling, a hash aggregate that
    combines repeated rows before any shuffle; only the distinct spellings then
    meet to pick the smallest one, which Spark does by sorting (a minimum of
    text cannot be kept in a hash aggregate's buffer).
    """
    spelled = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    cmp = [k.alias(f"_k{i}") for i, k in enumerate(comparison_keys(spelled, keys, case_sensitive))]
    return (spelled.groupBy(*cmp)
            .agg(*[F.min(c).alias(c) for c in keys], F.sum("_n").alias(count_name))
            .select(*keys, count_name))


def order_by_frequency(df: DataFrame, keys: Sequence[str], count_name: str = "lines") -> DataFrame:
    """Fewest first, so repeated keys come last; ties by key, NULL first."""
    return df.orderBy(F.col(count_name).asc(), *[F.col(k).asc_nulls_first() for k in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "lines",
                   case_sensitive: bool = False) -> DataFrame:
    """Key values held by more than one row."""
    return key_frequency(df, keys, count_name, case_sensitive).filter(F.col(count_name) > 1)


def distinct_rows(df: DataFrame, columns: Sequence[str], sums: Mapping[str, Column] | None = None,
                  case_sensitive: bool = False) -> DataFrame:
    """Rows equal in ``columns`` become one row: the group's smallest member,
    comparing original values column by column.

    ``sums`` maps output names to values summed over each group's members (for
    example ``F.lit(1)`` for the number of lines behind the row).

    Identical rows are first combined by a hash aggregate over the original
    values, before any shuffle; only the distinct spellings of a group then
    meet to pick the smallest, which Spark does by sorting.
    """
    sums = dict(sums or {})
    spelled = df.groupBy(*columns).agg(*[F.sum(v).alias(n) for n, v in sums.items()])
    cmp = [k.alias(f"_k{i}") for i, k in enumerate(comparison_keys(spelled, columns, case_sensitive))]
    return (spelled.groupBy(*cmp)
            .agg(F.min(F.struct(*columns)).alias("_keep"), *[F.sum(n).alias(n) for n in sums])
            .select("_keep.*", *sums))


def dedup_safety(rows: DataFrame, id_column: str, lines_column: str = "lines",
                 valid_name: str = "valid_lines") -> DataFrame:
    """Whether deduplicating by whole rows leaves one row per id.

    ``rows`` are the deduplicated rows, each with the number of input lines
    behind it in ``lines_column``. One output row: the input line count,
    distinct ids (NULL counts as one id), distinct rows, redundant rows, ids held
    by two or more rows, and ``safe`` when no id is.
    """
    per_id = (rows.groupBy(fold(id_column).alias("_id"))
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum(lines_column).alias("_lines")))
    return (per_id.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias(valid_name),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_rows") > 1).alias("conflicting_ids"))
        .select(valid_name, "distinct_ids", "distinct_rows",
                (F.col(valid_name) - F.col("distinct_rows")).alias("redundant_rows"),
                "conflicting_ids", (F.col("conflicting_ids") == 0).alias("safe")))


def candidate_keys(df: DataFrame, key_sets: Sequence[Sequence[str]], case_sensitive: bool = False) -> DataFrame:
    """For each column set: row count, distinct key values (NULL is a value) and
    whether the set identifies rows uniquely. ``key_name`` joins the columns with commas."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, keys in enumerate(key_sets):
        aggs.append(F.count_distinct(F.struct(*comparison_keys(df, keys, case_sensitive))).alias(f"_d{i}"))
    per_key = F.array(*[F.struct(F.lit(",".join(keys)).alias("key_name"), F.col("rows"),
                                 F.col(f"_d{i}").alias("distinct_keys"))
                        for i, keys in enumerate(key_sets)])
    return (df.agg(*aggs).select(F.inline(per_key))
            .withColumn("is_unique", F.col("rows") == F.col("distinct_keys")))


def rows_sharing_key(df: DataFrame, key: str, case_sensitive: bool = False) -> DataFrame:
    """Rows whose non-null ``key`` (folded) is held by at least two rows.

    Counting is a partial aggregate and the filter a semi join, so a key held
    by many rows is split across tasks by adaptive execution rather than
    gathered into one.
    """
    k = fold(key, case_sensitive) if _is_text(df, key) else F.col(key)
    shared = (df.filter(F.col(key).isNotNull()).groupBy(k.alias("_shared"))
              .count().filter(F.col("count") > 1).select("_shared"))
    return df.join(shared, k == F.col("_shared"), "left_semi")


def rows_with_keys(df: DataFrame, key: str, values: Sequence[str], case_sensitive: bool = False) -> DataFrame:
    """Rows whose ``key`` equals one of ``values``, compared folded."""
    wanted = [fold(F.lit(v), case_sensitive) for v in values]
    return df.filter(fold(key, case_sensitive).isin(*wanted))
