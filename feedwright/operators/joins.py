"""Joins between feeds: unnesting, lookups, anti joins and reference checks.

Keys compare folded (case and trailing spaces ignored) unless
``case_sensitive`` is set, and NULL matches nothing. Parent sides are reduced
to their distinct keys before joining, so a lookup never multiplies child rows
through repeated parent keys. Join strategy is left to the optimizer: with
adaptive execution on, a parent side whose measured size is small enough is
broadcast, and a child partition made large by a hot key is split across
tasks. Child rows with a NULL key, which can match nothing, are spread over
all partitions by a content-derived salt rather than hashed to one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from feedwright.functions.text import fold
from feedwright.operators.checkpoints import ensure_checkpoint_dir


def unnest(df: DataFrame, array: Column, keep: Sequence[str], pos_name: str = "item_pos",
           value_name: str = "item") -> DataFrame:
    """One row per array element, with its 0-based position; rows whose array
    is NULL or empty give no rows (an inner lateral join)."""
    return df.select(*keep, F.posexplode(array).alias(pos_name, value_name))


def _keys(df: DataFrame, cols: Sequence[str], prefix: str, case_sensitive: bool) -> list[Column]:
    return [fold(df[c], case_sensitive).alias(f"{prefix}{i}") for i, c in enumerate(cols)]


def distinct_keys(parent: DataFrame, keys: Sequence[str], prefix: str = "_p",
                  case_sensitive: bool = False) -> DataFrame:
    """Distinct non-null comparison keys of ``parent``."""
    cols = _keys(parent, keys, prefix, case_sensitive)
    out = parent.select(*cols)
    for i in range(len(keys)):
        out = out.filter(F.col(f"{prefix}{i}").isNotNull())
    return out.distinct()


def _salted_join(child: DataFrame, child_keys: Sequence[str], parent_side: DataFrame, prefix: str,
                 case_sensitive: bool) -> tuple[DataFrame, DataFrame, Column, list[str]]:
    """Both sides with one struct join key: the folded keys plus a salt.

    The parent's salt is 0. A child row with a NULL key gets a salt taken from
    its content, every other child row 0. A NULL key matches nothing, so the
    salt changes no result; it only stops all such rows (often a large share
    of the child) from hashing to one shuffle partition. Returns the two
    sides, the join condition and the helper columns to drop afterwards.
    """
    n = len(child_keys)
    any_null = reduce(Column.__or__, [child[c].isNull() for c in child_keys])
    hashable = [child[f.name] for f in child.schema.fields if not isinstance(f.dataType, (MapType, VariantType))]
    salt = F.when(any_null, F.xxhash64(*hashable)).otherwise(F.lit(0).cast("bigint"))
    child_key, parent_key = f"{prefix}ckey", f"{prefix}pkey"
    salted = child.withColumn(child_key, F.struct(
        *[fold(child[c], case_sensitive).alias(f"k{i}") for i, c in enumerate(child_keys)], salt.alias("s")))
    keyed_parent = parent_side.withColumn(parent_key, F.struct(
        *[F.col(f"{prefix}{i}").alias(f"k{i}") for i in range(n)], F.lit(0).cast("bigint").alias("s")))
    return salted, keyed_parent, salted[child_key] == keyed_parent[parent_key], [child_key, parent_key]


def flag_matches(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
                 parent_keys: Sequence[str] | None = None, flag: str = "matched",
                 case_sensitive: bool = False) -> DataFrame:
    """Every child row once, with ``flag`` true when some parent row has equal
    keys (all non-null). Orphans are kept: this is how a declared but
    unenforced reference is audited."""
    prefix = f"_{flag}_"
    parent_side = distinct_keys(parent, parent_keys or child_keys, prefix, case_sensitive)
    parent_side = parent_side.withColumn(f"{prefix}hit", F.lit(True))
    salted, parent_side, on, helpers = _salted_join(child, child_keys, parent_side, prefix, case_sensitive)
    joined = salted.join(parent_side, on, "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"{prefix}hit"), F.lit(False))).drop(
        *helpers, *parent_side.columns)


def unmatched_rows(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
                   parent_keys: Sequence[str] | None = None, case_sensitive: bool = False) -> DataFrame:
    """Child rows with no parent row of equal keys; rows with a NULL key are
    always returned (NULL matches nothing)."""
    prefix = "_u_"
    parent_side = distinct_keys(parent, parent_keys or child_keys, prefix, case_sensitive)
    salted, parent_side, on, helpers = _salted_join(child, child_keys, parent_side, prefix, case_sensitive)
    return salted.join(parent_side, on, "left_anti").drop(*helpers)


def parent_keys_for_not_in(parent: DataFrame, parent_key: str,
                           case_sensitive: bool = False) -> tuple[DataFrame, bool, bool]:
    """What ``NOT IN`` needs from its parent, computed once: the distinct
    non-null comparison keys (as ``_p0``, checkpointed), whether the parent
    has no rows, and whether it holds a NULL key.

    The distinct keys, NULL included, answer both questions with a small
    aggregate, and the checkpoint keeps the anti join from recomputing the
    parent (often a parsed and deduplicated feed).
    """
    ensure_checkpoint_dir(parent.sparkSession)
    keys = parent.select(fold(parent_key, case_sensitive).alias("_p0")).distinct().checkpoint()
    facts = keys.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_p0").isNull()).alias("nulls")).first()
    return keys.filter(F.col("_p0").isNotNull()), facts["n"] == 0, facts["nulls"] > 0


def keys_not_in(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
                case_sensitive: bool = False) -> DataFrame:
    """Child rows whose key is ``NOT IN`` the parent's keys, with SQL's NULL rules.

    Rows with a NULL child key are not returned, unless the parent has no rows
    at all, in which case every child row is. A NULL among the parent keys makes
    the result empty. The parent's distinct keys are computed once; the rows go
    through an anti join (never a broadcast forced on a side of unknown size).
    """
    keys, empty, has_null = parent_keys_for_not_in(parent, parent_key or child_key, case_sensitive)
    if empty:
        return child
    if has_null:
        return child.limit(0)
    return unmatched_rows(child.filter(F.col(child_key).isNotNull()), keys, [child_key], ["_p0"],
                          case_sensitive)


def lookup(child: DataFrame, parent: DataFrame, child_keys: Sequence[str], parent_keys: Sequence[str],
           columns: Sequence[Column], case_sensitive: bool = False) -> DataFrame:
    """Left outer join of ``child`` to ``parent`` on equal keys, adding ``columns``
    (expressions over ``parent``). A child row matching several parent rows
    appears once per match; one matching none appears once with NULLs."""
    prefix = "_l_"
    right = parent.select(*_keys(parent, parent_keys, prefix, case_sensitive), *columns)
    for i in range(len(parent_keys)):
        right = right.filter(F.col(f"{prefix}{i}").isNotNull())
    salted, right, on, helpers = _salted_join(child, child_keys, right, prefix, case_sensitive)
    joined = salted.join(right, on, "left")
    return joined.drop(*helpers, *[f"{prefix}{i}" for i in range(len(parent_keys))])


def match_coverage(child: DataFrame, parent: DataFrame, key_sets: Sequence[Sequence[str]],
                   case_sensitive: bool = False, set_name: str = "key_set") -> DataFrame:
    """For each candidate key set, how many child rows match no parent row.

    The child is read once: each key set adds one flag through a left join to
    the parent's distinct keys, and a single aggregate counts them all.
    Output: ``key_set``, ``items``, ``unmatched``, ``unmatched_share``.
    """
    flagged = child
    for i, keys in enumerate(key_sets):
        flagged = flag_matches(flagged, parent, keys, keys, f"_m{i}", case_sensitive)
    totals = flagged.agg(F.count(F.lit(1)).alias("items"),
                         *[F.count_if(~F.col(f"_m{i}")).alias(f"_u{i}") for i in range(len(key_sets))])
    per_set = F.array(*[F.struct(F.lit(",".join(keys)).alias(set_name), F.col("items"),
                                 F.col(f"_u{i}").alias("unmatched"))
                        for i, keys in enumerate(key_sets)])
    return (totals.select(F.inline(per_set))
            .withColumn("unmatched_share", F.try_divide(F.col("unmatched").cast("double"), F.col("items"))))
