"""Discovery of all smallest column sets that identify a table's rows.

A set of columns is no key when two different rows agree on it; then every key must hold a column
in which these two rows differ. The search keeps the smallest sets that satisfy all the
differences seen so far, and asks Spark whether each is a key of the whole table. For a set that
is not, Spark returns pairs of rows that agree on it, and their differences refine the search.
It ends when every remaining set has been confirmed, so the answer is complete and exact, while
only sets that could still be keys are ever tested and only a few pairs reach the driver.

Rows and values compare by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.operators.keys import comparison_keys

# Column sets tested in one job, and pairs of rows that each of them may return.
SETS_PER_JOB, PAIRS = 32, 50


def narrowed(keys: Iterable[int], difference: int) -> set[int]:
    """The smallest sets that hold a column of ``difference`` too, given those that satisfied all earlier ones.

    Sets are whole numbers with a bit for each column.
    """
    fit = {key for key in keys if key & difference}
    columns = [1 << i for i in range(difference.bit_length()) if difference >> i & 1]
    grown = {key | column for key in keys if not key & difference for column in columns}
    return fit | {key for key in grown if not any(key & other == other for other in fit)}


def _members(key: int) -> list[int]:
    return [i for i in range(key.bit_length()) if key >> i & 1]


def _disagreements(rows: DataFrame, width: int, sets: Sequence[int]) -> dict[int, set[int]]:
    """For each of ``sets`` that is no key: columns in which some rows differ that agree on the set."""
    value = lambda i: F.col("values")[i]
    agreed = rows.select("row", F.posexplode(F.array(*(F.xxhash64(F.lit(n), *map(value, _members(key))) for n, key in enumerate(sets)))).alias("set", "at"))
    pairs = (agreed.groupBy("set", "at").agg(F.min("row").alias("a"), F.max("row").alias("b")).filter("a != b")
             .groupBy("set", F.pmod("at", F.lit(PAIRS)).alias("slot")).agg(F.min(F.struct("a", "b")).alias("p")).select("set", "p.*"))
    # At most PAIRS pairs for each set.
    differs: Column = sum((F.when(F.col("_a")[i] != F.col("_b")[i], F.lit(1 << i)).otherwise(F.lit(0)) for i in range(width)), F.lit(0).cast("long"))
    found: dict[int, set[int]] = {}
    for r in _with_values(pairs.checkpoint(), rows).select("set", differs.alias("d")).distinct().collect():
        found.setdefault(sets[r["set"]], set()).add(r["d"])
    return found


def _with_values(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The few ``pairs`` with the values ``_a`` and ``_b`` of their rows. The pairs are sent to the rows:
    left to its estimates, Spark may send out the whole table, through the driver's memory."""
    for side in "ab":
        pairs = rows.select(F.col("row").alias(side), F.col("values").alias(f"_{side}")).join(F.broadcast(pairs), side)
    return pairs


def minimal_keys(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, ...]]:
    """All smallest subsets of ``columns`` (at most 62) on which no two different rows of ``df`` agree.

    Texts compare ignoring case and trailing spaces, NULL equals NULL, and equal rows count as one.
    Fewer than two different rows have no key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = [F.xxhash64(F.isnull(c), key) for c, key in zip(columns, comparison_keys(df, columns), strict=True)]
    rows = df.select(F.array(*values).alias("values")).select(F.xxhash64("values").alias("row"), "values").dropDuplicates(["row"]).checkpoint()
    keys, confirmed = {0}, set()
    while open_ := sorted(keys - confirmed)[:SETS_PER_JOB]:
        found = _disagreements(rows, len(columns), open_)
        confirmed |= set(open_) - set(found)
        for difference in sorted(set().union(*found.values()), key=int.bit_count):
            keys = narrowed(keys, difference)
    return sorted((tuple(columns[i] for i in _members(key)) for key in keys if key), key=lambda key: (len(key), key))
