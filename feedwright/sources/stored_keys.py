"""Keys of stored rows, kept in buckets so that later batches are checked without moving them.

Each load that adds rows also writes their keys, divided by hash into a fixed number of buckets. A
batch is divided in the same way, so every bucket meets its counterpart where it lies: Spark reads
the stored keys but neither shuffles nor sorts out the stored rows themselves.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import fold
from feedwright.sources.store import TableStore, new_folder

# All keys of a store are written with the same number of buckets.
BUCKETS = 32


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """``key`` (folded, never NULL), its smallest original text ``shown`` and its number of ``rows``."""
    spelled = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    return spelled.groupBy(fold(key).alias("key")).agg(F.min(key).alias("shown"), F.sum("count").alias("rows"))


def _name(path: str) -> str:
    return f"stored_keys_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


def write_keys(store: TableStore, table: str, rows: DataFrame, key: str) -> str:
    """Write the keys of ``rows`` as an unpublished version of ``table``; return its folder."""
    path = new_folder(f"{store.root}/{table}")
    (key_counts(rows, key).repartition(BUCKETS, "key").write.bucketBy(BUCKETS, "key").sortBy("key")
     .option("path", path).saveAsTable(_name(path)))
    return path


def stored_matches(store: TableStore, table: str, keys: DataFrame) -> DataFrame:
    """``key``, ``shown`` and ``rows`` of the stored keys that are among ``keys``, one row for each version that holds the key."""
    spark = store.spark
    keys = keys.select("key").repartition(BUCKETS, "key")
    found = [spark.createDataFrame([], "key string, shown string, rows long")]
    for path in store.versions(table) or []:
        # Another session may have written the files; its catalogue need not be this one.
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {_name(path)} (key STRING, shown STRING, rows BIGINT) USING parquet
                      CLUSTERED BY (key) SORTED BY (key) INTO {BUCKETS} BUCKETS LOCATION '{path}'""")
        found.append(spark.table(_name(path)).join(keys, "key").select("key", "shown", "rows"))
    return reduce(DataFrame.unionByName, found)
