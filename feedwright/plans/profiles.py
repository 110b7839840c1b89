"""What the exports contain: the columns that identify their rows, and every field found in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType

from feedwright.functions.json import path_keys
from feedwright.operators.inventory import field_inventory
from feedwright.operators.minimal_keys import minimal_keys
from feedwright.plans.extract import convert, raw_fields
from feedwright.plans.loads import concurrently
from feedwright.plans.model import ITEM_LIST_PATH, RECEIPT_ITEMS, SPECS
from feedwright.sources.feeds import FEEDS, Feeds


def discovered_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the rows of users, brands and receipts, and whether the table declares it as unique."""
    feeds = Feeds(spark, feeds_dir)

    def found(table: str) -> list[tuple[str, ...]]:
        spec = SPECS[table]
        return minimal_keys(convert(raw_fields(feeds.documents(table), spec, keep=[]), spec, count_errors=False), spec.columns)

    keys = concurrently({table: lambda table=table: found(table) for table in FEEDS})
    rows = [(table, ",".join(key), len(key), key in SPECS[table].unique_keys) for table in FEEDS for key in keys[table]]
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count int, is_declared boolean")


def _json_type(data_type: DataType) -> str:
    """The type in which an export should send values of a column; dates come as numbers."""
    return "string" if isinstance(data_type, StringType) else "boolean" if isinstance(data_type, BooleanType) else "number"


def mapped_paths() -> list[tuple[str, str, str, str]]:
    """Feed, path, column and expected type of every field that the loads read; items may come as a list or alone."""
    name = lambda path: ".".join(path_keys(path))
    paths = [(feed, name(f.path), f.name, _json_type(f.type)) for feed in FEEDS for f in SPECS[feed].fields]
    return paths + [("receipts", f"{name(ITEM_LIST_PATH)}{passed}.{name(f.path)}", f.name, _json_type(f.type))
                    for f in RECEIPT_ITEMS.fields if f.path for passed in ("[]", "")]


def feed_field_inventory(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every field in the exports by type, with the table column that reads it, if any, and whether the type suits that column."""
    feeds = Feeds(spark, feeds_dir)
    found = reduce(DataFrame.unionByName, concurrently({feed: lambda feed=feed: field_inventory(feeds.documents(feed), by=("feed",)) for feed in FEEDS}).values())
    columns = spark.createDataFrame(mapped_paths(), "feed string, path string, column_name string, expected string")
    fits = F.when(F.col("type") != "null", F.col("type") == F.col("expected"))
    return found.join(F.broadcast(columns), ["feed", "path"], "left").select(
        "feed", "path", "type", "value_count", "line_count", "column_name", fits.alias("type_fits"))
