"""Receipts whose declared totals disagree with their own item list.

A list that was cut off, padded or delivered twice shows up as a difference
between what a receipt declares and what its items add up to. Every receipt
line of both exports is judged on its own; sums run inside the row, so no data
is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.casts import to_type
from feedwright.functions.json import computed_once, json_list
from feedwright.plans.extract import field_text
from feedwright.plans.loads import receipt_rows
from feedwright.plans.model import ITEM_LIST_PATH, RECEIPT_ITEMS
from feedwright.sources.feeds import ERECEIPTS, RECEIPTS, Feeds


def _item_values(name: str) -> Column:
    """The typed values of one item field over a receipt's list ``_items``."""
    kind = RECEIPT_ITEMS.field(name).type
    return F.transform("_items", lambda item: to_type(field_text(item, RECEIPT_ITEMS, name), kind))


def _total(values: str, kind: str) -> Column:
    """Sum of an array's non-null elements, 0 when there are none."""
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, v: (total + F.coalesce(v, F.lit(0))).cast(kind))


def _receipts_with_values(spark: SparkSession, feeds_dir: str, declared: str, item_field: str) -> DataFrame:
    """Receipt lines of both exports with the ``declared`` field and the item field's ``_values``."""
    feeds = Feeds(spark, feeds_dir)
    parts = []
    for feed in (RECEIPTS, ERECEIPTS):
        docs = computed_once(feeds.documents(feed), json_list(F.col("doc"), ITEM_LIST_PATH), "_items")
        docs = computed_once(docs, F.coalesce(_item_values(item_field), F.array()), "_values")
        rows = receipt_rows(docs, keep=("line_id", "_values"), only=["receipt_oid", declared])
        parts.append(rows.select(F.lit(feed).alias("feed"), "line_id", "receipt_oid", declared, "_values"))
    return reduce(DataFrame.unionByName, parts).withColumn("listed_items", F.size("_values").cast("bigint"))


def receipt_spend_mismatch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Receipts whose total spent differs from the exact sum of their items' final prices.

    Items without a price add nothing and are counted in ``unpriced_items``.
    Receipts without a total are not judged.
    """
    rows = (_receipts_with_values(spark, feeds_dir, "total_spent", "final_price")
            .withColumn("items_total", _total("_values", "decimal(20,2)")))
    return rows.filter(F.col("total_spent") != F.col("items_total")).select(
        "feed", "line_id", "receipt_oid", "total_spent", "items_total",
        (F.col("total_spent") - F.col("items_total")).cast("decimal(20,2)").alias("difference"), "listed_items",
        F.size(F.filter("_values", lambda v: v.isNull())).cast("bigint").alias("unpriced_items"))


def receipt_item_count_mismatch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Receipts whose declared item count is neither the number of their items nor the sum of quantities."""
    rows = (_receipts_with_values(spark, feeds_dir, "item_count", "quantity")
            .withColumn("listed_quantity", _total("_values", "bigint")))
    count = F.col("item_count")
    return (rows.filter((count != F.col("listed_items")) & (count != F.col("listed_quantity")))
            .select("feed", "line_id", "receipt_oid", "item_count", "listed_items", "listed_quantity",
                    (count - F.col("listed_items")).alias("missing_items")))
