"""The pre-write checks of the four loads, as reports a person can read.

The batches are what the loads would write: users and brands after
deduplication, receipts and items one row per valid line or element, values
after conversion. Failed conversions are listed from the lines before
deduplication, since each line is a separate mistake in the export.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans import sql_fragments as sql
from feedwright.operators.constraints import length_violations, missing_parents, null_violations, unique_violations
from feedwright.plans.extract import cast_failure_rows, raw_fields, receipt_items_raw
from feedwright.plans.loads import brand_rows, check_all, check_report, item_rows, receipt_rows, stage_all, user_rows
from feedwright.plans.model import BRANDS, LOAD_ORDER, RECEIPT_ITEMS, RECEIPTS, SPECS, USERS
from feedwright.sources.feeds import BRANDS as BRAND_FEED
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import USERS as USER_FEED
from feedwright.sources.feeds import Feeds
from feedwright.sources.store import TableStore

# Receipts that arrived before this instant count as stored when items are checked.
STORED_RECEIPTS_BEFORE = datetime(2021, 3, 1, tzinfo=timezone.utc)


def batches(feeds: Feeds) -> dict[str, DataFrame]:
    """The four load batches, unkeyed and unwritten."""
    receipt_docs = feeds.documents(RECEIPT_FEED)
    return {
        "users": user_rows(feeds.documents(USER_FEED)),
        "brands": brand_rows(feeds.documents(BRAND_FEED)),
        "receipts": receipt_rows(receipt_docs),
        "receipt_items": item_rows(receipt_docs),
    }


def _per_table(parts: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(t).alias("table_name"), *df.columns) for t, df in parts.items()])


def cast_failures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every present value that does not convert to its column type."""
    feeds = Feeds(spark, feeds_dir)
    receipt_docs = feeds.documents(RECEIPT_FEED)
    keep = ["line_id", "item_pos"]
    raws = {
        "users": raw_fields(feeds.documents(USER_FEED), USERS).withColumn("item_pos", F.lit(None).cast("int")),
        "brands": raw_fields(feeds.documents(BRAND_FEED), BRANDS).withColumn("item_pos", F.lit(None).cast("int")),
        "receipts": raw_fields(receipt_docs, RECEIPTS).withColumn("item_pos", F.lit(None).cast("int")),
        "receipt_items": receipt_items_raw(receipt_docs),
    }
    return _per_table({t: cast_failure_rows(raw, SPECS[t], keep) for t, raw in raws.items()})


def null_violations_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows breaking each NOT NULL rule, per table and column."""
    parts = batches(Feeds(spark, feeds_dir))
    return _per_table({t: null_violations(df, SPECS[t].required) for t, df in parts.items()})


def length_violations_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Values longer than their column's declared width, per table and column."""
    parts = batches(Feeds(spark, feeds_dir))
    return _per_table({t: length_violations(df, SPECS[t].widths) for t, df in parts.items()})


def unique_violations_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Key values held by two or more rows of a batch, for every unique key."""
    parts = batches(Feeds(spark, feeds_dir))
    found = []
    for t in LOAD_ORDER:
        for keys in SPECS[t].unique_keys:
            found.append(unique_violations(parts[t], keys).select(
                F.lit(t).alias("table_name"), F.lit(",".join(keys)).alias("key_name"), "key_1", "key_2", "rows"))
    return reduce(DataFrame.unionByName, found)


def item_receipt_orphans(spark: SparkSession, feeds_dir: str,
                         stored_before: datetime = STORED_RECEIPTS_BEFORE) -> DataFrame:
    """Items whose receipt is not among the stored receipts (those arrived before ``stored_before``)."""
    feeds = Feeds(spark, feeds_dir)
    docs = feeds.documents(RECEIPT_FEED)
    stored = receipt_rows(docs.filter(F.col("arrived_at") < F.lit(stored_before)))
    orphans = missing_parents(item_rows(docs), stored, "receipt_oid")
    return orphans.select("line_id", "receipt_oid", "item_pos")


def load_check_report(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """All pre-write checks of the four loads: one row per table and rule.

    The batches are staged (written unpublished) once, and every check reads
    the staged Parquet, so the feeds are parsed once.
    """
    store = store or TableStore.default(spark, "checks")
    return check_report(spark, check_all(stage_all(store, Feeds(spark, feeds_dir))))


# Reference SQL (DuckDB) restating each check over the line tables, for tests.

# Required columns and declared widths of the four tables, as the checks state them.
_REQUIRED = {
    "users": ["user_oid", "is_active", "created_at", "role"],
    "brands": ["brand_oid", "name", "barcode", "cpg_oid", "cpg_ref"],
    "receipts": ["receipt_oid", "created_at", "scanned_at", "modified_at", "status", "user_oid"],
    "receipt_items": ["receipt_oid"],
}
_WIDTHS = {
    "users": {"user_oid": 30, "role": 20, "signup_source": 20, "state": 10},
    "brands": {"brand_oid": 30, "name": 100, "barcode": 20, "brand_code": 100, "category": 50,
               "category_code": 30, "cpg_oid": 30, "cpg_ref": 10},
    "receipts": {"receipt_oid": 30, "bonus_points_reason": 500, "status": 10, "user_oid": 30},
    "receipt_items": {"barcode": 20, "brand_code": 100},
}
_UNIQUE = {"users": [["user_oid"]], "brands": [["brand_oid"], ["barcode", "brand_code"]],
           "receipts": [["receipt_oid"]], "receipt_items": [["receipt_oid", "item_pos"]]}
_SOURCE = {"users": "users", "brands": "brands", "receipts": "receipts", "receipt_items": "items"}
_ALL_BATCHES = (sql.USERS, sql.BRANDS, sql.RECEIPTS, sql.ITEMS)

NULL_VIOLATIONS_SQL = sql.with_ctes(*_ALL_BATCHES) + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations "
    f"FROM {_SOURCE[t]}" for t, cols in _REQUIRED.items() for c in cols) + ") WHERE violations > 0\n"

LENGTH_VIOLATIONS_SQL = sql.with_ctes(*_ALL_BATCHES) + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length(rtrim({c})) > {w}) AS violations, "
    f"CAST(max(length(rtrim({c}))) FILTER (WHERE length(rtrim({c})) > {w}) AS INTEGER) AS max_length FROM {_SOURCE[t]}"
    for t, widths in _WIDTHS.items() for c, w in widths.items()) + ") WHERE violations > 0\n"


def _unique_sql(table: str, keys: list[str]) -> str:
    def key_text(k: str) -> str:
        return f"min({k})" if k != "item_pos" else "min(CAST(item_pos AS VARCHAR))"
    groups = ", ".join(sql.fold(k) if k != "item_pos" else k for k in keys)
    second = key_text(keys[1]) if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_name, {key_text(keys[0])} AS key_1, "
            f"{second} AS key_2, count(*) AS rows FROM {_SOURCE[table]} GROUP BY {groups} HAVING count(*) > 1")


UNIQUE_VIOLATIONS_SQL = sql.with_ctes(*_ALL_BATCHES) + "\nUNION ALL ".join(
    _unique_sql(t, keys) for t, key_sets in _UNIQUE.items() for keys in key_sets) + "\n"

ITEM_RECEIPT_ORPHANS_SQL = sql.with_ctes(sql.RECEIPTS, sql.ITEMS) + f"""
SELECT line_id, receipt_oid, item_pos FROM items
WHERE receipt_oid IS NOT NULL AND {sql.fold('receipt_oid')} NOT IN (
  SELECT {sql.fold('receipt_oid')} FROM receipts
  WHERE arrived_at < TIMESTAMPTZ '2021-03-01 00:00:00+00' AND receipt_oid IS NOT NULL)
"""

# Typed fields whose text must convert, per table: (column, path, kind).
_MONEY, _POINTS = ("decimal", 10, 2), ("decimal", 10, 4)
_CAST_FIELDS = {
    "users": [("is_active", "$.active", ("boolean",))],
    "brands": [("is_top_brand", "$.topBrand", ("boolean",))],
    "receipts": [("bonus_points", "$.bonusPointsEarned", ("int",)),
                 ("created_at", '$.createDate."$date"', ("bigint",)),
                 ("scanned_at", '$.dateScanned."$date"', ("bigint",)),
                 ("finished_at", '$.finishedDate."$date"', ("bigint",)),
                 ("modified_at", '$.modifyDate."$date"', ("bigint",)),
                 ("points_awarded_at", '$.pointsAwardedDate."$date"', ("bigint",)),
                 ("purchased_at", '$.purchaseDate."$date"', ("bigint",)),
                 ("points_earned", "$.pointsEarned", _POINTS),
                 ("item_count", "$.purchasedItemCount", ("int",)),
                 ("total_spent", "$.totalSpent", _MONEY)],
    "receipt_items": [("discounted_price", "$.discountedItemPrice", _MONEY),
                      ("final_price", "$.finalPrice", _MONEY),
                      ("item_price", "$.itemPrice", _MONEY),
                      ("needs_review", "$.needsFetchReview", ("boolean",)),
                      ("partner_item_id", "$.partnerItemId", ("int",)),
                      ("quantity", "$.quantityPurchased", ("int",)),
                      ("prevent_gap_points", "$.preventTargetGapPoints", ("boolean",)),
                      ("flagged_new_item", "$.userFlaggedNewItem", ("boolean",)),
                      ("flagged_price", "$.userFlaggedPrice", _MONEY),
                      ("flagged_quantity", "$.userFlaggedQuantity", ("int",))],
}
_CAST_SOURCES = {
    "users": ("(SELECT * FROM staged_users WHERE is_valid)", "doc", "CAST(NULL AS INTEGER)", True),
    "brands": ("(SELECT * FROM staged_brands WHERE is_valid)", "doc", "CAST(NULL AS INTEGER)", True),
    "receipts": ("(SELECT * FROM staged_receipts WHERE is_valid)", "doc", "CAST(NULL AS INTEGER)", True),
    "receipt_items": ("item_elements", "item", "CAST(item_pos AS INTEGER)", False),
}


def _converted(text: str, kind: tuple) -> str:
    if kind[0] == "boolean":
        return sql.boolean(text)
    if kind[0] == "decimal":
        return sql.decimal(text, kind[1], kind[2])
    return sql.whole(text, "INTEGER" if kind[0] == "int" else "BIGINT")


def _cast_sql(table: str) -> str:
    source, doc, pos, cap = _CAST_SOURCES[table]
    parts = []
    for column, path, kind in _CAST_FIELDS[table]:
        text = sql.scalar(doc, path, cap)
        parts.append(f"SELECT '{table}' AS table_name, line_id, {pos} AS item_pos, '{column}' AS column_name, "
                     f"{text} AS raw_value FROM {source} WHERE {text} IS NOT NULL AND {_converted(text, kind)} IS NULL")
    return "\nUNION ALL ".join(parts)


CAST_FAILURES_SQL = sql.with_ctes(sql.RECEIPTS, sql.ITEMS) + "\nUNION ALL ".join(
    _cast_sql(t) for t in _CAST_FIELDS) + "\n"

_RUN_REFERENCE_SQL = sql.with_ctes(sql.RECEIPTS, sql.ITEMS) + f"""
SELECT line_id FROM items
WHERE receipt_oid IS NOT NULL
  AND {sql.fold('receipt_oid')} NOT IN (SELECT {sql.fold('receipt_oid')} FROM receipts WHERE receipt_oid IS NOT NULL)
"""

LOAD_CHECK_REPORT_SQL = f"""
WITH tables AS (SELECT * FROM (VALUES ('users', 1), ('brands', 2), ('receipts', 3), ('receipt_items', 4)) t(table_name, o)),
rules AS (SELECT * FROM (VALUES ('unique'), ('not_null'), ('width'), ('cast'), ('reference')) r(rule)),
found AS (
  SELECT table_name, 'unique' AS rule, count(*) AS n FROM ({UNIQUE_VIOLATIONS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'not_null', sum(violations) FROM ({NULL_VIOLATIONS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'width', sum(violations) FROM ({LENGTH_VIOLATIONS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'cast', count(*) FROM ({CAST_FAILURES_SQL}) GROUP BY 1
  UNION ALL SELECT 'receipt_items', 'reference', count(*) FROM ({_RUN_REFERENCE_SQL})
)
SELECT t.table_name, r.rule, CAST(COALESCE(f.n, 0) AS BIGINT) AS violations
FROM tables t, rules r LEFT JOIN found f ON f.table_name = t.table_name AND f.rule = r.rule
"""
