"""One table for analysts: every receipt with its user, its items and the brands found for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedwright.functions.text import fold
from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.operators.joins import flag_matches, lookup
from feedwright.plans import loads
from feedwright.plans import sql_fragments as sql
from feedwright.plans.items import BRAND_KEY
from feedwright.plans.model import BRANDS, RECEIPT_ITEMS, RECEIPTS, USERS
from feedwright.sources.catalogue import register
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import Feeds
from feedwright.sources.store import REPLACE, TableStore

LINE_ID = StructField("line_id", LongType())


def item_totals(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Per ``line_id``: its items, those with a brand by both codes or by an unshared barcode, and what they cost."""
    sole = brands.filter("barcode is not null").groupBy(fold("barcode").alias("barcode")).agg(F.count("*").alias("n")).filter("n = 1")
    found = flag_matches(items.select("line_id", *BRAND_KEY, "final_price"), brands, BRAND_KEY, flag="by_codes")
    found = flag_matches(found, sole, ["barcode"], flag="by_barcode")
    return found.groupBy("line_id").agg(F.count("*").alias("listed_items"), F.count_if(F.col("by_codes") | F.col("by_barcode")).alias("branded_items"),
                                        F.sum("final_price").cast("decimal(20,2)").alias("items_total"))


def overview(receipts: DataFrame, users: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per receipt. Users are reduced to one row per id and items to one per receipt before they are joined, so no receipt is lost or repeated."""
    known = users.filter("user_oid is not null").groupBy(fold("user_oid").alias("_user")).agg(F.min("created_at").alias("user_created_at"))
    slim = receipts.select("line_id", "receipt_oid", "status", "scanned_at", "total_spent", "user_oid")
    joined = lookup(slim, known, ["user_oid"], ["_user"], [F.lit(True).alias("_known"), known["user_created_at"]])
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (joined.join(item_totals(items, brands), "line_id", "left")
            .select(*slim.columns, F.coalesce("_known", F.lit(False)).alias("user_known"), "user_created_at",
                    none("listed_items"), none("branded_items"), "items_total"))


def receipt_overview(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the latest receipts with their users, items and brands, and the overview of them; SQL finds all five tables by name.

    The tables are for looking at, so they are written whether or not a load's checks would pass.
    """
    ensure_checkpoint_dir(spark)
    store = store or TableStore.default(spark, "overview")
    feeds = Feeds(spark, feeds_dir).land(store, RECEIPT_FEED)
    docs = feeds.documents(RECEIPT_FEED)

    def latest_receipts() -> loads.Batch:
        rows = loads.receipt_rows(docs, keep=("line_id", "arrived_at")).checkpoint()
        return loads.stage_batch(store, RECEIPTS, loads.latest_versions(rows).drop("arrived_at"), keep=("line_id",))

    batches = loads.concurrently({"users": lambda: loads.stage_users(store, feeds), "brands": lambda: loads.stage_brands(store, feeds),
                                  "receipts": latest_receipts})
    kept = spark.read.parquet(batches["receipts"].version)
    items = loads.item_rows(docs).join(kept.select("line_id"), "line_id", "left_semi")
    batches["receipt_items"] = loads.stage_batch(store, RECEIPT_ITEMS, items, keep=("line_id",))
    whole = overview(kept, batches["users"].rows(), spark.read.parquet(batches["receipt_items"].version), batches["brands"].rows())
    changes = {table: batch.version for table, batch in batches.items()} | {"receipt_overview": store.write_version("receipt_overview", whole)}
    store.publish({table: (REPLACE, [version]) for table, version in changes.items()})
    for spec in (USERS, BRANDS):
        register(store, spec.name, spec.schema)
    for spec in (RECEIPTS, RECEIPT_ITEMS):
        register(store, spec.name, StructType([LINE_ID, *spec.schema]))
    return register(store, "receipt_overview", whole.schema)


# Reference SQL (DuckDB) restating the overview over the line tables, for tests.
RECEIPT_OVERVIEW_SQL = sql.with_ctes(sql.USERS, sql.BRANDS, sql.RECEIPTS, sql.ITEMS, sql.LATEST_RECEIPTS) + f"""
SELECT r.line_id, r.receipt_oid, r.status, r.scanned_at, r.total_spent, r.user_oid,
       EXISTS (SELECT 1 FROM users u WHERE {sql.fold('u.user_oid')} = {sql.fold('r.user_oid')}) AS user_known,
       (SELECT min(created_at) FROM users u WHERE {sql.fold('u.user_oid')} = {sql.fold('r.user_oid')}) AS user_created_at,
       COALESCE(t.listed_items, 0) AS listed_items, COALESCE(t.branded_items, 0) AS branded_items, t.items_total
FROM latest_receipts r LEFT JOIN (
  SELECT line_id, count(*) AS listed_items, CAST(sum(final_price) AS DECIMAL(20, 2)) AS items_total,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM brands b WHERE {sql.fold('b.barcode')} = {sql.fold('i.barcode')}
                                                               AND {sql.fold('b.brand_code')} = {sql.fold('i.brand_code')})
                             OR (SELECT count(*) FROM brands b WHERE {sql.fold('b.barcode')} = {sql.fold('i.barcode')}) = 1) AS branded_items
  FROM items i GROUP BY line_id) t USING (line_id)
"""
