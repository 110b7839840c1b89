"""Load jobs that write the target tables.

Each job takes the Spark session, the folder of the feeds' line tables and,
optionally, a :class:`~feedwright.sources.store.TableStore`; by default the
tables live in the session's store folder (see
:func:`~feedwright.sources.store.default_store_root`). A load returns its
batch, whether or not the checks let it be published.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans import loads
from feedwright.plans import sql_fragments as sql
from feedwright.plans.model import RECEIPTS
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import Feeds
from feedwright.sources.store import TableStore
from feedwright.sources.stored_keys import write_keys

# The receipts store the loads share unless a store is passed.
TABLES = "tables"

# Lines that arrived before this instant form the earlier load of an incremental run.
EARLIER_BATCH_BEFORE = datetime(2021, 2, 1, tzinfo=timezone.utc)


def _store(spark: SparkSession, store: TableStore | None, namespace: str = TABLES) -> TableStore:
    return store or TableStore.default(spark, namespace)


def load_users(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load users with exact dates; returns the deduplicated, keyed batch."""
    return loads.load_users(_store(spark, store), Feeds(spark, feeds_dir)).rows()


def load_users_legacy_dates(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load users with the legacy day-based date conversion."""
    return loads.load_users(_store(spark, store), Feeds(spark, feeds_dir), dates="legacy").rows()


def load_brands(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    return loads.load_brands(_store(spark, store), Feeds(spark, feeds_dir)).rows()


def load_receipts(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    return loads.load_receipts(_store(spark, store), Feeds(spark, feeds_dir)).rows()


def load_receipts_latest_version(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the latest version of every receipt; returns the batch with the line each row came from."""
    batch = loads.load_latest_receipts(_store(spark, store), Feeds(spark, feeds_dir)).batch
    return spark.read.parquet(batch.version).select("receipt_id", "line_id", *RECEIPTS.columns)


def load_receipt_items(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    return loads.load_receipt_items(_store(spark, store), Feeds(spark, feeds_dir)).rows()


def full_refresh(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the four tables all-or-nothing and report each table's batch."""
    return loads.full_refresh(_store(spark, store, "refresh"), Feeds(spark, feeds_dir))


def scan_loaded_tables(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Reset the target tables, run a full refresh, then read every table back and count it."""
    target = _store(spark, store, "refresh")
    loads.reset_target_tables(target)
    loads.full_refresh(target, Feeds(spark, feeds_dir))
    return loads.scan_tables(target)


def append_receipt_batch(spark: SparkSession, feeds_dir: str, store: TableStore | None = None,
                         split_at: datetime = EARLIER_BATCH_BEFORE) -> DataFrame:
    """Load the lines that arrived before ``split_at``, then append the later lines
    as a batch; returns the receipt ids that block the append.

    The earlier lines are the table as it stands, repeated ids included, so they
    are stored whatever their own checks would say."""
    target = _store(spark, store, "incremental")
    docs = Feeds(spark, feeds_dir).land(target, RECEIPT_FEED).documents(RECEIPT_FEED)
    early = F.col("arrived_at") < F.lit(split_at)
    earlier = loads.stage_receipts(target, docs.filter(early))
    keys = lambda batch: [write_keys(target, loads.STORED_RECEIPT_KEYS, batch.rows(), "receipt_oid")]
    target.publish({"receipts": (loads.REPLACE, [earlier.version]), loads.STORED_RECEIPT_KEYS: (loads.REPLACE, keys(earlier))})
    later = loads.stage_receipts(target, docs.filter(~early), start=earlier.count())
    collisions = loads.receipt_collisions(target, later.rows())
    checks = later.checks()
    checks["unique"] = collisions.count()
    if sum(checks.values()) == 0:
        target.publish({"receipts": (loads.APPEND, [later.version]), loads.STORED_RECEIPT_KEYS: (loads.APPEND, keys(later))})
    return collisions


# Reference SQL (DuckDB) for the ids that block the later batch, for tests.
APPEND_RECEIPT_BATCH_SQL = sql.with_ctes(sql.RECEIPTS) + f"""
SELECT min(receipt_oid) AS receipt_oid, count(*) FILTER (WHERE arrived_at < TIMESTAMPTZ '{EARLIER_BATCH_BEFORE}') AS stored_rows,
       count(*) FILTER (WHERE arrived_at >= TIMESTAMPTZ '{EARLIER_BATCH_BEFORE}') AS batch_rows
FROM receipts WHERE receipt_oid IS NOT NULL GROUP BY {sql.fold('receipt_oid')} HAVING count(*) > 1 AND batch_rows > 0
"""
