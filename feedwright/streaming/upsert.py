"""Stored receipts and their items, kept at the latest version while lines stream in.

The two tables are cut into buckets by receipt id. A batch of lines rewrites only the buckets that
its receipts fall into, for both tables, and publishes them in one step together with the batch's
number and its quarantined lines. So a receipt and its items always change together, and a batch
that comes again after a stop is recognised by its number and left out.

Receipt ids compare ignoring case and trailing spaces. The latest version of a receipt is the one
with the latest modify date (none counting as the oldest), then the latest arrival, then the
largest line id. Lines that arrive late are merged like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from feedwright.functions.text import fold
from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.plans import sql_fragments as sql
from feedwright.plans.extract import field_text
from feedwright.plans.loads import item_rows, receipt_rows
from feedwright.plans.model import RECEIPT_ITEMS, RECEIPTS
from feedwright.sources.feeds import valid_documents
from feedwright.sources.store import APPEND, REPLACE, TableStore
from feedwright.streaming.ingest import receipt_line_stream, stream_root

# Buckets of a store's tables. A store keeps the number it was begun with.
BUCKETS = 16

LINE_ID = StructField("line_id", LongType())
STORED_RECEIPTS = StructType([LINE_ID, StructField("arrived_at", TimestampType()), StructField("deliveries", LongType()),
                              *(StructField(f.name, f.type) for f in RECEIPTS.fields)])
STORED_ITEMS = StructType([LINE_ID, *(StructField(f.name, f.type) for f in RECEIPT_ITEMS.fields)])
QUARANTINE = "line_id long, file_name string, line_no int, payload string, reason string"
PROGRESS = StructType([StructField("batch", LongType())])


def latest_by_id(versions: DataFrame) -> DataFrame:
    """The latest version of each receipt id, with the deliveries of all its versions added up."""
    order = F.struct("modified_at", "arrived_at", "line_id")
    return (versions.groupBy(fold("receipt_oid").alias("_id"))
            .agg(F.max_by(F.struct(*(c for c in versions.columns if c != "deliveries")), order).alias("_v"), F.sum("deliveries").alias("deliveries"))
            .select("_v.*", "deliveries").select(*versions.columns))


class ReceiptUpserts:
    """The tables ``receipts`` and ``receipt_items`` of a store, and the merge of one batch into them."""

    def __init__(self, store: TableStore, buckets: int = BUCKETS):
        self.store, self.buckets = store, buckets

    def receipts(self) -> DataFrame:
        return self.store.read("receipts", STORED_RECEIPTS)

    def items(self) -> DataFrame:
        return self.store.read("receipt_items", STORED_ITEMS)

    def quarantine(self) -> DataFrame:
        """Lines that are not valid documents or name no receipt, with the ``reason``."""
        return self.store.read("quarantine", self.store.spark.createDataFrame([], QUARANTINE).schema)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(fold("receipt_oid")), F.lit(self.buckets)).cast("int")

    def _stored(self, table: str, schema: StructType, touched: set[int]) -> tuple[DataFrame, list[str]]:
        """Rows of the touched buckets, and the folders of the others."""
        spark = self.store.spark
        folders = {path: int(path.rsplit("=", 1)[1]) for path in self.store.versions(table) or []}
        read = [path for path, bucket in folders.items() if bucket in touched]
        rows = spark.read.schema(schema).parquet(*read) if read else spark.createDataFrame([], schema)
        return rows, [path for path, bucket in folders.items() if bucket not in touched]

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        """Write ``rows`` and return the folder of each bucket that has any. Large buckets are written by several tasks."""
        folder = self.store.write_version(table, rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket"), by=["bucket"])
        held = self.store.spark.read.schema("bucket int, line_id long").parquet(folder).select("bucket").distinct().collect()
        return [f"{folder}/bucket={r.bucket}" for r in held]

    def apply(self, staged: DataFrame, batch: int) -> bool:
        """Merge a batch of staged lines; False if a batch of this number or a later one was merged before."""
        done = self.store.read("progress", PROGRESS).first()
        if done is not None and done.batch >= batch:
            return False
        spark = self.store.spark
        ensure_checkpoint_dir(spark)
        staged = staged.withColumn("_named", field_text(F.col("doc"), RECEIPTS, "receipt_oid").isNotNull()).checkpoint()
        named = valid_documents(staged).filter("_named")
        rows = receipt_rows(named, keep=("line_id", "arrived_at")).withColumn("deliveries", F.lit(1).cast("long"))
        arriving = latest_by_id(rows.select(*STORED_RECEIPTS.names)).checkpoint()
        touched = {r.bucket for r in arriving.select(self._bucket().alias("bucket")).distinct().collect()}
        refused = staged.filter("not is_valid or not _named").select(
            "line_id", "file_name", "line_no", "payload", F.when(F.col("is_valid"), "no receipt id").otherwise("not a document").alias("reason"))
        changes = {"quarantine": (APPEND, [self.store.write_version("quarantine", refused)]),
                   "progress": (REPLACE, [self.store.write_version("progress", spark.createDataFrame([(batch,)], PROGRESS))])}
        if touched:
            stored, others = self._stored("receipts", STORED_RECEIPTS, touched)
            written = self._write("receipts", latest_by_id(stored.unionByName(arriving)))
            changes["receipts"] = (REPLACE, others + written)
            kept = spark.read.schema(STORED_RECEIPTS).parquet(*written).select("line_id")
            stored, others = self._stored("receipt_items", STORED_ITEMS, touched)
            new = item_rows(named.join(arriving.select("line_id"), "line_id", "left_semi")).select(*STORED_ITEMS.names)
            changes["receipt_items"] = (REPLACE, others + self._write(
                "receipt_items", stored.unionByName(new).join(kept, "line_id", "left_semi")))
        self.store.publish(changes)
        return True


def stream_receipt_upsert(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None, root: str | None = None) -> DataFrame:
    """Merge the receipts feed as it arrives; returns each stored receipt with its deliveries and items."""
    root = root or stream_root(spark, "receipt_upsert", feeds_dir)
    tables = ReceiptUpserts(TableStore(spark, f"{root}/tables"))

    def merge(batch: DataFrame, number: int) -> None:
        tables.apply(batch, number)

    query = (receipt_line_stream(spark, feeds_dir, files_per_batch).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{root}/_checkpoints/upsert").trigger(availableNow=True).start())
    query.awaitTermination()
    items = tables.items().groupBy("line_id").agg(F.count("*").alias("items"))
    return tables.receipts().join(items, "line_id", "left").select(
        "line_id", "receipt_oid", "modified_at", "status", "total_spent", "deliveries", F.coalesce("items", F.lit(0)).cast("long").alias("items"))


# Reference SQL (DuckDB) for the tables after all lines have arrived, for tests.
STREAM_RECEIPT_UPSERT_SQL = sql.with_ctes(sql.RECEIPTS, sql.ITEMS, sql.LATEST_RECEIPTS) + """
SELECT line_id, receipt_oid, modified_at, status, total_spent, deliveries, (SELECT count(*) FROM items i WHERE i.line_id = r.line_id) AS items
FROM latest_receipts r WHERE receipt_oid IS NOT NULL
"""
