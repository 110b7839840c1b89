"""Continuous ingestion of the receipts feed with Structured Streaming.

Receipt lines arrive as Parquet files of the line table. Each job reads them
as a stream and applies the same staging and extraction as the batch loads.
Output goes to Parquet file sinks, whose commit log together with the
checkpoint makes every line land exactly once however often the job stops and
restarts. There is no watermark: a line that arrives late is processed like
any other, and the only state (the running sums per status) has one row per
status, so it stays small without one.

Each job keeps its checkpoint and output under the store folder, in a place
derived from the source folder, so rerunning a job on the same feed resumes
where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import fold
from feedwright.operators.joins import parent_keys_for_not_in
from feedwright.plans.loads import item_rows, receipt_rows
from feedwright.plans.model import RECEIPTS
from feedwright.plans.receipts import SPEND_STATUSES, known_users
from feedwright.sources.feeds import LINE_TABLES, RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import Feeds, stage, valid_documents
from feedwright.sources.store import TableStore, default_store_root

ITEM_COLUMNS = ["line_id", "receipt_oid", "item_pos", "barcode", "brand_code", "description", "final_price",
                "item_price", "quantity", "review_reason", "flagged_barcode"]


def stream_root(spark: SparkSession, job: str, feeds_dir: str) -> str:
    """Folder for one job's checkpoints and sinks on one feed folder."""
    tag = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{default_store_root(spark)}/streams/{job}/{tag}"


def receipt_line_stream(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The receipts line table as a stream of staged lines, one or more files per batch."""
    path = f"{feeds_dir.rstrip('/')}/{LINE_TABLES[RECEIPT_FEED]}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return stage(reader.parquet(path), RECEIPT_FEED)
    # A line table landed as one file: watch its folder for files of that name.
    return stage(reader.option("pathGlobFilter", LINE_TABLES[RECEIPT_FEED]).parquet(feeds_dir), RECEIPT_FEED)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(hadoop_path) or []
    return len(matches) > 0 and all(m.isDirectory() for m in matches)


def run_to_sink(df: DataFrame, root: str, name: str) -> str:
    """Append ``df`` to a Parquet sink until the available input is processed."""
    sink = f"{root}/{name}"
    query = (df.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", f"{root}/_checkpoints/{name}")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def _read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(sink)


def stream_receipt_ingest(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Append typed receipt rows and quarantine invalid lines as lines arrive; returns the receipts sink."""
    root = root or stream_root(spark, "receipt_ingest", feeds_dir)
    staged = receipt_line_stream(spark, feeds_dir, files_per_batch)
    rows = receipt_rows(valid_documents(staged), keep=("line_id",)).select("line_id", *RECEIPTS.columns)
    rejects = staged.filter(~F.col("is_valid")).select("feed", "line_id", "file_name", "line_no", "payload")
    sink = run_to_sink(rows, root, "receipts")
    run_to_sink(rejects, root, "rejected_lines")
    return _read_sink(spark, sink, rows.schema)


def stream_receipt_item_ingest(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None,
                               root: str | None = None) -> DataFrame:
    """Unnest items from receipt lines as they arrive; returns the items sink."""
    root = root or stream_root(spark, "item_ingest", feeds_dir)
    staged = receipt_line_stream(spark, feeds_dir, files_per_batch)
    rows = item_rows(valid_documents(staged)).select(*ITEM_COLUMNS)
    return _read_sink(spark, run_to_sink(rows, root, "receipt_items"), rows.schema)


def stream_spend_by_status(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None,
                           root: str | None = None) -> DataFrame:
    """Keep the average-spend answer current: running sums and counts per status
    live in the streaming state; after each batch the two answer rows are
    published as a new version of the ``spend_by_status`` table."""
    root = root or stream_root(spark, "spend_by_status", feeds_dir)
    store = TableStore(spark, f"{root}/tables")
    staged = receipt_line_stream(spark, feeds_dir, files_per_batch)
    rows = receipt_rows(valid_documents(staged), keep=())
    wanted = [fold(F.lit(s)) for s in SPEND_STATUSES]
    running = (rows.filter(fold("status").isin(*wanted) & F.col("total_spent").isNotNull())
               .groupBy(fold("status").alias("folded"))
               .agg(F.sum("total_spent").alias("spend"), F.count(F.lit(1)).alias("receipts")))

    def publish(batch: DataFrame, epoch: int) -> None:
        domain = spark.createDataFrame([(s, s.lower()) for s in SPEND_STATUSES], "status string, folded string")
        answer = domain.join(F.broadcast(batch), "folded", "left").select(
            "status", F.coalesce((F.col("spend") / F.col("receipts")).cast("decimal(14,6)"),
                                 F.lit(0).cast("decimal(14,6)")).alias("avg_spend"))
        store.publish({"spend_by_status": ("replace", [store.write_version("spend_by_status", answer.coalesce(1))])})

    query = (running.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{root}/_checkpoints/spend").trigger(availableNow=True).start())
    query.awaitTermination()
    empty = "status string, avg_spend decimal(14,6)"
    current = store.read("spend_by_status", spark.createDataFrame([], empty).schema)
    if current.isEmpty():
        return spark.createDataFrame([(s,) for s in SPEND_STATUSES], "status string").withColumn(
            "avg_spend", F.lit(0).cast("decimal(14,6)"))
    return current


def stream_unknown_user_alerts(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None,
                               root: str | None = None) -> DataFrame:
    """Alert on streamed receipts whose user id is ``NOT IN`` the loaded users (fixed for the run)."""
    root = root or stream_root(spark, "unknown_users", feeds_dir)
    users = known_users(Feeds(spark, feeds_dir))
    known, empty, has_null = parent_keys_for_not_in(users, "user_oid")
    staged = receipt_line_stream(spark, feeds_dir, files_per_batch)
    rows = receipt_rows(valid_documents(staged), keep=("line_id",)).select("line_id", "receipt_oid", "user_oid")
    if empty:
        alerts = rows
    elif has_null:
        alerts = rows.filter(F.lit(False))
    else:
        alerts = (rows.filter(F.col("user_oid").isNotNull())
                  .join(known, fold(rows["user_oid"]) == F.col("_p0"), "left_anti"))
    return _read_sink(spark, run_to_sink(alerts, root, "alerts"), alerts.schema)
