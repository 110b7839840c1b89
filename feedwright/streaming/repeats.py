"""Receipts that are delivered again, flagged while lines stream in.

The stream's keyed state remembers the latest line of each receipt id, and forgets it once the
arrival times of later lines show that it can no longer matter. Ids share their state in buckets, so
that each batch is handled in few large steps. Lines are expected in order of arrival from one batch
to the next; within a batch they may come in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedwright.functions.text import fold
from feedwright.plans import sql_fragments as sql
from feedwright.plans.extract import field_text
from feedwright.plans.model import RECEIPTS
from feedwright.sources.feeds import valid_documents
from feedwright.streaming.ingest import receipt_line_stream, run_to_sink, stream_root

# Days for which an earlier delivery counts.
REMEMBERED_DAYS = 30
# Lines up to this much older than the latest one of earlier batches are still read.
SLACK = "1 day"

# Buckets of ids; their state grows with the receipts of REMEMBERED_DAYS, so large feeds need more. A stream keeps its number.
BUCKETS = 64

FLAGGED = "line_id long, receipt_oid string, arrived_us long, previous_line_id long"


def flag_repeats(lines: DataFrame, days: int = REMEMBERED_DAYS, buckets: int = BUCKETS) -> DataFrame:
    """``lines`` (``line_id``, ``receipt_oid``, ``arrived_at``) with the previous line of the same receipt, if at most ``days`` older."""
    window = days * 86_400_000_000

    def flag(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = pd.DataFrame(dict(zip(["id", "arrived_us", "line_id"], state.get if state.exists else [[]] * 3)), dtype="int64")
        new = pd.concat(frames)
        rows = pd.concat([known.assign(receipt_oid="", arrives=False), new[["id", "arrived_us", "line_id", "receipt_oid"]].assign(arrives=True)],
                         ignore_index=True).sort_values(["id", "arrived_us", "line_id"])
        before = rows.groupby("id")[["arrived_us", "line_id"]].shift().astype("Int64")
        near = (rows["arrived_us"] - before["arrived_us"] <= window).fillna(False).astype(bool)
        # Later lines are no older than the watermark, so nothing further back can be near to them.
        latest = rows.drop_duplicates("id", keep="last")
        latest = latest[latest["arrived_us"] >= state.getCurrentWatermarkMs() * 1000 - window]
        if len(latest):
            state.update(tuple(latest[c].tolist() for c in ("id", "arrived_us", "line_id")))
            state.setTimeoutTimestamp(max((int(latest["arrived_us"].max()) + window) // 1000, state.getCurrentWatermarkMs()) + 1)
        elif state.exists:
            state.remove()
        yield rows[["line_id", "receipt_oid", "arrived_us"]].assign(previous_line_id=before["line_id"].where(near))[rows["arrives"]]

    timed = lines.withWatermark("arrived_at", SLACK).select(
        "line_id", "receipt_oid", "arrived_at", F.unix_micros("arrived_at").alias("arrived_us"), F.xxhash64(fold("receipt_oid")).alias("id"))
    flagged = timed.withColumn("bucket", F.pmod("id", F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        flag, FLAGGED, "ids array<long>, arrived_us array<long>, lines array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    return flagged.select("line_id", "receipt_oid", F.timestamp_micros("arrived_us").alias("arrived_at"),
                          F.col("previous_line_id").isNotNull().alias("is_repeat"), "previous_line_id")


def stream_repeated_receipts(spark: SparkSession, feeds_dir: str, files_per_batch: int | None = None, root: str | None = None) -> DataFrame:
    """Append every receipt line, flagged if it repeats an earlier one, to a table; returns that table."""
    root = root or stream_root(spark, "repeated_receipts", feeds_dir)
    named = valid_documents(receipt_line_stream(spark, feeds_dir, files_per_batch)).select(
        "line_id", "arrived_at", field_text(F.col("doc"), RECEIPTS, "receipt_oid").alias("receipt_oid")).filter("receipt_oid is not null")
    flagged = flag_repeats(named)
    return spark.read.schema(flagged.schema).parquet(run_to_sink(flagged, root, "receipt_repeats"))


# Reference SQL (DuckDB) for the table after all lines have arrived, for tests.
STREAM_REPEATED_RECEIPTS_SQL = sql.with_ctes(sql.RECEIPTS) + f""", followed AS (
  SELECT line_id, receipt_oid, arrived_at, lag(line_id) OVER w AS before, lag(arrived_at) OVER w AS before_at FROM receipts WHERE receipt_oid IS NOT NULL
  WINDOW w AS (PARTITION BY {sql.fold('receipt_oid')} ORDER BY arrived_at, line_id)
)
SELECT line_id, receipt_oid, arrived_at, COALESCE(arrived_at - before_at <= INTERVAL {24 * REMEMBERED_DAYS} HOUR, false) AS is_repeat,
       CASE WHEN arrived_at - before_at <= INTERVAL {24 * REMEMBERED_DAYS} HOUR THEN before END AS previous_line_id
FROM followed
"""
