"""Streams stopped and restarted over growing input end with the batch result, each line once."""

from __future__ import annotations

import tempfile

from conftest import data_dir
from feedwright.plans import items as item_jobs
from feedwright.plans import receipts as receipt_jobs
from feedwright.sources.feeds import Feeds
from feedwright.streaming import ingest


def _split_feed(spark, parts: int) -> tuple[str, list]:
    """Receipt lines of the small tables as ``parts`` files, returned unwritten."""
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/receipt_feed.parquet")
    chunks = [lines.filter(lines.line_id % parts == i) for i in range(parts)]
    return tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), chunks


def test_receipt_ingest_survives_restarts(spark):
    folder, chunks = _split_feed(spark, 3)
    root = tempfile.mkdtemp(prefix="run-sink-", dir="/tmp")
    feed_dir = f"{folder}/feed"
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{feed_dir}/part-{i}/receipt_feed.parquet")
        # Each run stops after the input present so far; the next resumes.
        ingest.stream_receipt_ingest(spark, f"{feed_dir}/part-*", files_per_batch=1, root=root)
    got = ingest.stream_receipt_ingest(spark, f"{feed_dir}/part-*", root=root)
    want = receipt_jobs.receipts(Feeds(spark, data_dir("sf0.001")))
    assert got.count() == want.count() == got.select("line_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    rejects = spark.read.parquet(f"{root}/rejected_lines")
    assert rejects.count() == rejects.select("line_id").distinct().count()


def test_item_ingest_matches_batch_unnest(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-sink-", dir="/tmp")
    got = ingest.stream_receipt_item_ingest(spark, folder, files_per_batch=1, root=root)
    again = ingest.stream_receipt_item_ingest(spark, folder, root=root)
    want = item_jobs.items(Feeds(spark, folder))
    assert again.count() == got.count() == want.count()
    assert got.select("line_id", "item_pos").distinct().count() == got.count()
