"""Repeated deliveries are flagged alike however the stream is cut, and old receipts are forgotten."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta, timezone

from feedwright.streaming.repeats import stream_repeated_receipts

LINES = "line_id bigint, file_name string, line_no int, arrived_at timestamp, payload string"
START = datetime(2021, 1, 1, tzinfo=timezone.utc)


def test_batches_and_restarts_change_no_row(spark):
    draw = random.Random(4)
    # Made-up lines in order of arrival, many at equal times; ids differ in case and trailing spaces.
    hours = sorted(draw.choice([0, 1, 720, 721, draw.randrange(4000)]) for _ in range(300))
    names = [f"r{draw.randrange(40)}" for _ in hours]
    lines = [(i, "f", i, START + timedelta(hours=h), f'{{"_id":{{"$oid":"{draw.choice([n, n.upper(), n + " "])}"}}}}' if i % 20 else '{"_id":1}')
             for i, (h, n) in enumerate(zip(hours, names))]
    expected, last = {}, {}
    for i, (hour, name) in enumerate(zip(hours, names)):
        if i % 20:
            before = last.get(name)
            expected[i] = before[1] if before and hour - before[0] <= 720 else None
            last[name] = (hour, i)
    folder, root = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp"), tempfile.mkdtemp(prefix="run-sink-", dir="/tmp")
    for start, stop in ((0, 7), (7, 110), (110, 111), (111, 300)):
        some = lines[start:stop]
        draw.shuffle(some)
        spark.createDataFrame(some, LINES).coalesce(1).write.mode("append").parquet(f"{folder}/receipt_feed.parquet")
        found = stream_repeated_receipts(spark, folder, root=root).collect()
        assert {r.line_id: r.previous_line_id for r in found} == {i: p for i, p in expected.items() if i < stop} and len(found) == len({r.line_id for r in found})
    assert all(r.is_repeat == (r.previous_line_id is not None) and r.arrived_at is not None for r in found)


def test_receipts_that_can_no_longer_matter_are_forgotten(spark):
    folder, root = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp"), tempfile.mkdtemp(prefix="run-sink-", dir="/tmp")
    held = []
    for month in range(4):
        lines = [(1000 * month + i, "f", i, START + timedelta(days=40 * month), f'{{"_id":{{"$oid":"r{month}-{i}"}}}}') for i in range(200)]
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(f"{folder}/receipt_feed.parquet")
        assert stream_repeated_receipts(spark, folder, root=root).count() == 200 * (month + 1)
        state = spark.read.format("statestore").load(f"{root}/_checkpoints/receipt_repeats")
        held.append(state.selectExpr("sum(size(value.groupState.ids))").first()[0])
    assert max(held) <= 400 and held[-1] <= 400
