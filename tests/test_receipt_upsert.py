"""Receipts merged from a stream end as if all lines had been there at once."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from feedwright.sources.store import TableStore
from feedwright.streaming.upsert import stream_receipt_upsert, ReceiptUpserts

LINES = "line_id bigint, file_name string, line_no int, arrived_at timestamp, payload string"
ARRIVED = datetime(2021, 1, 5, tzinfo=timezone.utc)


def made_up_lines(n: int) -> list[tuple]:
    """Made-up receipt lines: versions and copies of few receipts, in any order, with broken and nameless ones."""
    draw, rows = random.Random(6), []
    for i in range(n):
        name = f"r{draw.randrange(n // 4)}"
        modified = draw.choice(['', *(f'"modifyDate":{{"$date":{1609459200000 + 1000 * day}}},' for day in range(3))])
        items = ",".join(f'{{"barcode":"{i}-{k}"}}' for k in range(draw.randrange(4)))
        payload = (f'{{"_id":{{"$oid":"{draw.choice([name, name.upper(), name + " "])}"}},{modified}"totalSpent":"{i}",'
                   f'"rewardsReceiptItemList":[{items}]}}')
        if i % 11 == 0:
            payload = draw.choice(["", "{", "42", payload + "x"])
        elif i % 13 == 0:
            payload = '{"totalSpent":"1"}'
        rows.append((i, "f", i, ARRIVED + timedelta(hours=draw.randrange(5)), payload))
    draw.shuffle(rows)
    return rows


def expected(rows: list[tuple]) -> dict:
    import json
    best: dict = {}
    for line, _, _, arrived, payload in rows:
        try:
            doc = json.loads(payload)
            key = doc["_id"]["$oid"].lower().rstrip()
        except (ValueError, TypeError, KeyError):
            continue
        order = (doc.get("modifyDate", {"$date": -1})["$date"], arrived, line)
        held = best.setdefault(key, [order, line, 0, 0])
        held[2] += 1
        if order >= held[0]:
            held[0], held[1], held[3] = order, line, len(doc["rewardsReceiptItemList"])
    return {key: tuple(held[1:]) for key, held in best.items()}


def result(df) -> dict:
    rows = df.collect()
    found = {r.receipt_oid.lower().rstrip(): (r.line_id, r.deliveries, r.items) for r in rows}
    assert len(found) == len(rows)
    return found


def test_stops_restarts_and_repeated_batches(spark, monkeypatch):
    rows = made_up_lines(240)
    folder, root = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp"), tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    feed, tables = f"{folder}/receipt_feed.parquet", ReceiptUpserts(TableStore(spark, f"{root}/tables"))
    spark.createDataFrame(rows[:60], LINES).repartition(2).write.parquet(feed)
    assert result(stream_receipt_upsert(spark, folder, files_per_batch=1, root=root)) == expected(rows[:60])

    # The next run stops after its tables are written but before they are published.
    spark.createDataFrame(rows[60:150], LINES).coalesce(1).write.mode("append").parquet(feed)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception, match="stopped"):
            stream_receipt_upsert(spark, folder, root=root)
    assert {r.receipt_oid.lower().rstrip() for r in tables.receipts().collect()} == set(expected(rows[:60]))

    # Here the merge is published but the stream stops before it notes the batch as done.
    merge = ReceiptUpserts.apply

    def merge_and_stop(self, staged, batch):
        merge(self, staged, batch)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ReceiptUpserts, "apply", merge_and_stop)
        with pytest.raises(Exception, match="stopped"):
            stream_receipt_upsert(spark, folder, root=root)
    assert result(stream_receipt_upsert(spark, folder, root=root)) == expected(rows[:150])

    spark.createDataFrame(rows[150:], LINES).repartition(3).write.mode("append").parquet(feed)
    assert result(stream_receipt_upsert(spark, folder, files_per_batch=2, root=root)) == expected(rows)
    refused = tables.quarantine().collect()
    assert sorted(r.line_id for r in refused) == [i for i in range(240) if i % 11 == 0 or i % 13 == 0]
    assert {r.line_id for r in refused if r.reason == "no receipt id"} == {i for i in range(240) if i % 13 == 0 and i % 11}
    stored = {r.line_id for r in tables.receipts().collect()}
    assert {r.line_id for r in tables.items().collect()} <= stored


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    tables = ReceiptUpserts(TableStore(spark, tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")))
    from feedwright.sources.feeds import stage
    lines = [(i, "f", i, ARRIVED, f'{{"_id":{{"$oid":"r{i}"}},"rewardsReceiptItemList":{{"barcode":"1"}}}}') for i in range(200)]
    staged = lambda some: stage(spark.createDataFrame(some, LINES), "receipts")
    assert tables.apply(staged(lines), 0)
    again = [(200, *lines[0][1:])]
    before = {t: set(tables.store.versions(t)) for t in ("receipts", "receipt_items")}
    assert tables.apply(staged(again), 1) and not tables.apply(staged(again), 1)
    for table, folders in before.items():
        assert len(folders - set(tables.store.versions(table))) == 1
    assert tables.receipts().filter("deliveries = 2").count() == 1 and tables.items().count() == 200
