"""Staged lines: parsed once when landed, and spread only when asked."""

from __future__ import annotations

from feeds import write_feeds
from feedwright.operators import checkpoints
from feedwright.sources.feeds import Feeds, read_lines, stage
from feedwright.sources.store import TableStore, default_store_root


def test_landed_lines_equal_staged_lines(spark):
    feeds = Feeds(spark, write_feeds(spark))
    landed = feeds.land(TableStore.default(spark, "landed"), "receipts")
    text = lambda f: sorted((r.line_id, r.payload, r.is_valid) for r in f.staged("receipts").collect())
    assert text(landed) == text(feeds)
    assert landed.documents("receipts").filter("doc is null").isEmpty()


def test_partitions_do_not_change_the_lines(spark):
    folder = write_feeds(spark)
    assert Feeds(spark, folder, partitions=5).staged("users").count() == Feeds(spark, folder).staged("users").count() == 5


def test_raw_json_lines_are_read(spark, tmp_path):
    (tmp_path / "export.json").write_text('{"a":1}\n[{"a":2}\n{"a":3}]\n', encoding="utf-8")
    staged = stage(read_lines(spark, str(tmp_path))).orderBy("line_id").collect()
    assert [(r.payload, r.is_valid) for r in staged] == [('{"a":1}', True), ('[{"a":2}', False), ('{"a":3}]', False)]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

    class Session:
        sparkContext = Context()
        conf = {"spark.sql.warehouse.dir": "hdfs://host/warehouse/"}

    assert checkpoints.warehouse_folder(Session()) == "hdfs://host/warehouse"
    assert default_store_root(Session()) == "hdfs://host/warehouse/feedwright"
