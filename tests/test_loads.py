"""What a load writes besides its table, and how it treats values out of range."""

from __future__ import annotations

from datetime import datetime

from feeds import BRANDS, RECEIPTS, USERS, write_feeds
from feedwright.plans import checks, jobs, receipts
from feedwright.plans.loads import STORED_RECEIPT_KEYS, receipt_collisions, stage_users
from feedwright.sources.feeds import Feeds
from feedwright.sources.store import TableStore
from feedwright.sources.stored_keys import stored_matches, write_keys

FAR = RECEIPTS[3].replace('"createDate":{"$date":1609687531000}', '"createDate":{"$date":9999999999999999}')


def test_an_impossible_date_is_a_failed_cast_not_an_error(spark):
    feeds = write_feeds(spark, receipts=RECEIPTS[:3] + [FAR])
    failed = checks.cast_failures(spark, feeds).collect()
    assert [(r.table_name, r.column_name, r.raw_value) for r in failed] == [("receipts", "created_at", "9999999999999999")]
    report = jobs.full_refresh(spark, feeds, TableStore.default(spark, "far-date")).collect()
    assert not any(r.written for r in report)
    converted = {r.receipt_oid: r.created_exact for r in receipts.receipt_date_conversion(spark, feeds).collect()}
    assert converted["r4"] is None and converted["r1"] == datetime(2021, 1, 3, 15, 25, 31)


def test_loads_set_damaged_lines_aside(spark):
    feeds, store = write_feeds(spark, receipts=[*RECEIPTS, RECEIPTS[0] + "]"]), TableStore.default(spark, "rejects")
    jobs.load_users(spark, feeds, store)
    jobs.load_brands(spark, feeds, store)
    assert jobs.load_receipts(spark, feeds, store).count() == 4
    schema = spark.createDataFrame([], "line_id bigint, payload string").schema
    rejected = {f: sorted(r.line_id for r in store.read(f"{f}_rejects", schema).collect()) for f in ("users", "brands", "receipts")}
    assert rejected == {"users": [4, 5], "brands": [], "receipts": [5]}


def test_receipts_of_unknown_users_are_kept_and_listed(spark):
    feeds, store = write_feeds(spark), TableStore.default(spark, "unknown-users")
    jobs.load_users(spark, feeds, store)
    assert {r.receipt_oid for r in jobs.load_receipts(spark, feeds, store).collect()} == {"r1", "r2", "r3", "r4"}
    schema = spark.createDataFrame([], "receipt_id bigint, receipt_oid string, user_oid string").schema
    assert [(r.receipt_oid, r.user_oid) for r in store.read("receipts_unknown_user", schema).collect()] == [("r2", "u9")]


def test_an_unreadable_login_date_blocks_the_users_load(spark):
    store = TableStore.default(spark, "bad-login")
    bad = USERS[2].replace('"role"', '"lastLogin":{"$date":"soon"},"role"')
    rows = jobs.load_users(spark, write_feeds(spark, users=[USERS[0], bad]), store).collect()
    assert sorted(r.user_id for r in rows) == [1, 2] and not store.exists("users")


def test_the_check_report_counts_the_listed_cast_failures(spark):
    soon = USERS[2].replace('"role"', '"lastLogin":{"$date":"soon"},"role"')
    feeds = write_feeds(spark, users=[USERS[0], soon, USERS[2].replace("u2", "u4").replace("false", '"no"')])
    listed = checks.cast_failures(spark, feeds).filter("table_name = 'users'").count()
    report = {(r.table_name, r.rule): r.violations for r in checks.load_check_report(spark, feeds).collect()}
    assert report["users", "cast"] == listed == 1


def test_a_checked_batch_knows_its_rows_without_reading_them_again(spark):
    store, context = TableStore.default(spark, "counted"), spark.sparkContext
    for users, rows in ((USERS, 2), (["no document"], 0)):
        batch = stage_users(store, Feeds(spark, write_feeds(spark, users=users)))
        assert batch.count() == rows  # not checked yet
        batch = stage_users(store, Feeds(spark, write_feeds(spark, users=users)))
        batch.checks()
        context.setJobGroup(f"count-{rows}", "rows of a checked batch")
        assert batch.count() == rows
        assert not context.statusTracker().getJobIdsForGroup(f"count-{rows}")
        context.setLocalProperty("spark.jobGroup.id", None)


def test_every_column_of_loaded_rows(spark):
    feeds, store = write_feeds(spark), TableStore.default(spark, "columns")
    user = {r.user_oid: r for r in jobs.load_users(spark, feeds, store).collect()}["u1"]
    assert tuple(user)[1:] == ("u1", True, datetime(2021, 1, 3, 15, 24, 4, 800000), datetime(2021, 1, 3, 15, 25, 37, 858000), "consumer", "Email", "WI")
    brand = {r.brand_oid: r for r in jobs.load_brands(spark, feeds, store).collect()}["b1"]
    assert tuple(brand)[1:] == ("b1", "Alpha", "0100", "ALPHA", "Baking", "BAKING", "c1", "Cpgs", True)
    jobs.load_receipts(spark, feeds, store)
    items = jobs.load_receipt_items(spark, feeds, store).collect()
    assert sorted(r.receipt_item_id for r in items) == list(range(1, 8)) and store.exists("receipt_items")


def test_a_later_batch_meets_the_stored_rows(spark):
    feeds, store = write_feeds(spark, receipts=RECEIPTS + RECEIPTS[:1]), TableStore.default(spark, "append")
    early = jobs.append_receipt_batch(spark, feeds, store, split_at=datetime(2021, 2, 1))
    assert early.count() == 0
    schema = spark.createDataFrame([], "receipt_id bigint").schema
    assert store.read("receipts", schema).count() == 5


def test_stored_keys_meet_a_batch_where_they_lie(spark):
    store = TableStore.default(spark, "keys")
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "receipt_oid string")
    for ids in (("a", "A ", "b"), ("a", "c", None)):
        store.publish({STORED_RECEIPT_KEYS: ("append", [write_keys(store, STORED_RECEIPT_KEYS, rows(*ids), "receipt_oid")])})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = receipt_collisions(store, rows("A", "b", "d", "e", "E", None, None))
        assert {tuple(r) for r in found.collect()} == {("A", 3, 1), ("b", 1, 1), ("E", 0, 2)}
        joined = stored_matches(store, STORED_RECEIPT_KEYS, rows("a").toDF("key"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Only the batch is exchanged, once for each of the two stored versions.
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") <= 2


def test_item_counts_do_not_depend_on_ansi_mode(spark):
    from feedwright.plans import items
    feeds = write_feeds(spark, USERS, BRANDS, RECEIPTS)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert items.receipt_item_count(spark, feeds).first().items == 7
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
