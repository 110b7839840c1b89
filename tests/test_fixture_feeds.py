"""Jobs on small made-up feeds whose answers are known by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from feeds import BRANDS, RECEIPTS, USERS, write_feeds
from feedwright.plans import brands, checks, items, jobs, receipts
from feedwright.plans.loads import scan_tables
from feedwright.sources.store import TableStore


@pytest.fixture(scope="module")
def feeds(spark):
    return write_feeds(spark)


def test_brand_keys(spark, feeds):
    assert [tuple(r) for r in brands.brand_barcode_frequency(spark, feeds).collect()] == [("0200", 1), ("0100", 2)]
    shared = [r.brand_oid for r in brands.shared_barcode_brands(spark, feeds).collect()]
    assert shared == ["b1", "b2"]
    keys = {r.key_name: r.is_unique for r in brands.brand_candidate_keys(spark, feeds).collect()}
    assert keys["barcode"] is False and keys["barcode,brand_code"] is True


def test_receipt_audits(spark, feeds):
    assert receipts.duplicate_receipt_ids(spark, feeds).count() == 0
    assert [(r.receipt_oid, r.user_oid) for r in receipts.receipts_unknown_user(spark, feeds).collect()] == [("r2", "u9")]
    spend = {r.status: r.avg_spend for r in receipts.average_spend_by_status(spark, feeds).collect()}
    assert spend == {"ACCEPTED": Decimal("0.000000"), "REJECTED": Decimal("7.625000")}


def test_items(spark, feeds):
    count = items.receipt_item_count(spark, feeds).first()
    assert (count.items, count.receipts_with_items, count.receipts_without_items) == (7, 2, 2)
    profile = items.item_missing_profile(spark, feeds).first()
    assert (profile.no_barcode, profile.no_both) == (3, 2)
    eff = {(r.receipt_oid, r.item_pos): r.effective_barcode for r in items.item_effective_barcode(spark, feeds).collect()}
    assert [eff[("r2", p)] for p in range(4)] == ["0300", None, None, None]
    cover = {r.key_set: r.unmatched for r in items.brand_match_coverage(spark, feeds).collect()}
    assert cover == {"barcode,brand_code": 5, "barcode": 4, "brand_code": 4}
    binary = {r.key_set: r.unmatched for r in items.brand_match_coverage_binary(spark, feeds).collect()}
    assert binary == {"barcode,brand_code": 6, "barcode": 4, "brand_code": 5}


def _loaded(spark, feeds, namespace):
    store = TableStore.default(spark, namespace)
    return store, jobs.full_refresh(spark, feeds, store)


def test_full_refresh_writes_clean_feeds_and_is_repeatable(spark, feeds):
    store, report = _loaded(spark, feeds, "fixture-refresh")
    rows = {r.table_name: (r.batch_rows, r.violations, r.written) for r in report.collect()}
    assert rows == {"users": (2, 0, True), "brands": (3, 0, True), "receipts": (4, 0, True),
                    "receipt_items": (7, 0, True)}
    first = {r.table_name: r.stored_rows for r in scan_tables(store).collect()}
    assert first == {"users": 2, "brands": 3, "receipts": 4, "receipt_items": 7}
    jobs.full_refresh(spark, feeds, store)
    assert {r.table_name: r.stored_rows for r in scan_tables(store).collect()} == first


@pytest.mark.parametrize("change, table", [
    (lambda u, b, r: (u[:1] + [u[1].replace('"WI"', '"MN"')] + u[2:], b, r), "users"),
    (lambda u, b, r: (u, b + ['{"_id":{"$oid":"b4"},"name":"Delta","barcode":"0200","cpg":{"$id":{"$oid":"c2"},"$ref":"Cpgs"}}'], r), "brands"),
    (lambda u, b, r: (u, b, r + r[:1]), "receipts"),
    (lambda u, b, r: (u, b, r[:3] + [r[3].replace(',"userId":"u2"', "")]), "receipts"),
    (lambda u, b, r: (u, b, r[:3] + [r[3].replace('"REJECTED"', '"REJECTED_ALL"')]), "receipts"),
    (lambda u, b, r: (u, b, r[:2] + [r[2].replace("5.25", '"abc"')] + r[3:]), "receipts"),
])
def test_each_failure_blocks_the_refresh(spark, change, table):
    feeds = write_feeds(spark, *change(USERS, BRANDS, RECEIPTS))
    store = TableStore.default(spark, f"fixture-fail-{abs(hash(str(change)))}")
    report = {r.table_name: r for r in jobs.full_refresh(spark, feeds, store).collect()}
    assert report[table].violations > 0
    assert not any(r.written for r in report.values())
    assert all(r.stored_rows == 0 for r in scan_tables(store).collect())


def test_legacy_dates_collapse_same_day_versions(spark):
    later = USERS[1].replace("1609687537858", "1609687538858")
    feeds = write_feeds(spark, USERS[:1] + [later] + USERS[2:])
    exact = jobs.load_users(spark, feeds, TableStore.default(spark, "fixture-exact"))
    legacy = jobs.load_users_legacy_dates(spark, feeds, TableStore.default(spark, "fixture-legacy"))
    assert exact.count() == 3 and legacy.count() == 2


def test_items_before_receipts_are_rejected(spark, feeds):
    store = TableStore.default(spark, "fixture-items-first")
    jobs.load_receipt_items(spark, feeds, store)
    assert not store.exists("receipt_items")
    report = {(r.table_name, r.rule): r.violations for r in checks.load_check_report(spark, feeds, store).collect()}
    assert len(report) == 20 and report[("receipt_items", "reference")] == 0
