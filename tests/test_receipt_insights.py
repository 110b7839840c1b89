"""Reconciliation, brand fallbacks, latest versions and monthly activity on small made-up feeds."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from conftest import data_dir
from feeds import write_feeds
from feedwright.plans import activity, items, jobs, reconcile
from feedwright.sources.store import TableStore

JAN, FEB = 1610000000000, 1612500000000  # 7 January and 5 February 2021


def receipt(oid, lines, scanned=JAN, modified=JAN, **fields):
    return json.dumps({"_id": {"$oid": oid}, "createDate": {"$date": JAN}, "dateScanned": {"$date": scanned}, "rewardsReceiptStatus": "FINISHED",
                       "modifyDate": {"$date": modified}, "rewardsReceiptItemList": lines, **fields})


def item(barcode=None, code=None, price=None, n=None, text=None):
    found = {"barcode": barcode, "brandCode": code, "finalPrice": price, "quantityPurchased": n, "description": text}
    return {k: v for k, v in found.items() if v is not None}


# Made up for these tests: two barcodes of one product each, and one shared by two.
BRANDS = [json.dumps({"_id": {"$oid": o}, "name": n, "barcode": b, "brandCode": c, "cpg": {"$id": {"$oid": "c"}, "$ref": "Cpgs"}})
          for o, n, b, c in (("b1", "Alpha", "1", "A"), ("b2", "Beta", "2", "B"), ("b3", "Gamma", "2", "C"), ("b4", "Delta", "4", "D"))]
USERS = [json.dumps({"_id": {"$oid": o}, "active": True, "createdDate": {"$date": d}}) for o, d in (("u1", JAN), ("U1 ", FEB), ("u2", JAN), ("u3", FEB))]
RECEIPTS = [
    receipt("r1", [item("1", "a ", "2.50", 2, "Tea"), item("1", "X", 1, None, "tea ")], totalSpent="3.50", purchasedItemCount=2, userId="u1"),
    receipt("r2", [item("2", "B", "1.00", 3, "Tea"), item("2", None, None, 1, "TEA")], totalSpent="1.01", purchasedItemCount=5, userId="U1"),
    receipt("R2 ", [item("4", "D", "1.00", 3)], FEB, FEB, totalSpent="1.00", purchasedItemCount=3, userId="u1"),
    receipt("r3", [], FEB, totalSpent="0.00", purchasedItemCount=1, userId="u9"),
    receipt("r4", {"barcode": "4"}, FEB, purchasedItemCount="x", userId="u3"),
    '{"_id":',
]


@pytest.fixture(scope="module")
def feeds(spark):
    return write_feeds(spark, USERS, BRANDS, RECEIPTS, RECEIPTS[1:2])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_totals_that_disagree_with_the_items(spark, feeds):
    spend = rows(reconcile.receipt_spend_mismatch(spark, feeds))
    one = (2, 1)
    assert sorted(r[0] for r in spend) == ["ereceipts", "receipts"]
    assert {r[2:] for r in spend} == {("r2", Decimal("1.01"), Decimal("1.00"), Decimal("0.01"), *one)}
    counts = sorted(rows(reconcile.receipt_item_count_mismatch(spark, feeds)))
    assert counts == [("ereceipts", 1, "r2", 5, 2, 4, 3), ("receipts", 2, "r2", 5, 2, 4, 3), ("receipts", 4, "r3", 1, 0, 0, 1)]


def test_brand_by_both_codes_or_by_unshared_barcode(spark, feeds):
    found = {(r.line_id, r.item_pos): (r.brand_oid, r.matched_on) for r in items.brand_lookup_fallback(spark, feeds).collect()}
    assert found == {(1, 0): ("b1", "barcode,brand_code"), (1, 1): ("b1", "barcode"), (2, 0): ("b2", "barcode,brand_code"),
                     (2, 1): (None, "none"), (3, 0): ("b4", "barcode,brand_code"), (5, 0): ("b4", "barcode")}


def test_brand_codes_suggested_from_equal_descriptions(spark, feeds):
    (only,) = items.suggest_brand_codes(spark, feeds).collect()
    assert (only.line_id, only.item_pos, only.suggested_code, only.support, only.donors) == (2, 1, "B", 1, 3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listed_items_without_barcode_equal_their_count(spark, scale):
    folder = data_dir(scale)
    profile = items.item_missing_profile(spark, folder).first()
    assert items.items_missing_effective_barcode(spark, folder).count() == profile.no_effective_barcode


def test_latest_version_of_each_receipt_is_loaded(spark, feeds, tmp_path):
    store = TableStore(spark, str(tmp_path))
    loaded = jobs.load_receipts_latest_version(spark, feeds, store).collect()
    assert sorted(r.line_id for r in loaded) == [1, 3, 4, 5] and sorted(r.receipt_id for r in loaded) == [1, 2, 3, 4]
    assert [r.line_id for r in store.read("receipts_superseded", "line_id bigint").collect()] == [2]
    assert [r.line_id for r in store.read("receipts_rejects", "line_id bigint").collect()] == [6]


def test_monthly_brands_and_cohorts(spark, feeds):
    top = sorted(rows(activity.top_brands_by_month(spark, feeds)))
    assert top == [(date(2021, 1, 1), "b1", "Alpha", 1, 1, 0, None), (date(2021, 2, 1), "b4", "Delta", 2, 1, 0, None)]
    cohorts = sorted(rows(activity.signup_cohort_activity(spark, feeds)))
    assert cohorts == [(date(2021, 1, 1), 0, 2, 1, 1, Decimal("3.50"), 0.5), (date(2021, 1, 1), 1, 2, 1, 1, Decimal("1.00"), 0.5),
                       (date(2021, 2, 1), 0, 1, 1, 1, None, 1.0)]
