"""Small line tables built by the tests, written as a feed folder."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

BOM = "﻿"

# Made-up export lines for the tests: an exact copy, missing optional fields,
# a cut-off line and a bare scalar.
USERS = [
    BOM + '{"_id":{"$oid":"u1"},"active":true,"createdDate":{"$date":1609687444800},"lastLogin":{"$date":1609687537858},"role":"consumer","signUpSource":"Email","state":"WI"}',
    '{"_id":{"$oid":"u1"},"active":true,"createdDate":{"$date":1609687444800},"lastLogin":{"$date":1609687537858},"role":"consumer","signUpSource":"Email","state":"WI"}',
    '{"_id":{"$oid":"u2"},"active":false,"createdDate":{"$date":1609459200000},"role":"staff"}',
    '{"_id":{"$oid":"u3"},"active":',
    "42",
]

# A barcode shared by two products, and a brand with no code.
BRANDS = [
    '{"_id":{"$oid":"b1"},"name":"Alpha","barcode":"0100","brandCode":"ALPHA","category":"Baking","categoryCode":"BAKING","cpg":{"$id":{"$oid":"c1"},"$ref":"Cpgs"},"topBrand":true}',
    '{"_id":{"$oid":"b2"},"name":"Beta","barcode":"0100","brandCode":"BETA","cpg":{"$id":{"$oid":"c1"},"$ref":"Cpgs"},"topBrand":false}',
    '{"_id":{"$oid":"b3"},"name":"Gamma","barcode":"0200","cpg":{"$id":{"$oid":"c2"},"$ref":"Cpgs"}}',
]

# A code differing by case and a trailing space, flagged barcodes, an unknown
# user, an empty and a missing item list, quoted and bare numbers, a missing total.
RECEIPTS = [
    '{"_id":{"$oid":"r1"},"createDate":{"$date":1609687531000},"dateScanned":{"$date":1609687531000},"modifyDate":{"$date":1609687536000},"rewardsReceiptStatus":"FINISHED","totalSpent":"26.00","userId":"u1","rewardsReceiptItemList":[{"barcode":"0100","brandCode":"ALPHA","finalPrice":"20.00","quantityPurchased":2,"partnerItemId":"1"},{"barcode":"0100","brandCode":"beta ","finalPrice":5.5,"quantityPurchased":"1"},{"barcode":"0200"}]}',
    '{"_id":{"$oid":"r2"},"createDate":{"$date":1609687531000},"dateScanned":{"$date":1609687531000},"modifyDate":{"$date":1609687536000},"rewardsReceiptStatus":"REJECTED","totalSpent":"10.00","userId":"u9","rewardsReceiptItemList":[{"needsFetchReview":true,"needsFetchReviewReason":"USER_FLAGGED","userFlaggedBarcode":"0300"},{"barcode":"0400","needsFetchReviewReason":"USER_FLAGGED"},{"brandCode":"ALPHA"},{}]}',
    '{"_id":{"$oid":"r3"},"createDate":{"$date":1609687531000},"dateScanned":{"$date":1609687531000},"modifyDate":{"$date":1609687536000},"rewardsReceiptStatus":"REJECTED","totalSpent":5.25,"userId":"u2","rewardsReceiptItemList":[]}',
    '{"_id":{"$oid":"r4"},"createDate":{"$date":1609687531000},"dateScanned":{"$date":1609687531000},"modifyDate":{"$date":1609687536000},"rewardsReceiptStatus":"REJECTED","userId":"u2"}',
]

ARRIVED = datetime(2021, 1, 5, tzinfo=timezone.utc)


def write_feeds(spark: SparkSession, users=USERS, brands=BRANDS, receipts=RECEIPTS, ereceipts=()) -> str:
    """Write the three feeds as line tables in a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="run-feeds-", dir="/tmp")
    for name, lines in (("user_feed", users), ("brand_feed", brands)):
        rows = [(i + 1, f"{name}.json", i + 1, text) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, payload string") \
            .coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    for name, lines in (("receipt_feed", receipts), ("ereceipt_feed", ereceipts)):
        rows = [(i + 1, f"{name}.json", i + 1, ARRIVED, text) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, arrived_at timestamp, payload string") \
            .coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
