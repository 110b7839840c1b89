"""Approximate jobs on the shared tables against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from feedwright.functions.json import json_scalar
from feedwright.functions.text import fold
from feedwright.plans import receipts
from feedwright.sources.feeds import Feeds


def test_heavy_user_ids_within_bounds(spark):
    folder = data_dir("odd")
    docs = Feeds(spark, folder).documents("receipts")
    ids = docs.select(fold(json_scalar(F.col("doc"), "$.userId")).alias("u")).filter("u IS NOT NULL")
    exact = {r.u: r["count"] for r in ids.groupBy("u").count().collect()}
    n = sum(exact.values())
    got = {r.user_oid: r.approx_lines for r in receipts.approx_heavy_user_ids(spark, folder).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(got[u] - exact[u]) <= 0.001 * n for u in got)
