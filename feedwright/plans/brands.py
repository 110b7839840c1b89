"""Audits of the brands feed: repeated ids, shared barcodes and usable lookup keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.json import json_scalar
from feedwright.functions.text import fold
from feedwright.plans import sql_fragments as sql
from feedwright.operators.components import connected_components
from feedwright.operators.keys import (
    candidate_keys,
    dedup_safety,
    duplicate_keys,
    key_frequency,
    order_by_frequency,
    rows_sharing_key,
    rows_with_keys,
)
from feedwright.plans.loads import LINES, brand_rows, item_rows
from feedwright.plans.model import BRANDS
from feedwright.sources.feeds import BRANDS as BRAND_FEED
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import Feeds

# Barcodes known to be shared by several products in the brands export.
PROBLEM_BARCODES = ("730164000013", "730164007932", "730164047527", "730164314567", "2400")


def _brand_texts(feeds: Feeds) -> DataFrame:
    docs = feeds.documents(BRAND_FEED)
    return docs.select(json_scalar(F.col("doc"), "$._id['$oid']").alias("brand_oid"),
                       json_scalar(F.col("doc"), "$.barcode").alias("barcode"),
                       json_scalar(F.col("doc"), "$.brandCode").alias("brand_code"))


def brands(feeds: Feeds) -> DataFrame:
    """Deduplicated brand rows as the brands load returns them, without the id."""
    return brand_rows(feeds.documents(BRAND_FEED)).select(*BRANDS.columns)


def duplicate_brand_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Brand ids on more than one valid line, before deduplication."""
    return duplicate_keys(_brand_texts(Feeds(spark, feeds_dir)), ["brand_oid"])


def brand_dedup_safety(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether whole-row deduplication leaves one row per brand id."""
    rows = brand_rows(Feeds(spark, feeds_dir).documents(BRAND_FEED))
    return dedup_safety(rows, "brand_oid", LINES)


def brand_barcode_frequency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Valid brand lines per barcode, fewest first."""
    counts = key_frequency(_brand_texts(Feeds(spark, feeds_dir)), ["barcode"])
    return order_by_frequency(counts, ["barcode"])


def brand_code_pair_frequency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Valid brand lines per (barcode, brand code), fewest first."""
    counts = key_frequency(_brand_texts(Feeds(spark, feeds_dir)), ["barcode", "brand_code"])
    return order_by_frequency(counts, ["barcode", "brand_code"])


def shared_barcode_brands(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct brand rows behind each barcode that several distinct rows carry."""
    return rows_sharing_key(brands(Feeds(spark, feeds_dir)), "barcode").orderBy("barcode", "brand_oid")


def brand_candidate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Which column sets identify deduplicated brand rows uniquely."""
    keys = [["brand_oid"], ["barcode"], ["brand_code"], ["barcode", "brand_code"]]
    return candidate_keys(brands(Feeds(spark, feeds_dir)), keys)


def brands_by_barcode_list(spark: SparkSession, feeds_dir: str,
                           barcodes: Sequence[str] = PROBLEM_BARCODES) -> DataFrame:
    """Distinct brand rows whose barcode is in ``barcodes`` (folded comparison)."""
    rows = rows_with_keys(brands(Feeds(spark, feeds_dir)), "barcode", barcodes)
    return rows.orderBy("barcode", "brand_oid")


def brand_code_case_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Brand codes spelled differently that fold to the same code, across brands and items."""
    feeds = Feeds(spark, feeds_dir)
    codes = (brands(feeds).select("brand_code", F.lit(1).alias("_b"), F.lit(0).alias("_i"))
             .unionByName(item_rows(feeds.documents(RECEIPT_FEED))
                          .select("brand_code", F.lit(0).alias("_b"), F.lit(1).alias("_i")))
             .filter(F.col("brand_code").isNotNull()))
    # Pre-aggregate per raw spelling, then per folded code: each step is a
    # partial aggregate, so a very common code never lands on one task whole.
    per_text = codes.groupBy("brand_code").agg(F.sum("_b").alias("_b"), F.sum("_i").alias("_i"))
    return (per_text.groupBy(fold("brand_code").alias("folded_code"))
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sum("_b").cast("bigint").alias("brand_rows"),
                 F.sum("_i").cast("bigint").alias("item_rows"))
            .filter(F.col("variants") > 1))


def brand_collision_components(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Brand documents linked (transitively) by a shared barcode or brand code."""
    rows = brands(Feeds(spark, feeds_dir))
    links = (rows.select("brand_oid", F.concat(F.lit("b:"), fold("barcode")).alias("link"))
             .unionByName(rows.select("brand_oid", F.concat(F.lit("c:"), fold("brand_code")).alias("link")))
             .filter(F.col("brand_oid").isNotNull()))
    nodes = rows.select("brand_oid").filter(F.col("brand_oid").isNotNull()).distinct()
    labels = connected_components(nodes, links.filter(F.col("link").isNotNull()), "brand_oid", "link")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component_id").filter(F.col("component_size") > 1)
            .select("brand_oid", "component_id", "component_size"))


# Reference SQL (DuckDB) restating each job over the line tables, for tests.

_BRAND_TEXTS = ("brand_texts AS (SELECT " + ", ".join(
    f"{sql.scalar('doc', sql.BRAND_PATHS[c])} AS {c}" for c in ("brand_oid", "barcode", "brand_code"))
    + " FROM staged_brands WHERE is_valid)")
_BRAND_COLUMNS = "brand_oid, name, barcode, brand_code, category, category_code, cpg_oid, cpg_ref, is_top_brand"

DUPLICATE_BRAND_IDS_SQL = sql.with_ctes(_BRAND_TEXTS) + f"""
SELECT min(brand_oid) AS brand_oid, count(*) AS lines FROM brand_texts GROUP BY {sql.fold('brand_oid')} HAVING count(*) > 1
"""

BRAND_DEDUP_SAFETY_SQL = sql.with_ctes(sql.BRANDS) + f"""
SELECT CAST(sum(l) AS BIGINT) AS valid_lines, count(*) AS distinct_ids, CAST(sum(r) AS BIGINT) AS distinct_rows,
       CAST(sum(l) - sum(r) AS BIGINT) AS redundant_rows, count(*) FILTER (WHERE r > 1) AS conflicting_ids,
       count(*) FILTER (WHERE r > 1) = 0 AS safe
FROM (SELECT count(*) AS r, sum(lines) AS l FROM brands GROUP BY {sql.fold('brand_oid')})
"""

BRAND_BARCODE_FREQUENCY_SQL = sql.with_ctes(_BRAND_TEXTS) + f"""
SELECT min(barcode) AS barcode, count(*) AS lines FROM brand_texts GROUP BY {sql.fold('barcode')}
ORDER BY lines, barcode NULLS FIRST
"""

BRAND_CODE_PAIR_FREQUENCY_SQL = sql.with_ctes(_BRAND_TEXTS) + f"""
SELECT min(barcode) AS barcode, min(brand_code) AS brand_code, count(*) AS lines FROM brand_texts
GROUP BY {sql.fold('barcode')}, {sql.fold('brand_code')}
ORDER BY lines, barcode NULLS FIRST, brand_code NULLS FIRST
"""

SHARED_BARCODE_BRANDS_SQL = sql.with_ctes(sql.BRANDS) + f"""
SELECT {_BRAND_COLUMNS} FROM brands
WHERE {sql.fold('barcode')} IN (SELECT {sql.fold('barcode')} FROM brands WHERE barcode IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)
ORDER BY barcode, brand_oid
"""

BRAND_CANDIDATE_KEYS_SQL = sql.with_ctes(sql.BRANDS) + f"""
SELECT key_name, rows, distinct_keys, rows = distinct_keys AS is_unique FROM (
  SELECT 'brand_oid' AS key_name, count(*) AS rows, count(DISTINCT {{'k': {sql.fold('brand_oid')}}}) AS distinct_keys FROM brands
  UNION ALL SELECT 'barcode', count(*), count(DISTINCT {{'k': {sql.fold('barcode')}}}) FROM brands
  UNION ALL SELECT 'brand_code', count(*), count(DISTINCT {{'k': {sql.fold('brand_code')}}}) FROM brands
  UNION ALL SELECT 'barcode,brand_code', count(*),
                   count(DISTINCT {{'a': {sql.fold('barcode')}, 'b': {sql.fold('brand_code')}}}) FROM brands)
"""

BRANDS_BY_BARCODE_LIST_SQL = sql.with_ctes(sql.BRANDS) + f"""
SELECT {_BRAND_COLUMNS} FROM brands
WHERE {sql.fold('barcode')} IN ({', '.join(f"'{b.lower()}'" for b in PROBLEM_BARCODES)})
ORDER BY barcode, brand_oid
"""

BRAND_CODE_CASE_COLLISIONS_SQL = sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS) + f"""
SELECT {sql.fold('brand_code')} AS folded_code, count(DISTINCT brand_code) AS variants,
       count(*) FILTER (WHERE src = 'b') AS brand_rows, count(*) FILTER (WHERE src = 'i') AS item_rows
FROM (SELECT brand_code, 'b' AS src FROM brands UNION ALL SELECT brand_code, 'i' FROM items)
WHERE brand_code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT brand_code) > 1
"""

# Components as reachability: every node reaches itself and, through a shared
# folded barcode or brand code, its neighbours; the closure is the component.
BRAND_COLLISION_COMPONENTS_SQL = sql.with_ctes(sql.BRANDS).replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, links AS (
  SELECT brand_oid, 'b:' || {sql.fold('barcode')} AS link FROM brands WHERE brand_oid IS NOT NULL AND barcode IS NOT NULL
  UNION SELECT brand_oid, 'c:' || {sql.fold('brand_code')} FROM brands WHERE brand_oid IS NOT NULL AND brand_code IS NOT NULL
), edges AS (
  SELECT DISTINCT a.brand_oid AS x, b.brand_oid AS y FROM links a JOIN links b ON a.link = b.link
), reach(x, y) AS (
  SELECT x, y FROM edges
  UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x
)
SELECT x AS brand_oid, min(y) AS component_id, count(DISTINCT y) AS component_size
FROM reach GROUP BY x HAVING count(DISTINCT y) > 1
"""
