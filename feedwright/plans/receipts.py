"""Audits and reports over the receipts feed.

Receipts are loaded one row per valid line and never deduplicated, so these
jobs expose what a person must resolve first: repeated ids, conflicting
versions, unknown users and how statuses are spelled. Joins to users go
against the users' distinct folded ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.dates import epoch_datetime, legacy_epoch_datetime, millis_between
from feedwright.functions.json import json_scalar, list_length
from feedwright.functions.text import fold
from feedwright.plans import sql_fragments as sql
from feedwright.operators.aggregates import average_by_status
from feedwright.operators.joins import flag_matches, keys_not_in
from feedwright.operators.keys import candidate_keys, comparison_keys, dedup_safety, duplicate_keys
from feedwright.operators.sketches import heavy_hitters
from feedwright.operators.surrogate import assign_ids
from feedwright.plans.extract import raw_fields
from feedwright.plans.loads import receipt_rows
from feedwright.plans.model import ITEM_LIST_PATH, RECEIPTS, USERS
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import USERS as USER_FEED
from feedwright.sources.feeds import Feeds, stage, valid_documents
from feedwright.sources.store import TableStore, export_csv

# The statuses the business question compares.
SPEND_STATUSES = ("ACCEPTED", "REJECTED")


def receipts(feeds: Feeds, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed receipt rows, one per valid line, as the receipts load makes them."""
    return receipt_rows(feeds.documents(RECEIPT_FEED), keep).select(*keep, *RECEIPTS.columns)


def known_users(feeds: Feeds) -> DataFrame:
    """The distinct ``user_oid`` values of the users feed."""
    return raw_fields(feeds.documents(USER_FEED), USERS, keep=(), only=["user_oid"]).distinct()


def receipt_dedup_safety(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether repeated receipt ids are exact re-deliveries or different versions."""
    rows = receipts(Feeds(spark, feeds_dir), keep=())
    cols = RECEIPTS.columns
    distinct = (rows.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(comparison_keys(rows, cols))])
                .agg(F.count(F.lit(1)).alias("_lines")).withColumnRenamed(f"_k{cols.index('receipt_oid')}", "receipt_oid"))
    return dedup_safety(distinct, "receipt_oid", "_lines", valid_name="rows")


def receipt_conflicting_versions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every line of the receipt ids that arrive in two or more distinct versions."""
    rows = receipts(Feeds(spark, feeds_dir), keep=("line_id", "file_name"))
    cols = RECEIPTS.columns
    versions = (rows.select(fold("receipt_oid").alias("_id"), F.struct(*comparison_keys(rows, cols)).alias("_v"))
                .groupBy("_id").agg(F.count_distinct("_v").alias("_versions"))
                .filter(F.col("_versions") > 1).select("_id"))
    kept = rows.join(versions, fold(rows["receipt_oid"]) == versions["_id"], "left_semi")
    return kept.select("line_id", "file_name", "receipt_oid", "status", "modified_at", "total_spent",
                       "item_count", "user_oid")


def duplicate_receipt_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Receipt ids on more than one valid line, with their line count."""
    docs = Feeds(spark, feeds_dir).documents(RECEIPT_FEED)
    ids = docs.select(json_scalar(F.col("doc"), "$._id['$oid']").alias("receipt_oid"))
    return duplicate_keys(ids, ["receipt_oid"])


def receipt_candidate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether the receipt id, or the id with the modify date, identifies receipt rows."""
    return candidate_keys(receipts(Feeds(spark, feeds_dir), keep=()), [["receipt_oid"], ["receipt_oid", "modified_at"]])


def receipts_unknown_user(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Receipts whose user id is ``NOT IN`` the loaded users' ids."""
    feeds = Feeds(spark, feeds_dir)
    rows = receipts(feeds).select("line_id", "receipt_oid", "user_oid")
    return keys_not_in(rows, known_users(feeds), "user_oid")


def receipt_user_reference(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every receipt with ``user_known``; orphans are kept, as the reference is not enforced."""
    feeds = Feeds(spark, feeds_dir)
    rows = receipts(feeds).select("line_id", "receipt_oid", "user_oid")
    return flag_matches(rows, known_users(feeds), ["user_oid"], flag="user_known")


def receipt_status_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Receipts, receipts with a total, and exact spend per status (folded)."""
    rows = receipts(Feeds(spark, feeds_dir), keep=())
    # Totals per spelling first (a hash aggregate); only spellings meet to pick the smallest.
    per_spelling = rows.groupBy("status").agg(F.count(F.lit(1)).alias("_n"), F.count("total_spent").alias("_t"),
                                              F.sum("total_spent").alias("_s"))
    return (per_spelling.groupBy(fold("status").alias("_f"))
            .agg(F.min("status").alias("status"), F.sum("_n").alias("receipts"),
                 F.sum("_t").alias("with_total"), F.sum("_s").cast("decimal(20,2)").alias("spend_sum"))
            .select("status", "receipts", "with_total", "spend_sum"))


def receipt_date_conversion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Creation date of each receipt line as the true instant and as the legacy conversion."""
    docs = Feeds(spark, feeds_dir).documents(RECEIPT_FEED)
    rows = docs.select("line_id", json_scalar(F.col("doc"), "$._id['$oid']").alias("receipt_oid"),
                       json_scalar(F.col("doc"), "$.createDate['$date']").try_cast("bigint").alias("created_ms"))
    rows = rows.withColumn("created_exact", epoch_datetime("created_ms")).withColumn(
        "created_legacy", legacy_epoch_datetime("created_ms"))
    return rows.withColumn("drift_ms", millis_between("created_exact", "created_legacy"))


def assign_receipt_ids(spark: SparkSession, feeds_dir: str, start: int = 1000) -> DataFrame:
    """Surrogate ids ``start + 1 .. start + n`` for the receipt rows of a load."""
    rows = receipts(Feeds(spark, feeds_dir)).select("line_id", "receipt_oid")
    return assign_ids(rows, "receipt_id", start=start).select("line_id", "receipt_oid", "receipt_id")


def user_spend_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per user id on receipts: receipts, items, exact spend and whether the user is known."""
    feeds = Feeds(spark, feeds_dir)
    docs = feeds.documents(RECEIPT_FEED)
    rows = docs.select(json_scalar(F.col("doc"), "$.userId").alias("user_oid"),
                       json_scalar(F.col("doc"), "$.totalSpent").try_cast("decimal(10,2)").alias("total_spent"),
                       list_length(F.col("doc"), ITEM_LIST_PATH).alias("_items"))
    # Totals per spelling of the id first (a hash aggregate, so the one very
    # active user is combined map-side); only spellings meet to pick the smallest.
    per_spelling = rows.groupBy("user_oid").agg(F.count(F.lit(1)).alias("_n"), F.sum("_items").alias("_i"),
                                                F.sum("total_spent").alias("_s"))
    per_user = (per_spelling.groupBy(fold("user_oid").alias("_u"))
                .agg(F.min("user_oid").alias("user_oid"), F.sum("_n").alias("receipts"),
                     F.sum("_i").cast("bigint").alias("items"),
                     F.sum("_s").cast("decimal(20,2)").alias("spend_sum")))
    flagged = flag_matches(per_user, known_users(feeds), ["user_oid"], flag="user_known")
    return flagged.select("user_oid", "receipts", "items", "spend_sum", "user_known")


def average_spend(receipt_lines: DataFrame) -> DataFrame:
    """Average total spent of ACCEPTED and of REJECTED receipts in a receipts line table.

    Status compares folded; receipts without a total are left out; a status
    with no such receipt gets 0.
    """
    rows = receipt_rows(valid_documents(stage(receipt_lines, RECEIPT_FEED)), keep=(), only=["status", "total_spent"])
    return average_by_status(rows, "status", "total_spent", SPEND_STATUSES)


def average_spend_by_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Average total spent of ACCEPTED and of REJECTED receipts (0 when there are none)."""
    return average_spend(Feeds(spark, feeds_dir).lines(RECEIPT_FEED))


def export_average_spend_csv(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the average-spend answer as a header-less CSV folder and read it back."""
    store = store or TableStore.default(spark, "exports")
    answer = average_spend_by_status(spark, feeds_dir).orderBy("status").coalesce(1)
    path = export_csv(answer, f"{store.root}/average_spend")
    return spark.read.schema("status string, avg_spend decimal(14,6)").option("header", "false").csv(path)


def approx_heavy_user_ids(spark: SparkSession, feeds_dir: str, share: float = 0.01) -> DataFrame:
    """User ids on at least ``share`` of the receipt lines, found with bounded memory."""
    docs = Feeds(spark, feeds_dir).documents(RECEIPT_FEED)
    ids = docs.select(fold(json_scalar(F.col("doc"), "$.userId")).alias("user_oid")).filter(
        F.col("user_oid").isNotNull())
    return heavy_hitters(ids, "user_oid", share, count_name="approx_lines")


# Reference SQL (DuckDB) restating each job over the line tables, for tests.

DUPLICATE_RECEIPT_IDS_SQL = sql.with_ctes(sql.RECEIPTS) + f"""
SELECT min(receipt_oid) AS receipt_oid, count(*) AS lines FROM receipts GROUP BY {sql.fold('receipt_oid')} HAVING count(*) > 1
"""

RECEIPT_STATUS_COUNTS_SQL = sql.with_ctes(sql.RECEIPTS) + f"""
SELECT min(status) AS status, count(*) AS receipts, count(total_spent) AS with_total,
       CAST(sum(total_spent) AS DECIMAL(20, 2)) AS spend_sum
FROM receipts GROUP BY {sql.fold('status')}
"""

# Mean in whole micro-units, rounded half up with integer arithmetic.
AVERAGE_SPEND_BY_STATUS_SQL = sql.with_ctes(sql.RECEIPTS) + f"""
, sums AS (
  SELECT {sql.fold('status')} AS s, CAST(sum(total_spent) * 100 AS HUGEINT) AS cents, count(total_spent) AS n
  FROM receipts WHERE total_spent IS NOT NULL GROUP BY 1
)
SELECT d.status, CAST(COALESCE(CAST((2 * cents * 10000 + n) // (2 * n) AS DECIMAL(20, 0)) * CAST(0.000001 AS DECIMAL(7, 6)), 0)
                      AS DECIMAL(14, 6)) AS avg_spend
FROM (VALUES ('ACCEPTED', 'accepted'), ('REJECTED', 'rejected')) d(status, s) LEFT JOIN sums USING (s)
"""

_KNOWN_USERS = f"known AS (SELECT DISTINCT {sql.fold('user_oid')} AS k FROM users)"

RECEIPTS_UNKNOWN_USER_SQL = sql.with_ctes(sql.USERS, sql.RECEIPTS, _KNOWN_USERS) + f"""
SELECT line_id, receipt_oid, user_oid FROM receipts
WHERE user_oid IS NOT NULL AND {sql.fold('user_oid')} NOT IN (SELECT k FROM known)
"""

RECEIPT_USER_REFERENCE_SQL = sql.with_ctes(sql.USERS, sql.RECEIPTS, _KNOWN_USERS) + f"""
SELECT line_id, receipt_oid, user_oid, COALESCE({sql.fold('user_oid')} IN (SELECT k FROM known WHERE k IS NOT NULL), false)
       AS user_known
FROM receipts
"""

RECEIPT_DATE_CONVERSION_SQL = sql.with_ctes() + f"""
SELECT line_id, receipt_oid, created_ms, epoch_ms(created_ms) AS created_exact,
       {sql.legacy_ts('c')} AS created_legacy,
       date_diff('millisecond', {sql.legacy_ts('c')}, epoch_ms(created_ms)) AS drift_ms
FROM (SELECT line_id, {sql.scalar('doc', '$._id."$oid"')} AS receipt_oid, {sql.scalar('doc', '$.createDate."$date"')} AS c,
             {sql.whole(sql.scalar('doc', '$.createDate."$date"'), 'BIGINT')} AS created_ms
      FROM staged_receipts WHERE is_valid)
"""

RECEIPT_CANDIDATE_KEYS_SQL = sql.with_ctes(sql.RECEIPTS) + f"""
SELECT key_name, rows, distinct_keys, rows = distinct_keys AS is_unique FROM (
  SELECT 'receipt_oid' AS key_name, count(*) AS rows, count(DISTINCT {{'k': {sql.fold('receipt_oid')}}}) AS distinct_keys
  FROM receipts
  UNION ALL SELECT 'receipt_oid,modified_at', count(*),
                   count(DISTINCT {{'a': {sql.fold('receipt_oid')}, 'b': modified_at}}) FROM receipts)
"""

USER_SPEND_SUMMARY_SQL = sql.with_ctes(sql.USERS, sql.RECEIPTS, _KNOWN_USERS) + f"""
, per_line AS (
  SELECT user_oid, total_spent,
         CASE json_type(item_list) WHEN 'ARRAY' THEN json_array_length(item_list) WHEN 'OBJECT' THEN 1 ELSE 0 END AS n
  FROM receipts
)
SELECT min(user_oid) AS user_oid, count(*) AS receipts, CAST(sum(n) AS BIGINT) AS items,
       CAST(sum(total_spent) AS DECIMAL(20, 2)) AS spend_sum,
       COALESCE({sql.fold('min(user_oid)')} IN (SELECT k FROM known WHERE k IS NOT NULL), false) AS user_known
FROM per_line GROUP BY {sql.fold('user_oid')}
"""

# The fourteen receipt columns, text ones folded, as rows compare when checking versions.
_RECEIPT_VERSION = ", ".join(
    sql.fold(c) if c in ("receipt_oid", "bonus_points_reason", "status", "user_oid") else c
    for c in ("receipt_oid", "bonus_points", "bonus_points_reason", "created_at", "scanned_at", "finished_at",
              "modified_at", "points_awarded_at", "purchased_at", "points_earned", "item_count", "status",
              "total_spent", "user_oid"))

RECEIPT_DEDUP_SAFETY_SQL = sql.with_ctes(sql.RECEIPTS) + f"""
, versions AS (SELECT {sql.fold('receipt_oid')} AS id, count(*) AS n FROM receipts GROUP BY {_RECEIPT_VERSION})
, per_id AS (SELECT count(*) AS r, sum(n) AS l FROM versions GROUP BY id)
SELECT CAST(COALESCE(sum(l), 0) AS BIGINT) AS rows, count(*) AS distinct_ids,
       CAST(COALESCE(sum(r), 0) AS BIGINT) AS distinct_rows,
       CAST(COALESCE(sum(l), 0) - COALESCE(sum(r), 0) AS BIGINT) AS redundant_rows,
       count(*) FILTER (WHERE r > 1) AS conflicting_ids, count(*) FILTER (WHERE r > 1) = 0 AS safe
FROM per_id
"""

RECEIPT_CONFLICTING_VERSIONS_SQL = sql.with_ctes(sql.RECEIPTS) + f"""
, versions AS (SELECT {sql.fold('receipt_oid')} AS id FROM receipts GROUP BY {_RECEIPT_VERSION})
, conflicting AS (SELECT id FROM versions GROUP BY id HAVING count(*) > 1)
SELECT line_id, file_name, receipt_oid, status, modified_at, total_spent, item_count, user_oid FROM receipts
WHERE {sql.fold('receipt_oid')} IN (SELECT id FROM conflicting)
"""
