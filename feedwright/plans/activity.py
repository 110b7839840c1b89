"""How brands and users develop from month to month.

Reports count each receipt once, in its latest version, in the calendar month
in which it was scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.text import fold
from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.plans.brands import brands
from feedwright.plans.extract import convert, raw_fields
from feedwright.plans.items import with_brand_or_fallback
from feedwright.plans.loads import item_rows, latest_versions, receipt_rows
from feedwright.plans.model import USERS
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import USERS as USER_FEED
from feedwright.sources.feeds import Feeds


def _month(moment: str) -> Column:
    return F.trunc(F.col(moment).cast("date"), "month")


def _scanned(feeds: Feeds, fields: list[str]) -> DataFrame:
    """Latest receipt versions that have a scan date: ``line_id``, ``month`` and ``fields``."""
    ensure_checkpoint_dir(feeds.spark)
    rows = receipt_rows(feeds.documents(RECEIPT_FEED), keep=("line_id", "arrived_at"),
                        only=["receipt_oid", "modified_at", "scanned_at", *fields]).checkpoint()
    return latest_versions(rows).filter("scanned_at is not null").select("line_id", _month("scanned_at").alias("month"), *fields)


def top_brands_by_month(spark: SparkSession, feeds_dir: str, places: int = 5) -> DataFrame:
    """The ``places`` brands on most receipts of each month, beside their values of the month before.

    Equal counts share a rank, so a month can list more brands than ``places``.
    """
    feeds = Feeds(spark, feeds_dir)
    known = brands(feeds)
    items = item_rows(feeds.documents(RECEIPT_FEED)).select("line_id", "barcode", "brand_code")
    found = with_brand_or_fallback(items, known).select("line_id", fold("brand_oid").alias("_brand")).filter("_brand is not null").distinct()
    counts = found.join(_scanned(feeds, []), "line_id").groupBy("month", "_brand").agg(F.count("*").alias("receipts"))
    # One row per month and brand by now: the window ranks brands, not receipts.
    ranked = counts.withColumn("month_rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("receipts")))).checkpoint()
    before = ranked.select(F.add_months("month", 1).alias("month"), "_brand", F.col("receipts").alias("previous_receipts"),
                           F.col("month_rank").alias("previous_rank"))
    names = known.groupBy(fold("brand_oid").alias("_brand")).agg(F.min("brand_oid").alias("brand_oid"), F.min("name").alias("brand_name"))
    return (ranked.filter(F.col("month_rank") <= places).join(before, ["month", "_brand"], "left").join(names, "_brand")
            .select("month", "brand_oid", "brand_name", "receipts", "month_rank",
                    F.coalesce("previous_receipts", F.lit(0)).alias("previous_receipts"), "previous_rank"))


def signup_cohort_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per sign-up month and months since: active users, their receipts and their spend.

    A user signed up at the earliest creation date of any line that names them;
    users without one are left out. Receipts scanned before sign-up count in negative months.
    """
    feeds = Feeds(spark, feeds_dir)
    users = convert(raw_fields(feeds.documents(USER_FEED), USERS, keep=(), only=["user_oid", "created_at"]), USERS, count_errors=False)
    ensure_checkpoint_dir(spark)
    joined = (users.filter("user_oid is not null").groupBy(fold("user_oid").alias("_user")).agg(F.min("created_at").alias("_first"))
              .filter("_first is not null").select("_user", _month("_first").alias("cohort_month")).checkpoint())
    sizes = joined.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    # One row per user and month before the join, so a very active user weighs no more than others.
    active = (_scanned(feeds, ["user_oid", "total_spent"]).groupBy(fold("user_oid").alias("_user"), "month")
              .agg(F.count("*").alias("n"), F.sum("total_spent").alias("spend")))
    since = F.months_between("month", "cohort_month").cast("int")
    return (active.join(joined, "_user").groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count("*").alias("active_users"), F.sum("n").alias("receipts"), F.sum("spend").cast("decimal(20,2)").alias("spend_sum"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_users", "active_users", "receipts", "spend_sum",
                    (F.col("active_users") / F.col("cohort_users")).alias("active_share")))
