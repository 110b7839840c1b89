"""Jobs over receipt items: counts, missing codes and the lookup to brands.

Items are unnested from every valid receipt line (a lone object counts as one
item), repeats kept, each with the ``line_id`` of its receipt line. Items match
a brand when barcode and brand code are both equal (folded) and non-null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.json import list_length
from feedwright.functions.text import conditional_key, fold
from feedwright.plans import sql_fragments as sql
from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.operators.containment import names_in_texts, tidy
from feedwright.operators.joins import flag_matches, lookup, match_coverage, unmatched_rows
from feedwright.operators.profile import missing_profile
from feedwright.plans.brands import brands
from feedwright.plans.loads import item_rows
from feedwright.plans.model import ITEM_LIST_PATH, RECEIPT_ITEMS
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import Feeds

BRAND_KEY = ["barcode", "brand_code"]

# Review reason that marks an item whose barcode the user corrected.
USER_FLAGGED = "USER_FLAGGED"


def items(feeds: Feeds) -> DataFrame:
    """Typed item rows with the ``line_id`` of their receipt line."""
    return item_rows(feeds.documents(RECEIPT_FEED))


def effective_barcode() -> F.Column:
    """The user-flagged barcode for user-flagged items, else the printed one (not a fallback)."""
    return conditional_key("review_reason", USER_FLAGGED, "flagged_barcode", "barcode")


def receipt_item_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items unnested from all valid receipt lines, and receipts with and without items."""
    docs = Feeds(spark, feeds_dir).documents(RECEIPT_FEED)
    n = list_length(F.col("doc"), ITEM_LIST_PATH)
    return docs.select(n.alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("items"),
        F.count_if(F.col("_n") > 0).alias("receipts_with_items"),
        F.count_if(F.col("_n") == 0).alias("receipts_without_items"))


def item_missing_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How many items lack a barcode, a brand code, both, or an effective barcode."""
    rows = items(Feeds(spark, feeds_dir)).withColumn("effective_barcode", effective_barcode())
    return missing_profile(rows, {
        "no_barcode": ["barcode"],
        "no_brand_code": ["brand_code"],
        "no_both": ["barcode", "brand_code"],
        "no_effective_barcode": ["effective_barcode"],
    }, total_name="items")


def items_missing_codes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items with neither barcode nor brand code, which no brand can claim."""
    rows = items(Feeds(spark, feeds_dir))
    return (rows.filter(F.col("barcode").isNull() & F.col("brand_code").isNull())
            .select("line_id", "item_pos", "receipt_oid", "description", "review_reason"))


def item_effective_barcode(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each item's effective barcode beside the printed and the flagged one."""
    rows = items(Feeds(spark, feeds_dir))
    return rows.select("line_id", "item_pos", "receipt_oid", "barcode", "flagged_barcode", "review_reason",
                       effective_barcode().alias("effective_barcode"))


def items_missing_effective_barcode(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items left without a barcode after user-flagged barcodes are applied, with all their fields."""
    rows = items(Feeds(spark, feeds_dir))
    return rows.filter(effective_barcode().isNull()).select("line_id", "item_pos", *[c for c in RECEIPT_ITEMS.columns if c != "item_pos"])


def with_brand_or_fallback(rows: DataFrame, b: DataFrame) -> DataFrame:
    """``rows`` with the brand that matches both codes, else the only brand with the barcode.

    Adds ``brand_oid``, ``brand_name``, ``category`` and ``matched_on``. A row that matches
    several brands on both codes appears once for each; a row without a brand appears once.
    """
    details = F.struct(F.col("brand_oid"), F.col("name").alias("brand_name"), F.col("category"))
    sole = (b.filter("barcode is not null").groupBy(fold("barcode").alias("barcode"))
            .agg(F.count("*").alias("_n"), F.first(details).alias("_brand")).filter("_n = 1"))
    both = b.select(*BRAND_KEY, details.alias("_brand"))
    found = lookup(rows, both, BRAND_KEY, BRAND_KEY, [both["_brand"].alias("_both")])
    found = lookup(found, sole, ["barcode"], ["barcode"], [sole["_brand"].alias("_sole")])
    matched = (F.when(F.col("_both").isNotNull(), "barcode,brand_code").when(F.col("_sole").isNotNull(), "barcode").otherwise("none"))
    return found.select(*rows.columns, F.coalesce("_both", "_sole").alias("_brand"), matched.alias("matched_on")).select(
        *rows.columns, "_brand.*", "matched_on")


def brand_lookup_fallback(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items with their brand by both codes, else by an unshared barcode, and which key matched."""
    feeds = Feeds(spark, feeds_dir)
    return with_brand_or_fallback(items(feeds).select("line_id", "item_pos", "receipt_oid", *BRAND_KEY), brands(feeds))


def brands_named_in_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Brands whose name stands, exactly or nearly, in the text of an item that no code ties to a brand.

    ``similarity`` is the share of the name's three-character pieces that the item's brand code
    and description hold; 0.8 of them must be there.
    """
    ensure_checkpoint_dir(spark)
    feeds = Feeds(spark, feeds_dir)
    known = brands(feeds).checkpoint()
    rows = items(feeds).select("line_id", "item_pos", "receipt_oid", "description", *BRAND_KEY)
    text = tidy(F.concat_ws(" ", "brand_code", "description"))
    open_ = (with_brand_or_fallback(rows, known).filter("matched_on = 'none'")
             .select("line_id", "item_pos", "receipt_oid", text.alias("text")).checkpoint())
    named = known.select(tidy(F.col("name")).alias("name"), "brand_oid", F.col("name").alias("brand_name"))
    found = names_in_texts(named.filter("name is not null").select("name"), open_.select("text"))
    return open_.join(found.join(named, "name"), "text").select("line_id", "item_pos", "receipt_oid", "brand_oid", "brand_name", "similarity")


def suggest_brand_codes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """For items without a brand code, the code that most items of the same description carry.

    Of equally frequent codes the smallest is suggested. ``support`` items carry it, of
    ``donors`` items that have the description and any code.
    """
    ensure_checkpoint_dir(spark)
    rows = (items(Feeds(spark, feeds_dir)).filter("description is not null")
            .select("line_id", "item_pos", "receipt_oid", "description", "brand_code").checkpoint())
    spelled = (rows.filter("brand_code is not null").groupBy(fold("description").alias("_text"), "brand_code").agg(F.count("*").alias("n")))
    codes = spelled.groupBy("_text", fold("brand_code").alias("_code")).agg(F.sum("n").alias("n"), F.min("brand_code").alias("shown"))
    best = (codes.groupBy("_text").agg(F.min(F.struct((-F.col("n")).alias("less"), F.col("shown"))).alias("b"), F.sum("n").alias("donors"))
            .select("_text", F.col("b.shown").alias("suggested_code"), (-F.col("b.less")).alias("support"), "donors"))
    lacking = rows.filter("brand_code is null").withColumn("_text", fold("description"))
    return lacking.join(best, "_text").select("line_id", "item_pos", "receipt_oid", "description", "suggested_code", "support",
                                              "donors", (F.col("support") / F.col("donors")).alias("share"))


def _items_with_brand(feeds: Feeds) -> DataFrame:
    rows = items(feeds).select("line_id", "item_pos", "receipt_oid", "barcode", "brand_code", "quantity",
                               "final_price")
    b = brands(feeds)
    return lookup(rows, b, BRAND_KEY, BRAND_KEY,
                  [b["brand_oid"].alias("brand_oid"), b["name"].alias("brand_name"), b["category"].alias("category")])


def items_with_brand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items with the details of every brand matching both codes; unmatched items once, with NULLs."""
    return _items_with_brand(Feeds(spark, feeds_dir)).select(
        "line_id", "item_pos", "receipt_oid", "barcode", "brand_code", "brand_oid", "brand_name", "category")


def items_unmatched_brand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Items that match no brand on both codes, including those missing a code."""
    feeds = Feeds(spark, feeds_dir)
    rows = items(feeds).select("line_id", "item_pos", "barcode", "brand_code", "receipt_oid")
    unmatched = unmatched_rows(rows, brands(feeds), BRAND_KEY)
    return unmatched.select("line_id", "item_pos", "barcode", "brand_code",
                            F.lit(None).cast("string").alias("brand_barcode"),
                            F.lit(None).cast("string").alias("brand_brand_code"), "receipt_oid")


def _coverage(spark: SparkSession, feeds_dir: str, case_sensitive: bool) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    rows = items(feeds).select("barcode", "brand_code")
    return match_coverage(rows, brands(feeds), [BRAND_KEY, ["barcode"], ["brand_code"]], case_sensitive)


def brand_match_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per candidate join key from items to brands: items, unmatched items and their share."""
    return _coverage(spark, feeds_dir, case_sensitive=False)


def brand_match_coverage_binary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """:func:`brand_match_coverage` with exact, character-for-character comparison."""
    return _coverage(spark, feeds_dir, case_sensitive=True)


def item_brand_reference(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every item with ``brand_known``; orphans are kept, as the reference is not enforced."""
    feeds = Feeds(spark, feeds_dir)
    rows = items(feeds).select("line_id", "item_pos", "receipt_oid", "barcode", "brand_code")
    flagged = flag_matches(rows, brands(feeds), BRAND_KEY, flag="brand_known")
    return flagged.select("line_id", "item_pos", "receipt_oid", "brand_known")


def brand_receipt_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per brand: receipts and items referencing it, summed quantity and exact spend."""
    matched = _items_with_brand(Feeds(spark, feeds_dir)).filter(F.col("brand_oid").isNotNull())
    return (matched.groupBy("brand_oid")
            .agg(F.min("brand_name").alias("brand_name"),
                 F.count_distinct(fold("receipt_oid")).alias("receipts"),
                 F.count(F.lit(1)).alias("items"),
                 F.sum("quantity").cast("bigint").alias("quantity_sum"),
                 F.sum("final_price").cast("decimal(20,2)").alias("spend_sum")))


# Reference SQL (DuckDB) restating each job over the line tables, for tests.

RECEIPT_ITEM_COUNT_SQL = sql.with_ctes(sql.RECEIPTS) + """
SELECT CAST(COALESCE(sum(n), 0) AS BIGINT) AS items, count(*) FILTER (WHERE n > 0) AS receipts_with_items,
       count(*) FILTER (WHERE n = 0) AS receipts_without_items
FROM (SELECT CASE json_type(item_list) WHEN 'ARRAY' THEN json_array_length(item_list) WHEN 'OBJECT' THEN 1 ELSE 0 END AS n
      FROM receipts)
"""

_EFFECTIVE = (f"CASE WHEN {sql.fold('review_reason')} = 'user_flagged' THEN flagged_barcode ELSE barcode END")

ITEM_MISSING_PROFILE_SQL = sql.with_ctes(sql.RECEIPTS, sql.ITEMS) + f"""
SELECT items, no_barcode, no_brand_code, no_both, no_effective_barcode,
       CASE WHEN items > 0 THEN no_barcode / items END AS no_barcode_share,
       CASE WHEN items > 0 THEN no_brand_code / items END AS no_brand_code_share,
       CASE WHEN items > 0 THEN no_both / items END AS no_both_share,
       CASE WHEN items > 0 THEN no_effective_barcode / items END AS no_effective_barcode_share
FROM (SELECT count(*) AS items, count(*) FILTER (WHERE barcode IS NULL) AS no_barcode,
             count(*) FILTER (WHERE brand_code IS NULL) AS no_brand_code,
             count(*) FILTER (WHERE barcode IS NULL AND brand_code IS NULL) AS no_both,
             count(*) FILTER (WHERE ({_EFFECTIVE}) IS NULL) AS no_effective_barcode
      FROM items)
"""

ITEMS_MISSING_CODES_SQL = sql.with_ctes(sql.RECEIPTS, sql.ITEMS) + """
SELECT line_id, item_pos, receipt_oid, description, review_reason FROM items WHERE barcode IS NULL AND brand_code IS NULL
"""

ITEM_EFFECTIVE_BARCODE_SQL = sql.with_ctes(sql.RECEIPTS, sql.ITEMS) + f"""
SELECT line_id, item_pos, receipt_oid, barcode, flagged_barcode, review_reason, {_EFFECTIVE} AS effective_barcode FROM items
"""

_MATCH_BOTH = f"""EXISTS (SELECT 1 FROM brands b WHERE {sql.fold('b.barcode')} = {sql.fold('i.barcode')}
                                              AND {sql.fold('b.brand_code')} = {sql.fold('i.brand_code')})"""

ITEMS_UNMATCHED_BRAND_SQL = sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS) + f"""
SELECT line_id, item_pos, barcode, brand_code, CAST(NULL AS VARCHAR) AS brand_barcode,
       CAST(NULL AS VARCHAR) AS brand_brand_code, receipt_oid
FROM items i WHERE NOT {_MATCH_BOTH}
"""

ITEM_BRAND_REFERENCE_SQL = sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS) + f"""
SELECT line_id, item_pos, receipt_oid, {_MATCH_BOTH} AS brand_known FROM items i
"""

ITEMS_WITH_BRAND_SQL = sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS) + f"""
SELECT i.line_id, i.item_pos, i.receipt_oid, i.barcode, i.brand_code, b.brand_oid, b.name AS brand_name, b.category
FROM items i LEFT JOIN brands b
  ON {sql.fold('b.barcode')} = {sql.fold('i.barcode')} AND {sql.fold('b.brand_code')} = {sql.fold('i.brand_code')}
"""

_TIDY = lambda text: f"trim(regexp_replace(lower({text}), '[ \\t\\r\\n]+', ' ', 'g'))"
_PIECES = lambda text: f"list_distinct([substr({text}, i, 3) FOR i IN range(1, length({text}) - 1)])"
BRANDS_NAMED_IN_ITEMS_SQL = sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS) + f""", open_items AS (
  SELECT line_id, item_pos, receipt_oid, {_TIDY("concat_ws(' ', brand_code, description)")} AS text FROM items i
  WHERE NOT {_MATCH_BOTH} AND (SELECT count(*) FROM brands b WHERE {sql.fold('b.barcode')} = {sql.fold('i.barcode')}) <> 1
), texts AS (SELECT DISTINCT text FROM open_items WHERE length(text) > 2),
names AS (SELECT DISTINCT {_TIDY('name')} AS tidy, {_PIECES(_TIDY('name'))} AS pieces FROM brands WHERE length({_TIDY('name')}) > 2),
found AS (SELECT text, tidy, len(list_filter(pieces, lambda p: contains(text, p))) / len(pieces) AS similarity FROM texts, names)
SELECT line_id, item_pos, receipt_oid, brand_oid, b.name AS brand_name, similarity
FROM open_items JOIN found USING (text) JOIN brands b ON {_TIDY('b.name')} = tidy WHERE similarity >= 0.8
"""

BRAND_RECEIPT_COUNTS_SQL = f"""
SELECT brand_oid, min(brand_name) AS brand_name, count(DISTINCT lower(rtrim(receipt_oid))) AS receipts,
       count(*) AS items, CAST(sum(quantity) AS BIGINT) AS quantity_sum, CAST(sum(final_price) AS DECIMAL(20, 2)) AS spend_sum
FROM ({ITEMS_WITH_BRAND_SQL.replace("b.category", "b.category, i.quantity, i.final_price")}) WHERE brand_oid IS NOT NULL
GROUP BY brand_oid
"""


def _coverage_sql(fold_text) -> str:
    def key(alias: str, col: str) -> str:
        return fold_text(f"{alias}.{col}")

    def unmatched(cols: list[str]) -> str:
        cond = " AND ".join(f"{key('b', c)} = {key('i', c)}" for c in cols)
        return f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM brands b WHERE {cond}))"

    sets = [("barcode,brand_code", ["barcode", "brand_code"]), ("barcode", ["barcode"]), ("brand_code", ["brand_code"])]
    parts = [f"SELECT '{name}' AS key_set, count(*) AS items, {unmatched(cols)} AS unmatched FROM items i"
             for name, cols in sets]
    return (sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS)
            + "SELECT key_set, items, unmatched, CASE WHEN items > 0 THEN unmatched / items END AS unmatched_share FROM ("
            + " UNION ALL ".join(parts) + ")")


BRAND_MATCH_COVERAGE_SQL = _coverage_sql(sql.fold)
BRAND_MATCH_COVERAGE_BINARY_SQL = _coverage_sql(lambda e: e)
