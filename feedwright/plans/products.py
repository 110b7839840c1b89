"""What is bought: a catalogue of products, and brands that share receipts.

Both count each receipt once, in its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import fold
from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.operators.joins import flag_matches
from feedwright.plans import sql_fragments as sql
from feedwright.plans.brands import brands
from feedwright.plans.items import BRAND_KEY, effective_barcode, items, with_brand_or_fallback
from feedwright.plans.loads import latest_versions, receipt_rows
from feedwright.sources.catalogue import register
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import Feeds
from feedwright.sources.store import REPLACE, TableStore


def _latest_lines(feeds: Feeds) -> DataFrame:
    """``line_id`` of the latest version of every receipt."""
    rows = receipt_rows(feeds.documents(RECEIPT_FEED), keep=("line_id", "arrived_at"), only=["receipt_oid", "modified_at"])
    return latest_versions(rows.checkpoint()).select("line_id").checkpoint()


def usual_text(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Per ``key`` the ``text`` that most rows carry, in its smallest spelling; of equally frequent ones the smallest."""
    spelled = rows.filter(F.col(text).isNotNull()).groupBy(key, text).agg(F.count("*").alias("n"))
    values = spelled.groupBy(key, fold(text)).agg(F.sum("n").alias("n"), F.min(text).alias("shown"))
    return values.groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col("shown"))).alias("best")).select(key, F.col("best.shown").alias(text))


def catalogue(rows: DataFrame, known: DataFrame) -> DataFrame:
    """One row per barcode of the item ``rows``, and whether the brands in ``known`` have it."""
    totals = rows.groupBy("_product").agg(
        F.min("barcode").alias("barcode"), F.median("item_price").cast("decimal(12,3)").alias("usual_price"),
        F.count_distinct("line_id").alias("receipts"), F.count("*").alias("items"), F.sum("final_price").cast("decimal(20,2)").alias("spend_sum"))
    found = totals.join(usual_text(rows, "_product", "description"), "_product", "left").join(usual_text(rows, "_product", "brand_code"), "_product", "left")
    return flag_matches(found, known, ["barcode"], flag="in_brands").select(
        "barcode", "description", "brand_code", "usual_price", "receipts", "items", "spend_sum", "in_brands")


def product_catalogue(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the catalogue of all products on receipts as a table that SQL finds by name, and return it.

    A product is one effective barcode. It has the description and brand code that most of its
    items carry, their median price, and a mark where the brands export has its barcode.
    """
    ensure_checkpoint_dir(spark)
    feeds = Feeds(spark, feeds_dir)
    rows = (items(feeds).select("line_id", effective_barcode().alias("barcode"), "description", "brand_code", "item_price", "final_price")
            .filter("barcode is not null").join(_latest_lines(feeds), "line_id", "left_semi").withColumn("_product", fold("barcode")).checkpoint())
    found = catalogue(rows, brands(feeds))
    store = store or TableStore.default(spark, "products")
    store.publish({"product_catalogue": (REPLACE, [store.write_version("product_catalogue", found)])})
    return register(store, "product_catalogue", found.schema)


def brands_bought_together(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of brands on the same receipts, and how much more often than by chance (``lift``).

    Receipts with the same brands are counted before their brands are paired, so a common
    combination is paired once, however many receipts hold it.
    """
    ensure_checkpoint_dir(spark)
    feeds = Feeds(spark, feeds_dir)
    lines, known = _latest_lines(feeds), brands(feeds).checkpoint()
    rows = items(feeds).select("line_id", *BRAND_KEY).join(lines, "line_id", "left_semi")
    held = with_brand_or_fallback(rows, known).filter("brand_oid is not null").select("line_id", fold("brand_oid").alias("brand"))
    baskets = (held.groupBy("line_id").agg(F.sort_array(F.collect_set("brand")).alias("basket"))
               .groupBy("basket").agg(F.count("*").alias("n")).checkpoint())
    later = lambda brand, at: F.transform(F.slice("basket", at + 2, F.size("basket")), lambda other: F.struct(brand.alias("a"), other.alias("b")))
    pairs = (baskets.select("n", F.explode(F.flatten(F.transform("basket", later))).alias("p"))
             .groupBy("p.a", "p.b").agg(F.sum("n").alias("receipts")))
    each = baskets.select("n", F.explode("basket").alias("brand")).groupBy("brand").agg(F.sum("n").alias("receipts"))
    names = known.groupBy(fold("brand_oid").alias("brand")).agg(F.min("brand_oid").alias("oid"), F.min("name").alias("name"))
    each = each.join(names, "brand")
    side = lambda s: each.select(F.col("brand").alias(s), F.col("oid").alias(f"brand_{s}"), F.col("name").alias(f"name_{s}"),
                                 F.col("receipts").alias(f"receipts_{s}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("brand_a", "brand_b", "name_a", "name_b", "receipts", "receipts_a", "receipts_b",
                    (F.col("receipts") * lines.count() / (F.col("receipts_a") * F.col("receipts_b"))).alias("lift")))


# Reference SQL (DuckDB) restating both jobs over the line tables, for tests.

_USUAL = lambda text: f"""(SELECT shown FROM (SELECT product, min({text}) AS shown, count(*) AS n FROM sold WHERE {text} IS NOT NULL
                           GROUP BY product, {sql.fold(text)}) u WHERE u.product = s.product ORDER BY n DESC, shown LIMIT 1)"""

PRODUCT_CATALOGUE_SQL = sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS, sql.LATEST_RECEIPTS) + f""", sold AS (
  SELECT *, {sql.fold('code')} AS product
  FROM (SELECT *, CASE WHEN {sql.fold('review_reason')} = 'user_flagged' THEN flagged_barcode ELSE barcode END AS code
        FROM items WHERE line_id IN (SELECT line_id FROM latest_receipts))
  WHERE code IS NOT NULL
)
SELECT min(code) AS barcode, {_USUAL('description')} AS description, {_USUAL('brand_code')} AS brand_code,
       CAST(median(CAST(item_price AS DOUBLE)) AS DECIMAL(12, 3)) AS usual_price, count(DISTINCT line_id) AS receipts,
       count(*) AS items, CAST(sum(final_price) AS DECIMAL(20, 2)) AS spend_sum,
       product IN (SELECT {sql.fold('barcode')} FROM brands WHERE barcode IS NOT NULL) AS in_brands
FROM sold s GROUP BY product
"""

BRANDS_BOUGHT_TOGETHER_SQL = sql.with_ctes(sql.BRANDS, sql.RECEIPTS, sql.ITEMS, sql.LATEST_RECEIPTS) + f""", sole AS (
  SELECT {sql.fold('barcode')} AS code, min(brand_oid) AS brand_oid FROM brands WHERE barcode IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), matched AS (
  SELECT line_id, brand_oid FROM items i JOIN brands b ON {sql.fold('b.barcode')} = {sql.fold('i.barcode')}
                                                      AND {sql.fold('b.brand_code')} = {sql.fold('i.brand_code')}
  UNION ALL SELECT line_id, brand_oid FROM items i JOIN sole ON code = {sql.fold('i.barcode')}
), held AS (
  SELECT DISTINCT line_id, {sql.fold('brand_oid')} AS brand FROM matched
  WHERE brand_oid IS NOT NULL AND line_id IN (SELECT line_id FROM latest_receipts)
), each_brand AS (
  SELECT brand, receipts, oid, name FROM (SELECT brand, count(*) AS receipts FROM held GROUP BY brand)
  JOIN (SELECT {sql.fold('brand_oid')} AS brand, min(brand_oid) AS oid, min(name) AS name FROM brands GROUP BY 1) USING (brand)
)
SELECT a.oid AS brand_a, b.oid AS brand_b, a.name AS name_a, b.name AS name_b, p.n AS receipts, a.receipts AS receipts_a,
       b.receipts AS receipts_b, p.n * (SELECT count(*) FROM latest_receipts) / (a.receipts * b.receipts) AS lift
FROM (SELECT x.brand AS one, y.brand AS other, count(*) AS n FROM held x JOIN held y USING (line_id) WHERE x.brand < y.brand GROUP BY ALL) p
JOIN each_brand a ON a.brand = one JOIN each_brand b ON b.brand = other
"""
