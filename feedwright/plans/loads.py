"""Loads of the four target tables: extract, deduplicate, key, check, then publish.

Every load follows the same path:

1. Stage the feed's lines once, set the invalid ones aside in the table
   ``<feed>_rejects``, and build the batch from the valid documents.
2. Give every row a dense surrogate id (:func:`feedwright.operators.surrogate.assign_ids`).
3. Write the batch once, as an unpublished version of the table. This cuts the
   lineage: the JSON is parsed once, and the checks and any later read use the
   written Parquet rather than re-reading the feed.
4. Run the checks on the written batch: unique keys, NOT NULL columns,
   declared widths, failed conversions and, for items, the enforced reference
   to receipts.
5. Publish the version only when every check is zero. Otherwise the stored
   table stays as it was.

Users and brands are deduplicated by whole rows before keying; receipts and
items are not, as repeated receipts must be resolved by a person.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.casts import cast_failed, to_boolean, to_type
from feedwright.functions.text import fold, trimmed_length
from feedwright.operators.constraints import missing_parents, unique_violations
from feedwright.operators.joins import unmatched_rows
from feedwright.operators.keys import distinct_rows
from feedwright.operators.surrogate import assign_ids
from feedwright.plans.extract import CAST_ERRORS, convert, raw_fields, receipt_items_raw
from feedwright.plans.model import BRANDS, LOAD_ORDER, RECEIPT_ITEMS, RECEIPTS, SPECS, USERS, TableSpec
from feedwright.sources.feeds import BRANDS as BRAND_FEED
from feedwright.sources.feeds import RECEIPTS as RECEIPT_FEED
from feedwright.sources.feeds import USERS as USER_FEED
from feedwright.sources.feeds import Feeds
from feedwright.sources.store import APPEND, REPLACE, TableStore
from feedwright.sources.stored_keys import key_counts, stored_matches

LINES = "_lines"
# Dates of a user that do not convert: they block the users load, but are no entries of the cast report.
DATE_ERRORS = "_date_errors"

T = TypeVar("T")
RULES = ("unique", "not_null", "width", "cast", "reference")


# ---------------------------------------------------------------- batches

def user_rows(docs: DataFrame, dates: str = "exact") -> DataFrame:
    """Deduplicated user rows (no id) from valid user documents.

    Rows equal in the seven fields, dates converted and texts folded, are one
    row; ``is_active`` is converted after that. ``_lines`` counts the lines
    behind each row, ``_cast_errors`` and ``_date_errors`` their failed conversions.
    """
    raw = raw_fields(docs, USERS, keep=[])
    moments = ["created_at", "last_login_at"]
    failed = [cast_failed(c, to_type(c, USERS.field(c).type, dates)).cast("int") for c in moments]
    raw = raw.withColumns({CAST_ERRORS: cast_failed("is_active", to_boolean("is_active")).cast("int"), DATE_ERRORS: failed[0] + failed[1]})
    dated = convert(raw, USERS, dates, only=moments, count_errors=False)
    rows = distinct_rows(dated, USERS.columns, sums={LINES: F.lit(1), CAST_ERRORS: F.col(CAST_ERRORS), DATE_ERRORS: F.col(DATE_ERRORS)})
    return rows.withColumn("is_active", to_boolean("is_active"))


def brand_rows(docs: DataFrame) -> DataFrame:
    """Deduplicated brand rows (no id): rows equal in the nine texts (folded) are one row."""
    raw = raw_fields(docs, BRANDS, keep=[])
    raw = raw.withColumn(CAST_ERRORS, cast_failed("is_top_brand", to_boolean("is_top_brand")).cast("int"))
    rows = distinct_rows(raw, BRANDS.columns, sums={LINES: F.lit(1), CAST_ERRORS: F.col(CAST_ERRORS)})
    return rows.withColumn("is_top_brand", to_boolean("is_top_brand"))


def receipt_rows(docs: DataFrame, keep: tuple[str, ...] = ("line_id",), dates: str = "exact",
                 only: list[str] | None = None) -> DataFrame:
    """One typed receipt row per valid receipt document, with ``keep`` columns first; ``only`` names the fields to read."""
    return convert(raw_fields(docs, RECEIPTS, keep=list(keep), only=only), RECEIPTS, dates)


def item_rows(docs: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One typed item row per element of each valid receipt's item list."""
    return convert(receipt_items_raw(docs, keep=list(keep)), RECEIPT_ITEMS)


# ---------------------------------------------------------------- staging a batch

@dataclass
class Batch:
    """A keyed batch written as an unpublished table version."""

    spark: SparkSession
    spec: TableSpec
    version: str
    # Known once the rows were counted; a written version never changes.
    row_count: int | None = None

    def rows(self) -> DataFrame:
        """The batch in the table's schema (id first)."""
        return self.spark.read.parquet(self.version).select(*self.spec.schema.fieldNames())

    def _written(self) -> DataFrame:
        return self.spark.read.parquet(self.version)

    def count(self) -> int:
        """Rows in the batch; after :meth:`checks`, which count them too, nothing is read."""
        if self.row_count is None:
            self.row_count = self._written().count()
        return self.row_count

    def unreadable_dates(self) -> int:
        """Dates that did not convert and are not counted by :meth:`checks`."""
        written = self._written()
        return written.agg(F.sum(DATE_ERRORS)).first()[0] or 0 if DATE_ERRORS in written.columns else 0

    def checks(self, parent: DataFrame | None = None) -> dict[str, int]:
        """Violations per rule; ``parent`` holds the rows an enforced reference must find.

        NOT NULL, width and conversion counts come from one aggregate over the
        written batch; each unique key and the reference take one job each.
        """
        written = self._written()
        spec = self.spec
        counts = [F.count_if(F.col(c).isNull()) for c in spec.required]
        counts += [F.count_if(trimmed_length(c) > w) for c, w in spec.widths.items()]
        totals = written.agg(F.array(*counts or [F.lit(0)]).alias("_n"),
                             F.coalesce(F.sum(CAST_ERRORS), F.lit(0)).alias("_cast"), F.count("*").alias("_rows")).first()
        self.row_count = totals["_rows"]
        n_required = len(spec.required)
        nulls = sum(totals["_n"][:n_required]) if n_required else 0
        widths = sum(totals["_n"][n_required:]) if spec.widths else 0
        unique = sum(unique_violations(written, keys, texts=False).count() for keys in spec.unique_keys)
        reference = 0
        if spec.parent_key is not None:
            parents = parent if parent is not None else written.sparkSession.createDataFrame(
                [], f"{spec.parent_key} string")
            reference = missing_parents(written, parents, spec.parent_key).count()
        return {"unique": int(unique), "not_null": int(nulls), "width": int(widths), "cast": int(totals["_cast"]),
                "reference": int(reference)}


def set_rejects_aside(store: TableStore, feeds: Feeds, feed: str) -> None:
    """Replace the table ``<feed>_rejects`` with the feed's lines that are not valid documents."""
    rejects = feeds.staged(feed).filter(~F.col("is_valid")).select("line_id", "file_name", "line_no", "payload")
    store.publish({f"{feed}_rejects": (REPLACE, [store.write_version(f"{feed}_rejects", rejects)])})


def stage_batch(store: TableStore, spec: TableSpec, rows: DataFrame, start: int = 0, keep: tuple[str, ...] = ()) -> Batch:
    """Key ``rows`` and write them, with the columns ``keep`` beside the table's, as an unpublished version."""
    keyed = assign_ids(rows, spec.id_column, start=start)
    helpers = [c for c in (CAST_ERRORS, DATE_ERRORS, LINES, *keep) if c in keyed.columns]
    out = keyed.select(*spec.schema.fieldNames(), *helpers)
    return Batch(store.spark, spec, store.write_version(spec.name, out))


def stage_users(store: TableStore, feeds: Feeds, dates: str = "exact") -> Batch:
    return stage_batch(store, USERS, user_rows(feeds.documents(USER_FEED), dates))


def stage_brands(store: TableStore, feeds: Feeds) -> Batch:
    return stage_batch(store, BRANDS, brand_rows(feeds.documents(BRAND_FEED)))


def stage_receipts(store: TableStore, docs: DataFrame, start: int = 0) -> Batch:
    return stage_batch(store, RECEIPTS, receipt_rows(docs), start=start)


def stage_items(store: TableStore, docs: DataFrame) -> Batch:
    return stage_batch(store, RECEIPT_ITEMS, item_rows(docs))


# ---------------------------------------------------------------- loads

@dataclass
class LoadResult:
    batch: Batch
    violations: dict[str, int]
    written: bool

    def rows(self) -> DataFrame:
        return self.batch.rows()


def load(store: TableStore, batch: Batch, parent: DataFrame | None = None, action: str = REPLACE) -> LoadResult:
    """Check a staged batch and publish it (replacing or appending) only if every check is zero."""
    violations = batch.checks(parent)
    violations["cast"] += batch.unreadable_dates()
    ok = sum(violations.values()) == 0
    if ok:
        store.publish({batch.spec.name: (action, [batch.version])})
    return LoadResult(batch, violations, ok)


def stored(store: TableStore, table: str) -> DataFrame:
    """Rows currently published in a target table (empty if none)."""
    return store.read(table, SPECS[table].schema)


def load_users(store: TableStore, feeds: Feeds, dates: str = "exact") -> LoadResult:
    feeds = feeds.land(store, USER_FEED)
    set_rejects_aside(store, feeds, USER_FEED)
    return load(store, stage_users(store, feeds, dates))


def load_brands(store: TableStore, feeds: Feeds) -> LoadResult:
    feeds = feeds.land(store, BRAND_FEED)
    set_rejects_aside(store, feeds, BRAND_FEED)
    return load(store, stage_brands(store, feeds))


def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest version of every receipt, by modify date, then arrival, then ``line_id``.

    A missing modify date counts as the oldest. Rows without a receipt id are all kept.
    """
    newest = (rows.filter("receipt_oid is not null").groupBy(fold("receipt_oid"))
              .agg(F.max(F.struct("modified_at", "arrived_at", "line_id")).alias("v")).select("v.line_id"))
    return rows.join(newest, "line_id", "left_semi").unionByName(rows.filter("receipt_oid is null"))


def load_latest_receipts(store: TableStore, feeds: Feeds) -> LoadResult:
    """As :func:`load_receipts`, over the latest version of each receipt only.

    Older versions are set aside in the table ``receipts_superseded``.
    """
    feeds = feeds.land(store, RECEIPT_FEED)
    set_rejects_aside(store, feeds, RECEIPT_FEED)
    rows = receipt_rows(feeds.documents(RECEIPT_FEED), keep=("line_id", "arrived_at"))
    latest = latest_versions(rows)
    older = store.write_version("receipts_superseded", rows.join(latest.select("line_id"), "line_id", "left_anti"))
    store.publish({"receipts_superseded": (REPLACE, [older])})
    return _load_flagged(store, stage_batch(store, RECEIPTS, latest.drop("arrived_at"), keep=("line_id",)))


def load_receipts(store: TableStore, feeds: Feeds) -> LoadResult:
    """Receipts of users that are not stored are kept, and listed in the table ``receipts_unknown_user``."""
    feeds = feeds.land(store, RECEIPT_FEED)
    set_rejects_aside(store, feeds, RECEIPT_FEED)
    return _load_flagged(store, stage_receipts(store, feeds.documents(RECEIPT_FEED)))


def _load_flagged(store: TableStore, batch: Batch) -> LoadResult:
    orphans = unmatched_rows(batch.rows(), stored(store, "users"), ["user_oid"]).select("receipt_id", "receipt_oid", "user_oid")
    flags = store.write_version("receipts_unknown_user", orphans)
    store.publish({"receipts_unknown_user": (REPLACE, [flags])})
    return load(store, batch)


def load_receipt_items(store: TableStore, feeds: Feeds) -> LoadResult:
    """Items are checked against the receipts table as stored now."""
    batch = stage_items(store, feeds.documents(RECEIPT_FEED))
    return load(store, batch, parent=stored(store, "receipts"))


# ---------------------------------------------------------------- full refresh

def concurrently(work: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from one thread each and collect their results.

    The four tables' jobs do not depend on each other; submitted together,
    Spark runs their tasks side by side, so a small table's few tasks do not
    leave the other cores idle. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(work)) as pool:
        futures = {name: pool.submit(fn) for name, fn in work.items()}
        return {name: futures[name].result() for name in work}


def stage_all(store: TableStore, feeds: Feeds) -> dict[str, Batch]:
    """Stage the four batches of one run (nothing is published). The receipts feed is parsed once for both its tables."""
    feeds = feeds.land(store, RECEIPT_FEED)
    receipt_docs = feeds.documents(RECEIPT_FEED)
    return concurrently({
        "users": lambda: stage_users(store, feeds),
        "brands": lambda: stage_brands(store, feeds),
        "receipts": lambda: stage_receipts(store, receipt_docs),
        "receipt_items": lambda: stage_items(store, receipt_docs),
    })


def check_all(batches: dict[str, Batch]) -> dict[str, dict[str, int]]:
    """Violations of every rule for each table; items are checked against the run's receipts."""
    receipts = batches["receipts"].rows()
    return concurrently({t: (lambda t=t: batches[t].checks(receipts if t == "receipt_items" else None))
                          for t in LOAD_ORDER})


def check_report(spark: SparkSession, checks: dict[str, dict[str, int]]) -> DataFrame:
    """One row per table and rule: ``table_name``, ``rule``, ``violations``."""
    rows = [(t, r, int(checks[t][r])) for t in LOAD_ORDER for r in RULES]
    return spark.createDataFrame(rows, "table_name string, rule string, violations bigint")


def full_refresh(store: TableStore, feeds: Feeds) -> DataFrame:
    """Rebuild all four tables from the feeds, all or nothing.

    All batches are staged and checked before anything is published; then the
    four tables are replaced in one publish (children first in the log), or
    none is. The four batches are staged side by side, as nothing is visible
    until the publish; items are checked against this run's receipts once
    both are staged. A rerun on the same feeds ends in the same state.
    Returns ``table_name``, ``batch_rows``, ``violations``, ``written``.
    """
    batches = stage_all(store, feeds)
    checks = check_all(batches)
    ok = all(sum(c.values()) == 0 for c in checks.values())
    if ok:
        store.publish({t: (REPLACE, [batches[t].version]) for t in reversed(LOAD_ORDER)})
    counts = concurrently({t: batches[t].count for t in LOAD_ORDER})
    rows = [(t, counts[t], sum(checks[t].values()), ok) for t in LOAD_ORDER]
    return store.spark.createDataFrame(rows, "table_name string, batch_rows bigint, violations bigint, written boolean")


def reset_target_tables(store: TableStore) -> None:
    """Recreate the four target tables empty, children before parents."""
    store.reset(reversed(LOAD_ORDER))


def scan_tables(store: TableStore) -> DataFrame:
    """Read every target table in full and count its rows."""
    counts = concurrently({t: stored(store, t).count for t in LOAD_ORDER})
    rows = [(t, counts[t]) for t in LOAD_ORDER]
    return store.spark.createDataFrame(rows, "table_name string, stored_rows bigint")


# ---------------------------------------------------------------- incremental receipts

STORED_RECEIPT_KEYS = "receipts_keys"


def receipt_collisions(store: TableStore, batch_rows: DataFrame) -> DataFrame:
    """Receipt ids (folded, non-null) held more than once among stored plus batch
    rows and at least once in the batch: ``receipt_oid`` (smallest original
    text), ``stored_rows``, ``batch_rows``. Reads the stored keys, not the stored rows."""
    batch = key_counts(batch_rows, "receipt_oid")
    stored = (stored_matches(store, STORED_RECEIPT_KEYS, batch).groupBy("key")
              .agg(F.min("shown").alias("_shown"), F.sum("rows").alias("stored_rows")))
    both = batch.join(stored, "key", "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)))
    return (both.filter(F.col("stored_rows") + F.col("rows") > 1)
            .select(F.least("shown", "_shown").alias("receipt_oid"), "stored_rows", F.col("rows").alias("batch_rows")))
