"""Every version of users and receipts with the period in which it was valid.

Exports repeat a record each time they are made, so most lines say nothing new. Lines of one
record and date are first reduced to one, and a version that equals the one before it is merged
into that; what remains are the changes, however often and in whatever order lines were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.text import fold
from feedwright.operators.keys import comparison_keys
from feedwright.plans import sql_fragments as sql
from feedwright.plans.extract import convert, raw_fields
from feedwright.plans.loads import concurrently
from feedwright.plans.model import RECEIPTS, USERS, TableSpec
from feedwright.sources.catalogue import register
from feedwright.sources.feeds import Feeds
from feedwright.sources.store import REPLACE, TableStore

PERIOD = ["valid_from", "valid_to", "last_date"]
# Each table's record id, the date of a version, and what decides between lines of equal dates.
HISTORIES = {"users": (USERS, "user_oid", "last_login_at", ["line_id"]), "receipts": (RECEIPTS, "receipt_oid", "modified_at", ["arrived_at", "line_id"])}


def validity_periods(rows: DataFrame, key: str, date: str, newest: list[str], compared: list[str]) -> DataFrame:
    """The changes of each record, with ``valid_from``, ``valid_to`` (NULL for the last) and ``last_date``, the latest date on which it was seen.

    Rows without a ``key`` are left out, and a missing ``date`` is the oldest. Of a record's rows
    with equal dates the one greatest in ``newest`` counts. Rows are versions of their own only
    where they differ from the one before in a ``compared`` column.
    """
    one = (rows.filter(F.col(key).isNotNull()).groupBy(fold(key).alias("_id"), F.col(date).alias("_date"))
           .agg(F.max_by(F.struct(*rows.columns), F.struct(*newest)).alias("v")).select("_id", "v.*"))
    order = Window.partitionBy("_id").orderBy(F.col(date).asc_nulls_first())
    content = F.struct(*(c.alias(f"c{i}") for i, c in enumerate(comparison_keys(one, compared))))
    seen = one.withColumn("_content", content).withColumns({
        "_same": F.lag("_content").over(order).eqNullSafe(F.col("_content")), "_before": F.lag(date).over(order),
        "_last": F.max(date).over(Window.partitionBy("_id"))})
    return (seen.filter("not _same")
            .withColumns({"valid_from": F.col(date), "valid_to": F.lead(date).over(order),
                          # The row before the next change is the last that was merged into this one.
                          "last_date": F.when(F.lead("line_id").over(order).isNull(), F.col("_last")).otherwise(F.lead("_before").over(order))})
            .select(*rows.columns, *PERIOD))


def change_history(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the tables ``users_history`` and ``receipts_history``, register them for SQL, and list all their periods."""
    store = store or TableStore.default(spark, "history")
    feeds = Feeds(spark, feeds_dir)

    def written(table: str) -> str:
        spec, key, date, newest = HISTORIES[table]
        return store.write_version(f"{table}_history", validity_periods(
            typed(feeds, table, spec, newest), key, date, newest, [c for c in spec.columns if c not in (key, date)]))

    versions = concurrently({table: lambda table=table: written(table) for table in HISTORIES})
    store.publish({f"{table}_history": (REPLACE, [version]) for table, version in versions.items()})
    parts = [register(store, f"{table}_history", spark.read.parquet(versions[table]).schema)
             .select(F.lit(table).alias("table_name"), F.col(HISTORIES[table][1]).alias("record_oid"), "line_id", *PERIOD) for table in HISTORIES]
    return parts[0].unionByName(parts[1])


def typed(feeds: Feeds, table: str, spec: TableSpec, keep: list[str]) -> DataFrame:
    """One typed row per valid line, with the columns ``keep`` of the line."""
    return convert(raw_fields(feeds.documents(table), spec, keep=keep), spec, count_errors=False)


# Reference SQL (DuckDB) restating the history over the line tables, for tests.

_USER = {name: sql.scalar("doc", path) for name, path in sql.USER_PATHS.items()}
_TEXTS = lambda *names: ", ".join(f"{sql.fold(n)}" for n in names)
CHANGE_HISTORY_SQL = sql.with_ctes(sql.RECEIPTS) + f""", user_lines AS (
  SELECT line_id, {_USER['user_oid']} AS user_oid, {sql.boolean(_USER['active'])} AS is_active, {sql.exact_ts(_USER['created'])} AS created_at,
         {sql.exact_ts(_USER['last_login'])} AS last_login_at, {_USER['role']} AS role, {_USER['signup_source']} AS signup_source, {_USER['state']} AS state
  FROM staged_users WHERE is_valid
), lines AS (
  SELECT 'users' AS table_name, user_oid AS record_oid, line_id, last_login_at AS date, NULL AS arrived_at,
         CAST(row(is_active, created_at, {_TEXTS('role', 'signup_source', 'state')}) AS VARCHAR) AS content FROM user_lines
  UNION ALL
  SELECT 'receipts', receipt_oid, line_id, modified_at, arrived_at,
         CAST(row(bonus_points, {_TEXTS('bonus_points_reason')}, created_at, scanned_at, finished_at, points_awarded_at, purchased_at, points_earned,
                  item_count, {_TEXTS('status')}, total_spent, {_TEXTS('user_oid')}) AS VARCHAR) FROM receipts
), one AS (
  SELECT *, {sql.fold('record_oid')} AS k FROM lines WHERE record_oid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, {sql.fold('record_oid')}, date ORDER BY arrived_at DESC, line_id DESC) = 1
), marked AS (
  SELECT *, lag(content) OVER w IS DISTINCT FROM content AS starts FROM one WINDOW w AS (PARTITION BY table_name, k ORDER BY date NULLS FIRST)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY table_name, k ORDER BY date NULLS FIRST) AS period FROM marked
), periods AS (
  SELECT table_name, k, period, max(date) AS last_date FROM numbered GROUP BY ALL
)
SELECT n.table_name, n.record_oid, n.line_id, n.date AS valid_from,
       lead(n.date) OVER (PARTITION BY n.table_name, n.k ORDER BY n.period) AS valid_to, p.last_date
FROM numbered n JOIN periods p USING (table_name, k, period) WHERE n.starts
"""
