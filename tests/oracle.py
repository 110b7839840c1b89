"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ("user_feed", "brand_feed", "receipt_feed", "orders")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", "") for x in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, sql: str, folder: str) -> str | None:
    """None when the two results hold the same rows (order ignored), else a description."""
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(sql, folder)
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    g, w = normalised(got), normalised(want)
    if g == w:
        return None
    missing = [r for r in w if r not in g][:3]
    extra = [r for r in g if r not in w][:3]
    return f"{len(g)} rows vs {len(w)}; spark-only {extra}; sql-only {missing}"
