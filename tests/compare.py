"""Helpers to compare a Spark job's result with its reference SQL in DuckDB.

Both sides are fetched as plain Python rows and normalised: timestamps to
naive UTC, floats rounded to 9 decimals, structs and maps to sorted
(key, value) tuples, lists kept in order.  Rows are compared as bags.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["advertiser_ids", "ads_views", "product_views", "top_ctr_model", "top_products_model"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (dt.date, str)):
        return v
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def differences(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str:
    """Empty when the job and the SQL return the same columns and row bag."""
    cols, ref = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = bag(spark_df.collect()), bag(ref)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
