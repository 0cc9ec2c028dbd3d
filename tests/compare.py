"""Comparison of a Spark result with the same report computed by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from rentgrid.sources.schemas import TABLES


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*TABLES, "lease_deposit_refunds", "lease_recurring_charge_cpi_controls"]:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, sql: str, location: str, key: list[str] | None = None) -> int:
    """Assert that a Spark DataFrame and a DuckDB statement give the same rows (as multisets)."""
    cols = spark_df.columns
    g = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    rel = duck(location).execute(sql)
    want_cols = [d[0] for d in rel.description]
    assert cols == want_cols, (cols, want_cols)
    w = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return _key([row[i] for i in idx]) + _key(row)

    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"rows differ:\n spark  {dict(zip(cols, a))}\n duckdb {dict(zip(cols, b))}")
    return len(g)
