"""Order-insensitive comparison of Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["revenue_sheet", "sheet_files", "tax_entities", "price_index", "revenue_lines"]


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def sql_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def assert_same_rows(actual, expected, label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        if len(a) != len(e) or not all(_close(x, y) for x, y in zip(a, e)):
            raise AssertionError(f"{label}: row {i} differs:\n  got      {a}\n  expected {e}")
