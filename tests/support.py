"""Test data location, DuckDB over the raw tables, and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
RAW_TABLES = ("ticket_sales", "sale_amendments", "stations", "sale_passengers")


def tables(name: str) -> str:
    return str(DATA_ROOT / name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``tables_dir`` registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.UTC).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Equal as multisets of rows; floats and decimals within tolerance."""
    a, b = canonical(actual), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def assert_matches_sql(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result of ``sql``, columns and rows."""
    res = con.sql(sql)
    assert df.columns == res.columns
    assert_same_rows(df.collect(), res.fetchall())
