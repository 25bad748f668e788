"""Compare Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e15 else float(f"{v:.15g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return norm(float(v), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(norm(v) for v in row) for row in rel.fetchall()]


def duck_connection(source_dir: str, tables=("car_ads", "ad_messages", "export_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def diff_rows(actual, expected, limit: int = 5):
    """Rows only in ``actual`` and rows only in ``expected`` (multiset difference)."""
    a, e = Counter(actual), Counter(expected)
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return extra, missing


def assert_same_rows(df, con, sql, columns=None):
    cols = columns or df.columns
    actual = spark_rows(df, cols)
    expected = duck_rows(con, sql, cols)
    extra, missing = diff_rows(actual, expected)
    assert not extra and not missing and len(actual) == len(expected), (
        f"{len(actual)} vs {len(expected)} rows; only in Spark: {extra}; only in SQL: {missing}"
    )
