"""Run SQL on DuckDB over parquet tables and compare with Spark results."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("subscriber_revenue", "subscriber_revenue_excl_top100", "cookie_activity", "extract_files", "documents")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 9) -> None:
    """Spark result and SQL result hold the same multiset of rows (floats to ``digits``)."""
    cols, expected = duck_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = as_bag([tuple(r) for r in got], digits), as_bag(expected, digits)
    missing = b - a
    extra = a - b
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def assert_close_by_key(spark_df, folder: str, sql: str, key: list[str], tol: float = 1e-9) -> None:
    """Rows matched by ``key``; floats equal within ``tol``, other values exactly."""
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    idx = [cols.index(k) for k in key]
    exp = {tuple(r[i] for i in idx): r for r in expected}
    got = {tuple(r[i] for i in idx): tuple(r) for r in spark_df.collect()}
    assert len(exp) == len(expected) and len(got) == spark_df.count()
    assert set(exp) == set(got), (list(set(exp) - set(got))[:5], list(set(got) - set(exp))[:5])
    for k, e in exp.items():
        g = got[k]
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert a == b or abs(a - b) <= tol, (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
