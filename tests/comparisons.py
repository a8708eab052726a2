"""Comparing Spark results with DuckDB SQL over the same parquet tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_rows", "scan_log", "model_scores", "item_images", "item_vectors",
          "tag_log", "trips", "class_names", "demand_weights")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return _norm(a, 12) == _norm(b, 12)


def _sort_key(row):
    return tuple((v is None, str(_norm(v, 3))) for v in row)


def normalise(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, root, sql, digits=6, drop=(), ordered=False):
    """The DataFrame equals the SQL result as a multiset (or in order), floats within 1e-9."""
    cols, expected = oracle_rows(root, sql)
    keep = [c for c in df.columns if c not in drop]
    assert [c for c in cols if c not in drop] == keep, (cols, keep)
    idx = [cols.index(c) for c in keep]
    expected = [tuple(r[i] for i in idx) for r in expected]
    got = [tuple(r[c] for c in keep) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
