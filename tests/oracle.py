"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df, root: str, sql: str, tol: float = 1e-9, key=None):
    """Same columns, same row count and equal rows (floats within ``tol``), in any order."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols or sorted(df.columns) == sorted(cols), (df.columns, cols)
    if list(df.columns) != cols:
        idx = [cols.index(c) for c in df.columns]
        expected = [tuple(r[i] for i in idx) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(([_norm(v) for v in r] for r in got), key=lambda r: _key(r if key is None else [r[i] for i in key]))
    e = sorted(([_norm(v) for v in r] for r in expected), key=lambda r: _key(r if key is None else [r[i] for i in key]))
    for a, b in zip(g, e):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
