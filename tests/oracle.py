"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v[0] == "num":
            out.append((1, f"{round(v[1], 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-6):
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def assert_matches(df, sql: str, data_dir: str, rel: float = 1e-6) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    con = duck(data_dir)
    res = con.execute(sql)
    exp_cols = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert df.columns == exp_cols, (df.columns, exp_cols)
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), (a, e)
    return len(actual)
