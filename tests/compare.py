"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``sf_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _elem_key(x):
    if x is None:
        return (0, 0.0, "")
    if isinstance(x, float):
        return (1, round(x, 6), "")
    return (2, 0.0, str(x))


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, tuple):
            out.append((2, tuple(_elem_key(x) for x in v)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9, float_keys: bool = True) -> int:
    """Assert the Spark DataFrame and the SQL return the same bag of rows.

    Columns are matched by name; floats compare with a tolerance, and rows
    are matched after sorting on all columns (floats rounded for sorting).
    Returns the row count.
    """
    cols, expected = run_sql(con, sql)
    got_rows = spark_df.select(*cols).collect()
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in got_rows), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in row) for row in expected), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(x, y, rel, abs_) for x, y in zip(g, e)), f"row differs:\n spark  {g}\n duckdb {e}"
    return len(got)
