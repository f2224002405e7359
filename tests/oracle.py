"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 5)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, tol=1e-6, label=""):
    assert len(spark_rows) == len(sql_rows), (
        f"{label}: {len(spark_rows)} Spark rows vs {len(sql_rows)} SQL rows")
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"


def check(spark, fn, sql, data_dir, tol=1e-6, label=""):
    df = fn(spark, data_dir)
    con = duck(data_dir)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert_same_rows(got, want, tol, label)
    return got
