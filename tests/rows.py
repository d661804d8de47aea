"""Comparison of result rows from Spark and DuckDB."""
import datetime
import math

import pandas as pd


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return [(1, round(v, 4)) if isinstance(v, float) else (0, "") if v is None else (2, str(v))
            for v in row]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql, cols):
    d = con.execute(sql).fetchdf()
    return [tuple(norm(v) for v in r) for r in d[cols].itertuples(index=False)]


def assert_same_rows(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for x, y in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y)), f"{x} != {y}"
