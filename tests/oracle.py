"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "ratings", "titles", "incidents", "turnstiles", "prices", "bank_customers",
    "compensation", "team_seasons", "player_seasons", "players", "reviews", "messages",
    "word_classes",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo else t
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, 0.0, ""))
        elif isinstance(x, (bool, int, float)):
            out.append((1, float(x), ""))
        else:
            out.append((2, 0.0, str(x)))
    return tuple(out)


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, key=None, rel=1e-6, abs_=1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    key = key or cols
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in key]))
    e = sorted(rows_of(expected, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in key]))
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, rg, re_)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (c, rg, re_)
            else:
                assert a == b, (c, rg, re_)
