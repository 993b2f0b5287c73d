"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "movie_links", "movie_tags", "video_comments",
          "user_vectors", "movie_vectors", "dense_weights"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, data_dir: str, tol: float = 1e-9, round_floats: int | None = 9):
    """Same multiset of rows, columns matched by name, floats within tol."""
    cols = spark_df.columns
    got = _rows([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    want_df = duck(data_dir).execute(sql).df()
    assert list(want_df.columns) == cols, (list(want_df.columns), cols)
    want = _rows(want_df.to_dict("records"), cols)
    assert len(got) == len(want), (len(got), len(want))

    def sort_key(row):
        return _key(tuple(round(x, round_floats) if isinstance(x, float) and round_floats else x for x in row))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, tol), (g, w)
