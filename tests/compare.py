"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "shoppers", "retail_lines", "movies", "ratings", "ad_arms", "reviews", "patients",
    "players", "subscribers", "store_sales", "demand_horizon", "wiki_texts",
)


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits):
    """Rows in the order of their rounded values, with the values almost unrounded."""
    key = lambda r: tuple((x is None, str(x)) for x in (_norm(r[c], digits) for c in columns))
    return [tuple(_norm(r[c], 15) for c in columns) for r in sorted(records, key=key)]


def _same(x, y, digits: int) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b, digits) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        # Half a unit of the last digit, wherever the rounding boundaries lie.
        return x is not None and y is not None and math.isclose(x, y, rel_tol=5 * 10.0**-digits)
    return x == y


def assert_same(spark_df, con, sql: str, digits: int = 9) -> int:
    """Compare rows as multisets (columns by name), with doubles to ``digits`` significant digits."""
    expected = con.execute(sql).fetchdf()
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = rows_of(got, cols, digits)
    b = rows_of(expected.to_dict("records"), cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _same(x, y, digits), (x, y)
    return len(a)
