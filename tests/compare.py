"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("quote_topic", "spot_topic", "quote_ticks", "spot_ticks", "trade_history", "trade_prints",
          "watchlist")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if not isinstance(v, (bytes, bytearray, memoryview, str, tuple, list)) and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, data_dir: str, key: list[str], rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame holds exactly the rows of the SQL result."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(got, cols)}
    w = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(want, cols)}
    assert len(g) == len(got), "duplicate keys in the Spark result"
    assert len(w) == len(want), "duplicate keys in the SQL result"
    missing = [k for k in w if k not in g][:5]
    extra = [k for k in g if k not in w][:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = []
    for k, row in g.items():
        other = w[k]
        for c, x, y in zip(cols, row, other):
            if not _equal(x, y, rel):
                bad.append((k, c, x, y))
    assert not bad, bad[:5]
    return len(g)
