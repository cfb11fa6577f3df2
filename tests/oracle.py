"""Compare a DataFrame job with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["food_transactions", "stores", "ledger_lines", "score_log", "param_summaries",
          "saved_forecasts"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize_rows(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def compare(df, sql: str, base: str, digits: int = 9):
    """Return (spark_rows, duck_rows) normalized; columns are matched by name."""
    cols = df.columns
    got = normalize_rows([tuple(r[c] for c in cols) for r in df.collect()], digits)
    rel = duck(base).sql(sql)
    assert sorted(rel.columns) == sorted(cols), (rel.columns, cols)
    want = normalize_rows(rel.select(*[f'"{c}"' for c in cols]).fetchall(), digits)
    return got, want


def first_difference(got, want):
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        if a != b:
            return f"{a} != {b}"
    return None
