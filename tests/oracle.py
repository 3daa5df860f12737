"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["posts", "accounts", "handle_requests", "post_payloads", "sink_schemas", "loaded_snapshots", "documents"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return (0, "")
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        if v.is_integer():
            return (1, int(v))
        return (1, round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        v = _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return (1, int(v))
    return (1, v)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(sdf) -> pd.DataFrame:
    return sdf.toPandas()


def compare(sdf, sql: str, tables_dir: str) -> str | None:
    """None when equal as multisets with equal column names, else a message."""
    got = spark_rows(sdf)
    want = duck(sql, tables_dir)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = rows_of(got), rows_of(want)
    if len(g) != len(w):
        return f"row count {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if a != b:
            return f"first difference: {a!r} vs {b!r}"
    return None
