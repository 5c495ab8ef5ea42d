"""DuckDB over the same parquet tables, and an order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["invoice_lines", "product_catalog", "till_feed", "export_files"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        # Sums of doubles differ in their last digits with the order of the rows.
        return round(float(f"{v:.12g}"), 9) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def difference(df, con, sql: str) -> str | None:
    """None when the DataFrame and the SQL give the same columns and rows (as multisets)."""
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = con.sql(sql)
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    if df.columns != rel.columns:
        return f"columns differ: {df.columns} vs {rel.columns}"
    if got != want:
        return (f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                f"only job {list((got - want).elements())[:3]}; only SQL {list((want - got).elements())[:3]}")
    return None
