"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Both sides are turned into sorted lists of rows of plain Python values; floats
match within a relative and absolute tolerance, NaN equals NaN and NULL equals NULL.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("order_lines", "order_status", "order_feed", "stock_readings", "stock_requests", "forecast_upload")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(tables_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((2, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, abs_tol: float = 1e-6,
            max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they match."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(sql, tables_dir)
    problems: list[str] = []
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_sorted, d_sorted)):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs sql {b}")
            if len(problems) >= max_report:
                break
    return problems
