"""Comparing a Spark result with rows from DuckDB (or any list of rows)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bar_rows", "csv_lines", "companies", "periods", "watch_pairs"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the stored tables as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time()
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time()
    return a == b


def _sort_key(row, cols):
    out = []
    for c in cols:
        v = row[c]
        if isinstance(v, float):
            v = round(v, 6)
        if isinstance(v, dt.datetime):
            v = (v.date(), v.time())
        elif isinstance(v, dt.date):
            v = (v, dt.time())
        out.append((v is None, v if v is not None else 0) if not isinstance(v, list) else (False, str(v)))
    return tuple(out)


def rows_of_spark(df) -> tuple[list[str], list[dict]]:
    cols = df.columns
    return cols, [{c: _norm(r[c]) for c in cols} for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[dict]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [{c: _norm(v) for c, v in zip(cols, r)} for r in rel.fetchall()]


def diff_rows(left: tuple, right: tuple, key: list[str] | None = None, rel: float = 1e-6,
              abs_: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two (columns, rows) results; empty when equal."""
    lcols, lrows = left
    rcols, rrows = right
    problems = []
    if sorted(lcols) != sorted(rcols):
        return [f"columns differ: {lcols} vs {rcols}"]
    if len(lrows) != len(rrows):
        problems.append(f"row counts differ: {len(lrows)} vs {len(rrows)}")
    order = key or lcols
    lrows = sorted(lrows, key=lambda r: _sort_key(r, order))
    rrows = sorted(rrows, key=lambda r: _sort_key(r, order))
    for a, b in zip(lrows, rrows):
        bad = [c for c in lcols if not _same(a[c], b[c], rel, abs_)]
        if bad:
            problems.append(f"row {[a[k] for k in order]}: " + ", ".join(f"{c}: {a[c]!r} vs {b[c]!r}" for c in bad))
            if len(problems) >= limit:
                break
    return problems
