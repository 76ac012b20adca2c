"""Helpers to compare a Spark result with a DuckDB reference result.

Rows are compared as multisets: row order is not part of any result unless a
position column says so.  Doubles are compared after rounding to a relative
precision, because the two engines add floating-point numbers in different
orders.
"""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("ratings", "movies", "rating_lines", "movie_lines")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _plain(v):
    """Python scalar with NULL/NaN as None and integral doubles as ints."""
    if v is None:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_plain(v) for v in row) for row in df.itertuples(index=False)]


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel: float, tol: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=tol)
    return a == b


def _row_same(x: tuple, y: tuple, rel: float, tol: float) -> bool:
    return len(x) == len(y) and all(_same(a, b, rel, tol) for a, b in zip(x, y))


def compare(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel: float = 1e-9,
            tol: float = 1e-9) -> str | None:
    """None when the two results hold the same rows (doubles within tolerance)."""
    if list(spark_df.columns) != list(ref_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}"
    a, b = sorted(_rows(spark_df), key=_sort_key), sorted(_rows(ref_df), key=_sort_key)
    if len(a) != len(b):
        return f"{len(a)} vs {len(b)} rows; first Spark rows {a[:2]}, reference {b[:2]}"
    left, right = [], []
    for x, y in zip(a, b):
        if not _row_same(x, y, rel, tol):
            left.append(x)
            right.append(y)
    # rows whose rounded sort keys straddle a boundary: match them greedily
    unmatched = []
    for x in left:
        for i, y in enumerate(right):
            if _row_same(x, y, rel, tol):
                right.pop(i)
                break
        else:
            unmatched.append(x)
    if not unmatched:
        return None
    return (f"{len(unmatched)} of {len(a)} rows differ; only in Spark: {unmatched[:3]}; "
            f"only in reference: {right[:3]}")
