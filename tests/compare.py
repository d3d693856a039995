"""Comparing a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("customers", "accounts", "loans", "bank_transactions", "branches", "financial_statements", "loan_originations", "customer_branches")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in filter(lambda name: os.path.exists(f"{folder}/{name}.parquet"), RAW_TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ in ("datetime",) and v.time().isoformat() == "00:00:00":
        return v.date()
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((0, "") if _norm(v) is None else (1, str(_norm(v)) if not isinstance(_norm(v), float) else f"{_norm(v):.4f}") for v in row)


def same_rows(spark_rows: list[tuple], ref: pd.DataFrame, ordered: bool = False) -> tuple[bool, str]:
    """Whether the Spark rows equal the reference rows (as a multiset unless ``ordered``)."""
    ref_rows = [tuple(r) for r in ref.itertuples(index=False, name=None)]
    if len(spark_rows) != len(ref_rows):
        return False, f"row count {len(spark_rows)} != {len(ref_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = ref_rows if ordered else sorted(ref_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
