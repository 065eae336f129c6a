"""Comparing a Spark result with the expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("loan_events", "loan_event_lines", "region_reference", "collection_sheet")


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int)) and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def compare(spark_rows, sql_rows) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on floating-point values."""
    a = normalized(spark_rows)
    b = normalized(sql_rows)
    if a == b:
        return True, "equal"
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if len(only_a) != len(only_b):
        return False, f"row counts differ: spark={sum(a.values())} sql={sum(b.values())}; spark-only {only_a[:3]} sql-only {only_b[:3]}"
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    for x, y in zip(sorted(only_a, key=key), sorted(only_b, key=key)):
        if not close(x, y):
            return False, f"mismatch: spark {x} vs sql {y}"
    return True, "equal within tolerance"
