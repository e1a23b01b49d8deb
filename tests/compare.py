"""Compare a Spark result with rows from DuckDB: same multiset, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from shelfwise.sources.tables import table_path

TABLES = [
    "snapshot_files",
    "snapshot_rows",
    "locations",
    "series_archive",
    "analysis_requests",
    "lineitem",
    "events",
]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.3f}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
        return False
    return a == b


def mismatches(spark_rows: list, expected: list, limit: int = 5) -> list[str]:
    """Differences between two row lists compared as multisets; empty when equal."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    out = []
    for g, w in zip(got, want):
        if not _close(g, w):
            out.append(f"got {g} want {w}")
            if len(out) >= limit:
                break
    return out
