"""Helpers for comparing a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import decimal

import duckdb

INPUT_TABLES = ["meter_readings", "reading_updates", "meter_versions", "meter_changes", "meter_accounts",
                "billing_statements", "tariffs", "weather_daily"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the input tables of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_result(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def _norm(v):
    """Plain comparable values: aware timestamps become naive UTC, decimals floats."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, ("nan" if isinstance(v, float) and math.isnan(v) else
                                              f"{v:.6g}" if isinstance(v, float) else str(v))) for v in row)


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def compare(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
            ordered: bool = False) -> list[str]:
    """Differences between two results: columns, row counts and values."""
    problems = []
    if left[0] != right[0]:
        return [f"columns differ: {left[0]} vs {right[0]}"]
    a, b = list(left[1]), list(right[1])
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} vs {y}")
            if len(problems) > 5:
                break
    return problems
