"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np

TABLES = (
    "web_clicks", "app_clicks", "behavior_lines", "text_lines",
    "people", "colour_values", "int_feed", "long_feed",
)

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(data_dir: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, order-comparable form of a value from either engine."""
    if v is None:
        return (0,)
    if isinstance(v, float) and math.isnan(v):
        return (0,)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - _EPOCH
        return (1, (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return (1, v.toordinal())
    if isinstance(v, (bool, np.bool_)):
        return (2, bool(v))
    if isinstance(v, (int, np.integer)):
        return (3, int(v))
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return (3, float(v))
    if isinstance(v, str):
        return (4, v)
    if isinstance(v, dict):
        return (5, tuple(norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return (5, tuple(norm(x) for x in v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return (6, tuple(norm(x) for x in v))
    return (7, repr(v))


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
