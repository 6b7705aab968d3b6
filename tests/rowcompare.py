"""Compare query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("bookings", "hotel_topic", "weather_readings", "weather_topic")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int = 17):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 5)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_sort_key)


def diff_rows(got: list[tuple], expected: list[tuple]) -> str | None:
    """None when two sorted row lists agree (doubles to a relative 1e-9), else a description."""
    if len(got) == len(expected):
        bad = [(a, b) for a, b in zip(got, expected) if not _close(a, b)]
        if not bad:
            return None
        return f"{len(bad)} of {len(got)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}"
    g, e = Counter(got), Counter(expected)
    missing, extra = e - g, g - e
    return (
        f"{len(got)} rows vs {len(expected)}; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:2]}; extra {sum(extra.values())} e.g. {list(extra)[:2]}"
    )


def diff(spark_df, con, sql: str) -> str | None:
    """None when the Spark frame and the DuckDB query agree on columns and rows."""
    rel = con.sql(sql)
    if list(spark_df.columns) != list(rel.columns):
        return f"columns differ: {spark_df.columns} vs {rel.columns}"
    return diff_rows(rows_of(spark_df.collect()), rows_of(rel.fetchall()))
