"""Comparison helpers: rows as multisets, doubles rounded, timestamps in UTC."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("student_performance", "grade_models", "scoring_requests", "raw_uploads", "followup_uploads", "term_calendar")


def norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got = bag(df.collect(), digits)
    expected = bag(con.execute(sql).fetchall(), digits)
    only_got, only_expected = got - expected, expected - got
    assert not only_got and not only_expected, (
        f"{sum(only_got.values())} rows only in Spark, e.g. {list(only_got)[:2]}; "
        f"{sum(only_expected.values())} only in SQL, e.g. {list(only_expected)[:2]}")
