"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pandas as pd

TABLES = ["brand_registry", "web_sessions", "page_views", "order_lines", "catalog_pages", "landing_mapping", "report_pages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())


def assert_same(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    if actual == expected:
        return
    sa, se = set(actual), set(expected)
    missing = sorted(se - sa, key=str)[:5]
    extra = sorted(sa - se, key=str)[:5]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
    )
