"""Helpers to compare a Spark result with DuckDB reference SQL over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tidemark.sources.tables import LANDING_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landing tables registered as views, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as a multiset), else a short description."""
    s_cols = spark_df.columns
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = normalized_rows(spark_rows(spark_df)), normalized_rows(d_rows)
    if a == b:
        return None
    only_s, only_d = a - b, b - a
    return (
        f"rows differ: spark={sum(a.values())} duckdb={sum(b.values())}; "
        f"only spark {list(only_s.items())[:limit]}; only duckdb {list(only_d.items())[:limit]}"
    )
