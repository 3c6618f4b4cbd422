"""Comparing Spark results with DuckDB oracle SQL, as unordered bags."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from spendlens.sources import TABLE_NAMES


def duckdb_over(folder_root: str, names=TABLE_NAMES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder_root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(round(v, 6))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_bag(df) -> list[tuple]:
    return bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str) -> list[tuple]:
    return bag(con.execute(sql).fetchall())


def assert_same_bag(df, con, sql: str):
    got, want = spark_bag(df), duck_bag(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
