"""Shared checks: compare a DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["weblog_messages", "weblog_history", "traffic_report", "profile_lines", "profile_cells"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in duck(folder).sql(sql).fetchall()), key=_key)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    got, want = rows(df), sql_rows(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, (set(got) - set(want), set(want) - set(got))
