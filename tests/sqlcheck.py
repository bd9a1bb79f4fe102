"""Compare a DataFrame with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from custlens.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() + 0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_df(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got = rows_of_df(df)
    want = rows_of_sql(con, sql)
    cols = df.columns
    if got != want:
        gs, ws = set(got), set(want)
        only_got = sorted(gs - ws, key=repr)[:5]
        only_want = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
            f"only in result: {only_got}\nonly in reference: {only_want}"
        )
