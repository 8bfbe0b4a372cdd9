"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

RESPONSE_TABLES = ("season", "circuit", "constructor", "driver", "race", "result", "pitstop")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RESPONSE_TABLES:
        con.execute(f"CREATE VIEW {t}_responses AS "
                    f"SELECT * FROM read_parquet('{base}/{t}_responses.parquet')")
    return con


def value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 1e15 else round(v, 6)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(value(x) for x in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    g, x = rows(got), rows(expected)
    if g != x:
        sg, sx = set(g), set(x)
        raise AssertionError(f"{len(g)} vs {len(x)} rows; only Spark: {list(sg - sx)[:3]}; "
                             f"only SQL: {list(sx - sg)[:3]}")


def sql_for_today(sql: str) -> str:
    return sql.replace("{source}", "''").replace("{as_of}", "current_date")
