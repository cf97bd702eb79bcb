"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.6f}"
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return str(v)
    return str(v)


def rows_of(values) -> list[tuple]:
    return sorted(tuple(canon(v) for v in r) for r in values)


def spark_rows(df, columns):
    return rows_of(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return rows_of(tuple(r[i] for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws)[:5]
        missing = sorted(ws - gs)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
