"""Comparing a Spark result with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

AD_TABLES = ["ad_impression", "ad_click", "ad_impression_arrival", "ad_click_arrival",
             "ad_lineitem", "ad_lineitem_staging", "ad_unit", "ad_unit_staging"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in AD_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if v is None:
        return ("",)
    return ("v", v)


def _key(row):
    return tuple((0,) if v is None else (1, str(type(v)), v) for v in row)


def bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(_key(r)))


def assert_same(df, sql: str, source_dir: str) -> None:
    got_rows = [tuple(r) for r in df.collect()]
    con = duck(source_dir)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert df.columns == want_cols, f"columns {df.columns} != {want_cols}"
    got, want = bag(got_rows), bag(want_rows)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
