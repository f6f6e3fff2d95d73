"""Bag comparison of Spark results with the same results stated in SQL, run on DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW = ("raw_customers", "raw_stores", "raw_products", "raw_supplies", "raw_orders", "raw_items")
WHOLESALE = ("customer", "orders", "lineitem", "part")


def norm(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    return v


def duck_rows(raw_dir: str, sql: str):
    con = duckdb.connect()
    for t in [*RAW, *(t for t in WHOLESALE if os.path.exists(f"{raw_dir}/{t}.parquet"))]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(df, raw_dir: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(raw_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = bag(s_rows), bag(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} SQL rows; "
            f"only in spark: {only_s}; only in SQL: {only_d}"
        )
