"""Shared helpers for comparing Spark results with SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("client_cards", "receipts", "online_sales", "push_registry", "published_lists", "offer_grid")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df_or_list) -> list[tuple]:
    data = df_or_list.collect() if hasattr(df_or_list, "collect") else df_or_list
    return sorted((tuple(_norm(v) for v in r) for r in data), key=repr)


def assert_same_rows(spark_df, duck_rows, columns=None):
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    got, exp = rows(spark_df), rows(duck_rows)
    if got != exp:
        g, e = Counter(got), Counter(exp)
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}")
