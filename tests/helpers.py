"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["pings", "daily_partials", "hex_features", "cell_labels", "cell_targets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def assert_same_rows(spark_df, con, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    names = rel.columns
    want = rows_of(tuple(r[names.index(c)] for c in cols) for r in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
