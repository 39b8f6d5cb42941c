"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("artists", "tracks", "audio_features", "listening_history", "play_feed", "feed_payloads")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(c.cast("timestamp")).alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            exprs.append(F.unix_date(c).alias(field.name))
        else:
            exprs.append(c)
    rows = df.select(*exprs).collect()
    return list(df.columns), [tuple(_norm(v) for v in row) for row in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df: DataFrame, tables_dir: str, sql: str, ordered_by: list[str] | None = None) -> int:
    """Same columns and the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
    return len(s_rows)
