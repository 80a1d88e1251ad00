"""Comparison helpers: run DuckDB statements over the same Parquet tables
and compare their rows with a Spark DataFrame as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["access_log", "raw_lines", "shipper_batches", "topic_messages", "error_log", "metric_samples"]


def duck(warehouse: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{warehouse}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for row in df.select(*cols).collect():
        out.append(tuple(_norm(x) for x in row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    """Assert ``df`` and ``sql`` return the same rows; returns the row count."""
    expected_rel = con.sql(sql)
    expected = [tuple(_norm(v) for v in row) for row in expected_rel.fetchall()]
    got = _spark_rows(df)
    assert list(df.columns) == list(expected_rel.columns), (df.columns, expected_rel.columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
