"""Comparing a Spark result with the rows a DuckDB query returns over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


class Expected:
    """Rows of a DuckDB query, addressable by column name."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def project(self, columns):
        idx = [self.columns.index(c) for c in columns]
        return [tuple(r[i] for i in idx) for r in self.rows]


def duckdb_result(tables_dir: str, sql: str, tables) -> Expected:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Expected(columns, cur.fetchall())


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def _sorted(rows, digits):
    return sorted((tuple(norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected: Expected, digits: int = 6) -> None:
    columns = spark_df.columns
    got = _sorted([tuple(r) for r in spark_df.collect()], digits)
    want = _sorted(expected.project(columns), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
