"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "spot_trades",
    "symbol_pairs",
    "trade_archives",
    "packed_blocks",
    "dump_lines",
    "name_lexicon",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A comparable form of a cell: floats to 9 significant digits, dates as ISO text."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(canon(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows (column order as given)."""
    assert_rows_close(spark_rows(df), duck_rows(con, sql))


def assert_rows_close(got: list[tuple], want: list[tuple]) -> None:
    """Sorted row lists are equal, floats up to a relative 1e-8 (summation order varies)."""
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-9), f"first difference: {a} != {b}"
            else:
                assert x == y, f"first difference: {a} != {b}"
