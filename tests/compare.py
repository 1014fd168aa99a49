"""Helpers that compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("yellow_trips", "green_trips", "taxi_zones")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.6g}"))
    if value is None:
        return ("",)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int,)):
        return ("i", value)
    if isinstance(value, (dt.datetime, dt.date)):
        return ("t", value.isoformat())
    return ("s", str(value))


def _close(a, b) -> bool:
    if isinstance(a, decimal.Decimal):
        a = float(a)
    if isinstance(b, decimal.Decimal):
        b = float(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(_norm(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_norm(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def duck_columns(data_dir: str, sql: str) -> list[str]:
    con = duck(data_dir)
    try:
        return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    finally:
        con.close()
