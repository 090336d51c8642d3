"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import math

import duckdb

TABLES = ("customer_landing", "accelerometer_landing", "step_trainer_landing", "landing_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def bag(rows) -> collections.Counter:
    """Rows as a multiset of tuples; duplicates are significant."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_rows, sql_rows) -> None:
    got, want = bag(spark_rows), bag(sql_rows)
    assert got == want, f"extra {list((got - want).items())[:5]} missing {list((want - got).items())[:5]}"
