"""Comparing DataFrames with DuckDB results over the same tables."""

from __future__ import annotations

import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of a folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con


def normalise(value):
    """Comparable form of a result value: rounded floats, tuples for lists, second-precision times."""
    if isinstance(value, float):
        return None if value != value else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return str(value)[:19]
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)
