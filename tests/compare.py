"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["shop_orders", "order_lines", "order_messages", "bronze_events", "quality_log", "record_log", "part"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.10g}"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(f"{float(value):.10g}")) if abs(value) > 2**53 else ("num", float(value))
    if isinstance(value, pd.Timestamp) or hasattr(value, "isoformat"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.isoformat())
    if isinstance(value, (bytes, bytearray)):
        return ("bytes", bytes(value))
    return ("str", str(value))


def normalized_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, con, sql: str) -> str | None:
    """None when both results hold the same rows and columns, else a description."""
    cols, drows = duck_rows(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a, b = normalized_rows(spark_rows(spark_df)), normalized_rows(drows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: spark {x} duckdb {y}"
    return None
