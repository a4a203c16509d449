"""Helpers for comparing Spark results with plain SQL and hand-made rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for table in ("cert_info", "device_uid", "known_labels", "run_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _plain(value):
    if value is None or isinstance(value, (str, list, tuple, dict)):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def multiset(rows) -> list[tuple]:
    """Rows as sorted plain tuples, nulls as None, for order-free comparison."""
    plain = [tuple(_plain(v) for v in row) for row in rows]
    return sorted(plain, key=lambda r: tuple((v is None, str(v)) for v in r))


def frame_rows(df: DataFrame) -> list[tuple]:
    return multiset(df.toPandas().itertuples(index=False, name=None))


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, multiset(result.fetchall())
