"""Compare a Spark result with rows from an independent DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

VIEW_TABLES = (
    "region_lookup", "sheet_cells", "landed_files", "landing_pages",
    "processed_files", "chargers", "ev_registrations",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "__int__") and not isinstance(value, (bool, int, str, bytes, dt.date)):
        return int(value)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> int:
    """Assert the Spark result and the SQL give the same multiset of rows (floats to ``digits`` places)."""
    columns = spark_df.columns
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    assert want_cols == columns, f"columns differ: {columns} vs {want_cols}"
    want = normalized(rel.fetchall(), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
