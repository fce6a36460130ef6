"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

RAW_VIEWS = (
    "green_trips_raw",
    "yellow_trips_raw",
    "fhv_trips_raw",
    "zone_lookup_raw",
    "green_redelivered_raw",
    "yellow_redelivered_raw",
    "fhv_redelivered_raw",
    "zone_extents_raw",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _key(row, digits):
    return tuple(_norm(v, digits) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 4) -> None:
    """The Spark DataFrame and the DuckDB query give the same multiset of rows.

    Rows are lined up by their values with floats rounded, then floats are
    compared with a relative tolerance.
    """
    ours = sorted(rows_of(spark_df), key=lambda r: repr(_key(r, digits)))
    con = duck_connection(folder)
    theirs = sorted(con.sql(sql).fetchall(), key=lambda r: repr(_key(r, digits)))
    assert len(ours) == len(theirs), f"{len(ours)} rows against {len(theirs)}"
    for a, b in zip(ours, theirs):
        a, b = _key(a, 12), _key(b, 12)
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
