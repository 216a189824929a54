"""Multiset comparison of Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_NAMES = (
    "subscriber", "demographics", "device", "billing", "usage_minutes", "call_details",
    "billing_landing", "deletion_requests", "export_ledger",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a != b:
        extra = list((a - b).items())[:3]
        missing = list((b - a).items())[:3]
        raise AssertionError(
            f"{label}: spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
