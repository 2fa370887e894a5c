"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = (
    "order_headers", "order_details", "products", "categories", "customers",
    "employees", "shippers", "shipper_changes", "later_order_headers",
    "later_order_details", "later_products", "later_employees", "later_customers",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cols, _, rows = duckdb_result(source_dir, sql)
    return cols, rows


def duckdb_result(source_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    """Column names, DuckDB type names and rows of ``sql`` over the source tables."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if t.startswith("later_") and not path.exists():
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [str(t) for t in rel.types], rel.fetchall()


# Spark type names and the DuckDB names of the same types.
SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "float": "FLOAT",
    "double": "DOUBLE",
}


def duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("decimal"):
        return spark_type.upper().replace(" ", "")
    if spark_type.startswith("array<"):
        return duckdb_type(spark_type[6:-1]) + "[]"
    return SPARK_TO_DUCKDB.get(spark_type, spark_type)


def norm(v):
    if isinstance(v, decimal.Decimal):
        # Equal values compare equal whatever their scale (1.5 and 1.50).
        return ("dec", v.normalize())
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("date", v.date().isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff_summary(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"extra in Spark: {extra}\nmissing in Spark: {missing}"
