"""Constraint checks and reconciliation, as distributed queries.

Parquet tables enforce neither primary keys, NOT NULL nor CHECK clauses, so
each constraint is a query that returns its violations; a load calls
:func:`require_clean` and stops before writing if any exist.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOLLARS = "decimal(38,2)"


class ConstraintViolation(RuntimeError):
    """A load found rows that break a declared constraint."""


def row_key(df: DataFrame) -> Column:
    """The row's first column as text: how a violation names its row."""
    return F.col(df.columns[0]).cast("string")


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, required column) that is NULL; blank strings pass."""
    parts = [
        df.where(F.col(c).isNull()).select(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            row_key(df).alias("row_key"),
        )
        for c in columns
    ]
    return reduce(DataFrame.unionAll, parts)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring in two or more rows, and NULL if any row lacks a key.

    A grouped count with map-side partial aggregation: a hot key costs one
    partial count per map task, never a hot reducer.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    return counts.where((F.col("occurrences") > 1) | F.col(key).isNull())


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key is shared with another row (one row per occurrence)."""
    dups = check_primary_key(df, key).where(F.col(key).isNotNull()).select(key)
    return df.join(dups, key, "left_semi")


def check_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is outside ``allowed``; NULL passes as in a SQL CHECK."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


def text_length(col: str) -> Column:
    """Characters after removing trailing spaces; leading spaces count."""
    return F.char_length(F.rtrim(F.col(col)))


def check_type_bounds(
    df: DataFrame, table: str, widths: Mapping[str, int]
) -> DataFrame:
    """One row per (row, column) whose text is longer than its declared width."""
    parts = []
    for col, width in widths.items():
        n = text_length(col)
        parts.append(
            df.where(n > width).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                row_key(df).alias("row_key"),
                n.cast("int").alias("length"),
                F.lit(width).cast("int").alias("max_length"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


def require_clean(violations: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` if ``violations`` has any row."""
    if not violations.isEmpty():
        raise ConstraintViolation(f"{what}: constraint violations found")


def require_unique_keys(df: DataFrame, key: str, what: str) -> None:
    """A surrogate key must be neither NULL nor repeated."""
    require_clean(check_primary_key(df, key), f"{what}.{key}")


# --------------------------------------------------------------------------
# Reconciliation


@dataclass(frozen=True)
class Side:
    df: DataFrame
    measure: str


def reconcile(
    left: Side,
    right: Side,
    keys: Sequence[str],
    names: tuple[str, str] = ("star_dollars", "source_dollars"),
    only: tuple[str, str] = ("star_only", "source_only"),
    tolerance: float = 0,
) -> DataFrame:
    """Compare two results key by key (NULL keys equal), one row per key on either side.

    ``difference`` is left minus right (NULL if either is NULL); ``status``
    is ``match`` when the absolute difference is within ``tolerance``,
    ``mismatch`` when beyond it or when a present side's value is NULL, and
    one of ``only`` when a key is missing on the other side.
    """
    lname, rname = names
    l = left.df.select(*keys, F.col(left.measure).alias(lname), F.lit(True).alias("__l")).alias("l")
    r = right.df.select(*keys, F.col(right.measure).alias(rname), F.lit(True).alias("__r")).alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = l.join(r, cond, "full")
    lv, rv = F.col(f"l.{lname}"), F.col(f"r.{rname}")
    diff = (lv - rv).cast(DOLLARS)
    status = (
        F.when(F.col("r.__r").isNull(), F.lit(only[0]))
        .when(F.col("l.__l").isNull(), F.lit(only[1]))
        .when(diff.isNull(), F.lit("mismatch"))
        .when(F.abs(diff) <= F.lit(tolerance), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    key_cols = [
        F.when(F.col("l.__l").isNotNull(), F.col(f"l.{k}")).otherwise(F.col(f"r.{k}")).alias(k)
        for k in keys
    ]
    return joined.select(
        *key_cols,
        lv.cast(DOLLARS).alias(lname),
        rv.cast(DOLLARS).alias(rname),
        diff.alias("difference"),
        status.alias("status"),
    )


def reconcile_totals(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("star_total", "source_total")
) -> DataFrame:
    """Compare two one-row totals: ``match`` when both are NULL or they are equal.

    Both totals are tagged and unioned, then folded into one row by a global
    aggregate, so no join is needed.
    """
    lname, rname = names
    tagged = left.select(F.lit(0).alias("__side"), F.col(left.columns[0]).cast(DOLLARS).alias("__v")).unionAll(
        right.select(F.lit(1).alias("__side"), F.col(right.columns[0]).cast(DOLLARS).alias("__v"))
    )
    both = tagged.agg(
        F.max(F.when(F.col("__side") == 0, F.col("__v"))).alias(lname),
        F.max(F.when(F.col("__side") == 1, F.col("__v"))).alias(rname),
    )
    lv, rv = F.col(lname), F.col(rname)
    diff = (lv - rv).cast(DOLLARS)
    status = F.when(
        (lv.isNull() & rv.isNull()) | (diff == 0), F.lit("match")
    ).otherwise(F.lit("mismatch"))
    return both.select(lname, rname, diff.alias("difference"), status.alias("status"))
