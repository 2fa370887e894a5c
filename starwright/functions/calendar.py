"""Calendar spines and day attributes as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_DATE = "full_date"


def spine_between(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, one row each.

    Reversed bounds are an error: a calendar never runs backwards.
    """
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if hi < lo:
        raise ValueError(f"calendar end {hi} precedes its start {lo}")
    days = (hi - lo).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias(FULL_DATE)
    )


def date_bounds(df: DataFrame, date_col: str) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest non-NULL ``date_col``: one partial/final aggregate."""
    row = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return row["lo"], row["hi"]


def spine_from_data(df: DataFrame, date_col: str) -> DataFrame:
    """Every day from the earliest to the latest non-NULL ``date_col``, inclusive.

    The bounds come from one aggregate; the days are generated from them, so
    the spine's size depends on the date range only, never on the data
    volume.  No dates, no rows.
    """
    lo, hi = date_bounds(df, date_col)
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], f"{FULL_DATE} date")
    return spine_between(spark, lo, hi)


def month_name(d: Column) -> Column:
    """English full month name, unpadded ('January')."""
    return F.date_format(d, "MMMM")


def month_abbr(d: Column) -> Column:
    """First three letters of the English month name ('Jan')."""
    return F.date_format(d, "MMM")


def fiscal_period(d: Column) -> Column:
    """'FY' followed by the four-digit calendar year ('FY1997')."""
    return F.concat(F.lit("FY"), F.lpad(F.year(d).cast("string"), 4, "0"))


def day_attributes(spine: DataFrame, first_day: dt.date) -> DataFrame:
    """Day dimension rows for a spine of ``full_date`` values.

    ``day_key`` is the number of days since ``first_day`` plus one, so keys
    are dense over a gapless spine and need no shuffle to assign.
    """
    d = F.col(FULL_DATE)
    return spine.select(
        (F.datediff(d, F.lit(first_day)) + 1).cast("bigint").alias("day_key"),
        d.alias(FULL_DATE),
        month_name(d).alias("month_name"),
        month_abbr(d).alias("month_abbr"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        fiscal_period(d).alias("fiscal_period"),
    )
