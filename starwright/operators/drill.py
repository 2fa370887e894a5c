"""Drill-across: comparing facts of different grain on a conformed dimension.

The right way (:func:`drill_across`) sums each fact to the shared key first,
then full-outer-joins the sums: each fact is aggregated with map-side partial
sums and one shuffle, and both aggregates are hash-partitioned on the same key,
so the join needs no further shuffle.  A side with no rows for a key stays
NULL, never 0.

The naive way joins raw fact rows and sums afterwards, multiplying each side
by the other side's row count.  :func:`drill_across_fanout` reproduces that
answer exactly without materializing the m x n pairs: with per-key sums and
row counts from each side, ``ordered = sum_o * max(n, 1)`` and
``shipped = sum_s * max(m, 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FactMeasure:
    """One fact, the measure column to sum from it and the name of the sum."""

    fact: DataFrame
    measure: str
    name: str


def _summed(side: FactMeasure, on: Sequence[str], rows: str | None = None) -> DataFrame:
    aggs = [F.sum(side.measure).cast("bigint").alias(side.name)]
    if rows:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias(rows))
    return side.fact.groupBy(*on).agg(*aggs)


def drill_across(*sides: FactMeasure, on: Sequence[str]) -> DataFrame:
    """Sum each fact per ``on`` first, then full-outer-join the sums.

    Any number of facts can take part; each contributes one summed column.
    A NULL key matches nothing, as in an SQL join: each side's NULL-key sum
    comes out as its own row with the other sides NULL.
    """
    if not sides:
        raise ValueError("drill_across needs at least one fact")
    out = _summed(sides[0], on)
    for side in sides[1:]:
        out = out.join(_summed(side, on), list(on), "full")
    return out


def drill_across_counted(left: FactMeasure, right: FactMeasure, on: Sequence[str]) -> DataFrame:
    """:func:`drill_across` plus each side's fact row count per key (0 if none)."""
    lrows, rrows = f"{left.name}_rows", f"{right.name}_rows"
    joined = _summed(left, on, lrows).join(_summed(right, on, rrows), list(on), "full")
    return joined.withColumn(lrows, F.coalesce(F.col(lrows), F.lit(0).cast("bigint"))).withColumn(
        rrows, F.coalesce(F.col(rrows), F.lit(0).cast("bigint"))
    )


def fanout_from_counts(counted: DataFrame, left: str, right: str) -> DataFrame:
    """The naive join-then-sum answer from per-key sums and row counts.

    A side with no rows stays NULL; a present side is multiplied by the other
    side's row count, or by 1 when the other side has none.
    """
    lrows, rrows = f"{left}_rows", f"{right}_rows"
    return counted.withColumn(
        f"fanout_{left}", F.col(left) * F.greatest(F.col(rrows), F.lit(1))
    ).withColumn(f"fanout_{right}", F.col(right) * F.greatest(F.col(lrows), F.lit(1)))


def drill_across_fanout(left: FactMeasure, right: FactMeasure, on: Sequence[str]) -> DataFrame:
    """What joining raw fact rows on ``on`` and then summing would give."""
    counted = fanout_from_counts(drill_across_counted(left, right, on), left.name, right.name)
    return counted.select(
        *on,
        F.col(f"fanout_{left.name}").cast("bigint").alias(left.name),
        F.col(f"fanout_{right.name}").cast("bigint").alias(right.name),
    )


def drill_across_inflation(left: FactMeasure, right: FactMeasure, on: Sequence[str]) -> DataFrame:
    """Keys whose naive answer differs from the right one, with both side by side."""
    counted = fanout_from_counts(drill_across_counted(left, right, on), left.name, right.name)
    lf, rf = f"fanout_{left.name}", f"fanout_{right.name}"
    differs = ~F.col(left.name).eqNullSafe(F.col(lf)) | ~F.col(right.name).eqNullSafe(F.col(rf))
    return counted.where(differs)
