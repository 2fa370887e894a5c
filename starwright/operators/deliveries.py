"""Bringing stored tables up to date with a later delivery of their source."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.keys import append_with_keys

FOREVER = dt.date(9999, 12, 31)
SALES_GRAIN = ("product_id", "employee_id", "customer_id", "full_date")
_COPY = "__copy"
_OLD = "__old_"


def refresh_dimension(stored: DataFrame, offered: DataFrame, key: str, natural_id: str) -> DataFrame:
    """``stored`` with the attributes of ``offered``, keys kept, plus ``previous_key`` and ``status``.

    A stored row whose natural id is offered is ``kept`` and takes the offered
    attributes; one that is not is ``gone`` and stays as it was.  Other offered
    rows are ``new`` and continue the keys.  Rows that repeat a natural id pair
    off in the order of their keys, so a second refresh finds the same pairs.
    """
    columns = offered.columns
    old = stored.withColumn(_COPY, F.row_number().over(Window.partitionBy(natural_id).orderBy(key)))
    old = old.select(*[F.col(c).alias(_OLD + c) for c in old.columns])
    new = offered.withColumn(_COPY, F.row_number().over(Window.partitionBy(natural_id).orderBy(*columns)))
    same = F.col(natural_id).eqNullSafe(F.col(_OLD + natural_id)) & (F.col(_COPY) == F.col(_OLD + _COPY))
    found = F.col(_COPY).isNotNull()
    known = old.join(new, same, "left").select(
        F.col(_OLD + key).alias(key),
        *[F.when(found, F.col(c)).otherwise(F.col(_OLD + c)).alias(c) for c in columns],
        F.col(_OLD + key).alias("previous_key"),
        F.when(found, "kept").otherwise("gone").alias("status"),
    )
    surplus = new.join(old, same, "left_anti").select(*columns)
    added = append_with_keys(stored, surplus, key).select(
        key, *columns, F.lit(None).cast("bigint").alias("previous_key"), F.lit("new").alias("status")
    )
    return known.unionByName(added)


def changed_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows that were added, removed or changed, matched by their natural values.

    Both facts are summed side by side in one grouped pass, so their surrogate
    keys may differ.  Rows are shuffled as stored, by what the lines of an order
    share, because they pack better than half-finished sums.
    """
    rows = before.select(*SALES_GRAIN, "quantity_ordered", "order_dollars", F.lit(False).alias("is_new")).unionByName(
        after.select(*SALES_GRAIN, "quantity_ordered", "order_dollars", F.lit(True).alias("is_new"))
    )
    old, new = ~F.col("is_new"), F.col("is_new")
    summed = rows.repartition("employee_id", "customer_id", "full_date").groupBy(*SALES_GRAIN).agg(
        F.when(~F.bool_or(old), "added").when(~F.bool_or(new), "removed").otherwise("changed").alias("status"),
        F.sum(F.when(old, F.col("quantity_ordered"))).alias("old_quantity"),
        F.sum(F.when(new, F.col("quantity_ordered"))).alias("new_quantity"),
        F.sum(F.when(old, F.col("order_dollars"))).cast("decimal(38,2)").alias("old_dollars"),
        F.sum(F.when(new, F.col("order_dollars"))).cast("decimal(38,2)").alias("new_dollars"),
    )
    equal = F.col("old_quantity").eqNullSafe(F.col("new_quantity")) & F.col("old_dollars").eqNullSafe(F.col("new_dollars"))
    return summed.where((F.col("status") != "changed") | ~equal)


def new_versions(rows: DataFrame, since: dt.date) -> DataFrame:
    """``rows`` as current versions from ``since`` on."""
    return rows.withColumns(
        {"effective_date": F.lit(since), "expiry_date": F.lit(FOREVER), "is_current": F.lit(True)}
    )


def apply_delivery(
    history: DataFrame, offered: DataFrame, key: str, natural_id: str, since: dt.date, compared: Sequence[str]
) -> DataFrame:
    """Close the current versions that ``offered`` changes or lacks, and add the changed and new ones.

    A version is unchanged if all ``compared`` columns are equal, NULLs
    included, so applying the same rows again changes nothing.
    """
    seen = offered.select(natural_id, *[F.col(c).alias(_OLD + c) for c in compared], F.lit(True).alias("__offered"))
    same = F.coalesce("__offered", F.lit(False))
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(_OLD + c))
    marked = history.join(seen, natural_id, "left").withColumn("__same", same)
    ends = F.col("is_current") & ~F.col("__same")
    kept = marked.withColumns(
        {"expiry_date": F.when(ends, F.lit(since)).otherwise(F.col("expiry_date")), "is_current": F.col("is_current") & ~ends}
    ).select(*history.columns)
    unchanged = marked.where("is_current and __same").select(natural_id)
    added = append_with_keys(history, offered.join(unchanged, natural_id, "left_anti"), key)
    return kept.unionByName(new_versions(added, since))
