"""Dense, repeatable surrogate keys without a global single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead:

1. Identical rows are counted together (a grouped count with map-side
   partial aggregation), so a row repeated millions of times becomes one row
   with a multiplicity before anything is sorted.
2. The distinct rows are range-partitioned and sorted on a total order and
   checkpointed (range bounds are sampled, so two evaluations could cut the
   ranges differently).
3. Within each range partition a running sum of multiplicities gives each
   row the number of rows before it (without copies, simply its index in
   the partition); a running sum over the small per-partition totals gives
   every partition its offset.
4. Each distinct row expands back to its copies with consecutive keys.  A
   row with very many copies is first split into chunks that are spread
   over tasks, so no single task generates a hot row's copies.

The keys equal the rank in the total order no matter how the data is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.sources.warehouse import ensure_checkpoint_dir

_POS = "__sw_pos"
_PART = "__sw_part"
_COPIES = "__sw_copies"
_BEFORE = "__sw_before"
_OFFSET = "__sw_offset"
_FIRST = "__sw_first"
_CHUNK = "__sw_chunk"
# monotonically_increasing_id() puts the partition index above bit 33.
_PART_SHIFT = 33
# Copies of one row generated by one task at most.
CHUNK_ROWS = 1 << 20


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
    start: int = 1,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order.

    Rows are ordered by ``order_by`` and then by every other column,
    ascending with NULLs first, so the order is total: rows that tie are
    identical and interchangeable.  The sorted distinct rows are
    checkpointed to the session's checkpoint directory, so they are computed
    once and survive lost executors.  The key column comes first, followed
    by ``df``'s columns.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    leading = list(order_by or [])
    order = [F.col(c).asc_nulls_first() for c in [*leading, *[c for c in cols if c not in leading]]]

    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    ranked = (
        distinct.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(_POS, _PART_SHIFT))
        .checkpoint(eager=True)
    )
    most = ranked.agg(F.max(_COPIES)).first()[0] or 0
    if most <= 1:
        # No repeated rows: the rows before a row are its index in the partition.
        before = F.col(_POS) - F.shiftleft(F.col(_PART), _PART_SHIFT)
    else:
        # Sum the copies before each row: a window over one range partition
        # (re-clustered by partition id), ordered by position.
        within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum(_COPIES).over(within), F.lit(0))
    ranked = ranked.withColumn(_BEFORE, before)
    # One row per non-empty partition: bounded by the partition count.
    totals = ranked.groupBy(_PART).agg(F.sum(_COPIES).alias("n"))
    offsets = totals.select(
        _PART,
        F.coalesce(
            F.sum("n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    firsts = ranked.join(F.broadcast(offsets), _PART).select(
        *cols,
        _COPIES,
        (F.lit(start).cast("bigint") + F.col(_OFFSET) + F.col(_BEFORE)).alias(_FIRST),
    )
    if most > chunk_rows:
        # Split hot rows into chunks and spread the chunks over tasks.
        chunks = F.sequence(F.lit(0), F.floor((F.col(_COPIES) - 1) / F.lit(chunk_rows)).cast("bigint"))
        firsts = (
            firsts.withColumn(_CHUNK, F.explode(chunks))
            .repartition(_FIRST, _CHUNK)
            .select(
                *cols,
                (F.col(_FIRST) + F.col(_CHUNK) * F.lit(chunk_rows)).alias(_FIRST),
                F.least(F.col(_COPIES) - F.col(_CHUNK) * F.lit(chunk_rows), F.lit(chunk_rows)).alias(_COPIES),
            )
        )
    keys = F.sequence(F.col(_FIRST), F.col(_FIRST) + F.col(_COPIES) - F.lit(1))
    return firsts.select(F.explode(keys).alias(key), *cols)


def next_key(df: DataFrame, key: str) -> int:
    """``max(key) + 1`` over ``df``, or 1 when it is empty: where appends continue."""
    top = df.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def append_with_keys(
    existing: DataFrame,
    new_rows: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Key ``new_rows`` continuing from ``max(existing.key) + 1``."""
    return assign_surrogate_keys(new_rows, key, order_by, start=next_key(existing, key))
