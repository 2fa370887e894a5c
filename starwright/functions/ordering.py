"""Sort expressions for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's ICU root collation: accented letters sort next to their base letter
# ("Pâté" before "Perth"), unlike the default byte order.
UNICODE = "UNICODE"


def linguistic(col: str | Column) -> list[Column]:
    """Ascending by Unicode collation, NULLs last, ties broken by the raw value.

    The collated value is only a sort key: the column keeps its plain type.
    """
    c = F.col(col) if isinstance(col, str) else col
    return [F.collate(c, UNICODE).asc_nulls_last(), c.asc_nulls_last()]


def linguistic_order(*cols: str | Column) -> list[Column]:
    """:func:`linguistic` for several columns, in order."""
    out: list[Column] = []
    for c in cols:
        out.extend(linguistic(c))
    return out
