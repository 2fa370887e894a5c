"""Source tables after a later delivery: its rows take the place of earlier ones.

A table ``later_<name>`` holds the columns of ``<name>`` and ``removed``.  All
earlier rows whose first column it names give way to its rows; rows marked as
removed only take away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.sources.operational import SourceTables, source_scan
from starwright.sources.schemas import SOURCE_SCHEMAS

DELIVERED = frozenset({"order_headers", "order_details", "products", "employees", "customers"})
_LATER, _RENEWED = "__later", "__renewed"


def renewed_lines(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Order lines after a delivery, left partitioned by their order.

    Both deliveries are shuffled together by ``order_id``.  A join with the orders
    finds the lines in place, where an anti-join of the earlier ones alone would
    have to shuffle all lines once more after it.
    """
    lines = earlier.withColumns({"removed": F.lit(False), _LATER: F.lit(False)}).unionByName(
        later.withColumn(_LATER, F.lit(True))
    )
    renewed = F.col("order_id").isNotNull() & F.bool_or(_LATER).over(Window.partitionBy("order_id"))
    return lines.withColumn(_RENEWED, renewed).where(f"not removed and ({_LATER} or not {_RENEWED})").select(*earlier.columns)


class DeliveredTables(SourceTables):
    """Operational tables with the later delivery applied; other tables are as before."""

    def delivery(self, name: str) -> DataFrame:
        """The delivered rows of a table, with ``removed``."""
        schema = T.StructType([*SOURCE_SCHEMAS[name].fields, T.StructField("removed", T.BooleanType())])
        return source_scan(self.spark, self.location, f"later_{name}", schema)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache and name in DELIVERED:
            earlier, later = source_scan(self.spark, self.location, name), self.delivery(name)
            if name == "order_details":
                self._cache[name] = renewed_lines(earlier, later)
            else:
                first = earlier.columns[0]
                kept = earlier.join(later.select(first).distinct(), first, "left_anti")
                self._cache[name] = kept.unionByName(later.where("not removed").drop("removed"))
        return super().__getitem__(name)
