"""The sales fact kept current while orders, lines and products all arrive as streams.

A line can arrive before its order or its product.  It then waits in the
stream's state, together with what it has already found, and is looked up again
only against the orders and products of later micro-batches.  A line that has
found both is summed to the fact's grain.

One manifest lists the known orders and products, the waiting lines and the
fact's sums, so each micro-batch becomes visible as a whole or not at all: a
restart neither loses nor repeats a line.  A batch adds its own sums as a new
part and rewrites none of the earlier ones; now and then the parts are merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.sources.operational import SourceTables, table_stream
from starwright.sources.schemas import SALES_FACT, SOURCE_SCHEMAS
from starwright.sources.warehouse import Warehouse, run_warehouse

STREAMED = ("order_headers", "order_details", "products")
STATE, SIDE_TABLE = "sales_by_natural_keys", "lines_still_waiting"
#: Parts of one table after which they are merged into one.
MOST_PARTS = 40

KEYS = ["product_id", "employee_id", "customer_id", "full_date"]
SALES = T.StructType(SALES_FACT.fields[4:])


def _columns(table: str, *names: str) -> list[T.StructField]:
    return [SOURCE_SCHEMAS[table][name] for name in names]


ORDERS = T.StructType(
    [*_columns("order_headers", "order_id", "customer_id", "employee_id", "order_date"), T.StructField("has_order", T.BooleanType())]
)
PRODUCTS = T.StructType([*_columns("products", "product_id", "category_id"), T.StructField("has_product", T.BooleanType())])
LINES = T.StructType(
    [*_columns("order_details", "order_id", "product_id", "unit_price", "quantity"), *ORDERS.fields[1:], *PRODUCTS.fields[1:]]
)


def read_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three tables as one stream whose rows name their table in ``arrived``."""
    streams = [table_stream(spark, source_dir, name).withColumn("arrived", F.lit(name)) for name in STREAMED]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def look_up(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``lines`` with what ``orders`` and ``products`` add to what they had found before."""
    for table, key in ((orders, "order_id"), (products, "product_id")):
        found = [c for c in table.columns if c != key]
        named = table.select(key, *[F.col(c).alias(f"new_{c}") for c in found])
        lines = lines.join(named, key, "left").withColumns({c: F.coalesce(c, f"new_{c}") for c in found})
    return lines.select(*LINES.names)


def summed(sales: DataFrame) -> DataFrame:
    """Sales added up over equal natural keys."""
    return sales.groupBy(*KEYS).agg(
        F.sum("quantity_ordered").cast("bigint").alias("quantity_ordered"),
        F.sum("order_dollars").cast("decimal(38,2)").alias("order_dollars"),
    )


class LateLookups:
    """``foreachBatch`` handler that looks up, keeps waiting and sums the lines."""

    def __init__(self, src: SourceTables, wh: Warehouse):
        self.src, self.wh = src, wh
        if not wh.exists(STATE):
            wh.commit(STATE, [], SALES, {"batch_id": -1, "orders": [], "products": [], "waiting": []})

    def read(self, parts: list[str], schema: T.StructType) -> DataFrame:
        spark = self.wh.spark
        return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

    def _arrived(self, name: str, rows: DataFrame, known: list[str], schema: T.StructType) -> str:
        """Store the rows of a batch that are not known yet; copies count once."""
        new = rows.distinct().join(self.read(known, schema), rows.columns[0], "left_anti")
        return self.wh.write_part(name, new.select(*schema.names))

    def _merged(self, name: str, parts: list[str], schema: T.StructType, merge=lambda df: df) -> list[str]:
        if len(parts) <= MOST_PARTS:
            return parts
        return [self.wh.write_part(name, merge(self.read(parts, schema)))]

    def _sales(self, lines: DataFrame) -> DataFrame:
        """Sums of the lines whose category, employee, customer and day exist."""
        customers = self.src["customers"].groupBy("customer_id").agg(F.count("*").alias("copies"))
        matched = (
            lines.where("order_date is not null")
            .join(self.src["categories"].select("category_id").distinct(), "category_id", "left_semi")
            .join(self.src["employees"].select("employee_id").distinct(), "employee_id", "left_semi")
            .join(customers, "customer_id")
        )
        return summed(
            matched.select(
                "product_id", "employee_id", "customer_id", F.col("order_date").alias("full_date"),
                (F.col("quantity") * F.col("copies")).alias("quantity_ordered"),
                (F.col("quantity") * F.col("unit_price") * F.col("copies")).alias("order_dollars"),
            )
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh, state = self.wh, self.wh.snapshot(STATE)
        if batch_id <= state.meta["batch_id"]:
            return  # included before a restart
        orders, products, waiting = (state.meta[x] for x in ("orders", "products", "waiting"))
        rows = {name: batch.where(F.col("arrived") == name) for name in STREAMED}
        order_rows = rows["order_headers"].select(*ORDERS.names[:-1], F.lit(True).alias("has_order"))
        product_rows = rows["products"].select(*PRODUCTS.names[:-1], F.lit(True).alias("has_product"))
        new_orders = self._arrived("known_orders", order_rows, orders, ORDERS)
        new_products = self._arrived("known_products", product_rows, products, PRODUCTS)
        orders, products = [*orders, new_orders], [*products, new_products]

        fresh = rows["order_details"].select(*LINES.names[:4])
        fresh = fresh.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in LINES.fields[4:]])
        looked_up = look_up(fresh, self.read(orders, ORDERS), self.read(products, PRODUCTS)).union(
            look_up(self.read(waiting, LINES), self.read([new_orders], ORDERS), self.read([new_products], PRODUCTS))
        )
        complete = F.when(F.col("has_order") & F.col("has_product"), "complete").otherwise("waiting")
        lines = wh.write_split("looked_up_lines", looked_up.withColumn("state", complete), "state")
        parts = list(state.parts)
        if "complete" in lines:
            parts.append(wh.write_part(STATE, self._sales(self.read([lines["complete"]], LINES))))
        meta = {
            "batch_id": batch_id,
            "orders": self._merged("known_orders", orders, ORDERS),
            "products": self._merged("known_products", products, PRODUCTS),
            "waiting": [lines["waiting"]] if "waiting" in lines else [],
        }
        wh.commit(STATE, self._merged(STATE, parts, SALES, summed), SALES, meta)


def run_stream(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Take in every file available now; store the lines still waiting and return the fact.

    The rows of one ``order_id`` are taken for copies of one order.
    """
    handler = LateLookups(SourceTables(spark, source_dir), wh)
    query = (
        read_streams(spark, source_dir)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{wh.root}/_streams/late_lookups")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    waiting = handler.read(wh.snapshot(STATE).meta["waiting"], LINES)
    missing = F.when(F.col("has_order").isNull(), "no_order").otherwise("no_product").alias("waits_for")
    wh.replace(SIDE_TABLE, waiting.select("order_id", "product_id", "unit_price", "quantity", missing))
    return summed(wh.read(STATE))


def late_lookup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_stream(spark, source_dir, run_warehouse(spark, "late-lookups"))
