"""The sales fact kept current as order lines arrive on a stream.

Dimensions, and a lookup of distinct orders sorted by order id, are built
once from the batch tables.  Each micro-batch of lines is joined with its
orders (reading only the order-id range it holds) and the stored dimensions, summed to the
fact's grain and merged into the newest fact snapshot (an upsert at the grain,
never a second row).  Lines that miss a lookup are appended to a side table
with their reason; so are lines of a product, employee or customer that came
after the dimensions were built.  Every snapshot records the micro-batch id it includes, so
a micro-batch replayed after a restart is recognised and skipped: no line is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import facts
from starwright.plans.parallel import run_together
from starwright.plans.sales_increments import merge_into_fact
from starwright.plans.sales_mart import FACT, build_sales_dimensions
from starwright.sources.operational import SourceTables, table_stream
from starwright.sources.schemas import SALES_FACT
from starwright.sources.warehouse import PARTITIONS, Warehouse, run_warehouse

UNMATCHED = "fact_sales_unmatched"
ORDER_LOOKUP = "order_lookup"
DIMENSIONS = ("dim_day", "dim_employee", "dim_customer", "dim_product")


class FactMerger:
    """``foreachBatch`` handler merging each micro-batch of lines into the fact."""

    def __init__(self, src: SourceTables, wh: Warehouse):
        self.src = src
        self.wh = wh
        # Stored facts hold the keys of the stored dimensions, so a restart must not renumber them.
        started = wh.exists(FACT)
        steps = {} if started else {"dims": lambda: build_sales_dimensions(src, wh)}
        if not wh.exists(ORDER_LOOKUP):
            # Distinct orders once, range-partitioned and sorted by order id:
            # a micro-batch then reads only the row groups of its own ids.
            orders = facts.distinct_orders(
                src["order_headers"], ["customer_id", "employee_id", "order_date"]
            )
            steps["orders"] = lambda: wh.replace(
                ORDER_LOOKUP, orders.repartitionByRange("order_id").sortWithinPartitions("order_id")
            )
        built = run_together(steps)
        self.dims = {name: wh.read(name) for name in DIMENSIONS} if started else built["dims"]
        if not wh.exists(FACT):
            wh.commit(FACT, [], SALES_FACT, {"batch_id": -1, PARTITIONS: {}})
        if not wh.exists(UNMATCHED):
            wh.replace(
                UNMATCHED,
                src.spark.createDataFrame(
                    [], "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int, reason string"
                ),
                meta={"batch_id": -1},
            )

    def products(self) -> DataFrame:
        """The products that lines are looked up in: new ones count once the dimension holds them."""
        products = self.src["products"]
        stored = self.dims["dim_product"].select("product_id")
        complete = products.join(self.src["categories"], "category_id", "left_semi").select("product_id")
        return products.join(complete.join(stored, "product_id", "left_anti"), "product_id", "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fact_snap = self.wh.snapshot(FACT)
        if batch_id <= fact_snap.meta["batch_id"]:
            return  # already merged before a restart
        lines = batch.select("order_id", "product_id", "unit_price", "quantity")
        lo, hi = lines.agg(F.min("order_id"), F.max("order_id")).first()
        orders = self.wh.read(ORDER_LOOKUP)
        if lo is not None:
            orders = orders.where(F.col("order_id").between(lo, hi))
        s, d = self.src, self.dims
        side = self.wh.snapshot(UNMATCHED)
        if batch_id > side.meta["batch_id"]:
            classified = facts.classify_lines(
                lines, orders, self.products(), s["categories"], d["dim_employee"], d["dim_customer"]
            )
            self.wh.append(UNMATCHED, facts.unmatched_lines(classified), meta={"batch_id": batch_id})
        delta = facts.fact_sales(
            orders, lines,
            d["dim_product"], d["dim_employee"], d["dim_customer"], d["dim_day"],
        )
        merge_into_fact(self.wh, fact_snap, delta, {"batch_id": batch_id})


def run_stream(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Merge every line available now, then return the published fact."""
    merger = FactMerger(SourceTables(spark, source_dir), wh)
    query = (
        table_stream(spark, source_dir, "order_details")
        .writeStream.foreachBatch(merger)
        .option("checkpointLocation", f"{wh.root}/_streams/order_details")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read(FACT)


def order_lines_stream_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_stream(spark, source_dir, run_warehouse(spark, "order-stream"))
