"""The 1997 order and shipment mart, and drill-across over its two facts.

Both facts share one key assignment per dimension (customer, product, day,
shipper), so their keys are conformed and can be compared directly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import dimensions, drill, facts, scd
from starwright.plans.parallel import run_together
from starwright.plans.sales_mart import store_dimension
from starwright.plans.shipper_history import load_history
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import Warehouse, run_warehouse

CALENDAR_START = dt.date(1997, 1, 1)
CALENDAR_END = dt.date(1997, 12, 31)


@dataclass(frozen=True)
class ShipmentMart:
    """The stored order/shipment star in one warehouse."""

    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    def orders(self) -> drill.FactMeasure:
        return drill.FactMeasure(self.table("fact_orders"), "quantity_ordered", "ordered")

    def shipments(self) -> drill.FactMeasure:
        return drill.FactMeasure(self.table("fact_shipments"), "quantity_shipped", "shipped")


FACTS = ("fact_orders", "fact_shipments")


def build_dimensions(
    src: SourceTables, wh: Warehouse, wanted: Sequence[str] = FACTS
) -> dict[str, DataFrame]:
    """Store the 1997 calendar and the dimensions that the ``wanted`` tables use.

    ``wanted`` may also name a dimension that no fact uses, such as
    ``dim_employee``.
    """
    builders = {
        "dim_day": ("day_key", lambda: dimensions.dim_day_between(src.spark, CALENDAR_START, CALENDAR_END)),
        "dim_customer": ("customer_key", lambda: dimensions.dim_customer(src["customers"])),
        "dim_product": ("product_key", lambda: dimensions.dim_product(src["products"], src["categories"])),
    }
    if "fact_shipments" in wanted:
        builders["dim_shipper"] = ("shipper_key", lambda: dimensions.dim_shipper(src["shippers"]))
    if "dim_employee" in wanted:
        builders["dim_employee"] = ("employee_key", lambda: dimensions.dim_employee(src["employees"]))
    return run_together(
        {
            name: lambda name=name, key=key, build=build: store_dimension(wh, name, build(), key)
            for name, (key, build) in builders.items()
        }
    )


def fact(
    name: str, src: SourceTables, dims: dict[str, DataFrame], shipment_date: str = "order_date"
) -> DataFrame:
    """One fact of the mart, from the orders within the calendar only.

    The calendar's bounds go to the order scan, so other years' orders are
    neither joined nor summed.
    """
    date = shipment_date if name == "fact_shipments" else "order_date"
    headers = src["order_headers"].where(F.col(date).between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
    shared = headers, src["order_details"], dims["dim_product"], dims["dim_customer"], dims["dim_day"]
    if name == "fact_orders":
        return facts.fact_orders(*shared)
    return facts.fact_shipments(*shared, dims["dim_shipper"], date_col=date)


def load_shipment_mart(
    src: SourceTables,
    wh: Warehouse,
    shipment_date: str = "order_date",
    wanted: Sequence[str] = FACTS,
) -> ShipmentMart:
    """Build and store the ``wanted`` facts and their dimensions.

    ``shipment_date`` picks the date that dates a shipment: the order date,
    or ``"shipped_date"`` for the day it left.  A rerun replaces every table.
    """
    dims = build_dimensions(src, wh, wanted)
    run_together(
        {
            name: lambda name=name: wh.replace(name, fact(name, src, dims, shipment_date))
            for name in FACTS
            if name in wanted
        }
    )
    return ShipmentMart(wh)


def _mart(
    spark: SparkSession,
    source_dir: str,
    shipment_date: str = "order_date",
    wanted: Sequence[str] = FACTS,
) -> ShipmentMart:
    return load_shipment_mart(
        SourceTables(spark, source_dir), run_warehouse(spark, "shipments"), shipment_date, wanted
    )


# --------------------------------------------------------------------- jobs


def order_shipment_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both stored facts in one table, told apart by ``fact``."""
    mart = _mart(spark, source_dir, wanted=[*FACTS, "dim_employee"])
    orders = mart.table("fact_orders").select(
        F.lit("orders").alias("fact"), "product_key", "customer_key", "day_key",
        F.lit(None).cast("bigint").alias("shipper_key"), "product_id", "customer_id",
        "full_date", F.lit(None).cast("bigint").alias("shipper_id"),
        F.col("quantity_ordered").alias("quantity"),
    )
    shipments = mart.table("fact_shipments").select(
        F.lit("shipments").alias("fact"), "product_key", "customer_key", "day_key",
        "shipper_key", "product_id", "customer_id", "full_date", "shipper_id",
        F.col("quantity_shipped").alias("quantity"),
    )
    return orders.unionByName(shipments)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, wanted=["fact_orders"]).table("fact_orders")


def fact_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, wanted=["fact_shipments"]).table("fact_shipments")


def fact_shipments_by_ship_date(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = _mart(spark, source_dir, shipment_date="shipped_date", wanted=["fact_shipments"])
    return mart.table("fact_shipments")


def _with_product_id(df: DataFrame, mart: ShipmentMart) -> DataFrame:
    dim = mart.table("dim_product").select(F.col("product_key").alias("pkey"), "product_id")
    return df.withColumnRenamed("product_key", "pkey").join(dim, "pkey", "left")


def drill_across_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered and shipped quantity per product: each fact summed first."""
    mart = _mart(spark, source_dir)
    out = drill.drill_across(mart.orders(), mart.shipments(), on=["product_key"])
    return (
        _with_product_id(out, mart)
        .select("pkey", "product_id", "ordered", "shipped")
        .orderBy(F.col("pkey").asc_nulls_last())
    )


def drill_across_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The naive join-then-sum answer, inflated by the other side's row count."""
    mart = _mart(spark, source_dir)
    out = drill.drill_across_fanout(mart.orders(), mart.shipments(), ["product_key"])
    return (
        _with_product_id(out, mart)
        .select("pkey", "product_id", "ordered", "shipped")
        .orderBy(F.col("pkey").asc_nulls_last())
    )


def drill_across_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products the naive drill-across inflates, both answers side by side."""
    mart = _mart(spark, source_dir)
    out = drill.drill_across_inflation(mart.orders(), mart.shipments(), ["product_key"])
    return (
        _with_product_id(out, mart)
        .select(
            "pkey", "product_id",
            F.col("ordered_rows").alias("order_rows"),
            F.col("shipped_rows").alias("shipment_rows"),
            "ordered", "shipped", "fanout_ordered", "fanout_shipped",
        )
        .orderBy("pkey")
    )


def drill_across_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered and shipped quantity per customer row of the conformed dimension."""
    mart = _mart(spark, source_dir)
    out = drill.drill_across(mart.orders(), mart.shipments(), on=["customer_key"])
    dim = mart.table("dim_customer").select("customer_key", "customer_id", "country")
    return (
        out.join(dim, "customer_key", "left")
        .select("customer_key", "customer_id", "country", "ordered", "shipped")
        .orderBy(F.col("customer_key").asc_nulls_last())
    )


def drill_across_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered and shipped quantity per month of the 1997 calendar."""
    mart = _mart(spark, source_dir)
    days = mart.table("dim_day").select(
        "day_key", F.month("full_date").alias("month"), "month_name"
    )

    def monthly(side: drill.FactMeasure) -> drill.FactMeasure:
        # The day dimension is bounded by the calendar, not by the data.
        fact = side.fact.join(days, "day_key")
        return drill.FactMeasure(fact, side.measure, side.name)

    out = drill.drill_across(
        monthly(mart.orders()), monthly(mart.shipments()), on=["month", "month_name"]
    )
    return out.select("month", "month_name", "ordered", "shipped").orderBy(
        F.col("month").asc_nulls_last()
    )


def orders_shipments_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, 1997 ordered against shipped, written as a table and returned."""
    mart = _mart(spark, source_dir)
    out = drill.drill_across(mart.orders(), mart.shipments(), on=["product_key"])
    result = _with_product_id(out, mart).select("pkey", "product_id", "ordered", "shipped")
    mart.warehouse.replace("drill_across_products", result)
    return mart.table("drill_across_products").orderBy(F.col("pkey").asc_nulls_last())


def drill_across_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered and shipped quantity per product category and month of 1997.

    Both facts are rolled up over the conformed product and day dimensions
    (category name, month of the order date), each summed separately, then
    full-outer-joined; a side with no rows stays NULL.
    """
    mart = _mart(spark, source_dir)
    products = mart.table("dim_product").select("product_key", "category_name")
    days = mart.table("dim_day").select("day_key", F.month("full_date").alias("month"))

    def rolled_up(side: drill.FactMeasure) -> drill.FactMeasure:
        fact = side.fact.join(products, "product_key").join(days, "day_key")
        return drill.FactMeasure(fact, side.measure, side.name)

    out = drill.drill_across(
        rolled_up(mart.orders()), rolled_up(mart.shipments()), on=["category_name", "month"]
    )
    return out.select("category_name", "month", "ordered", "shipped").orderBy(
        F.col("category_name").asc_nulls_last(), F.col("month").asc_nulls_last()
    )


def shipments_with_shipper_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each 1997 shipment fact row with the shipper version in force on its day.

    The shipper history is seeded from the calendar's first day and the whole
    change log applied to it, so every known shipper has a version for every
    shipment day unless a change closed it; the lookup is a point-in-time
    join of the fact to the type 2 dimension.
    """
    src = SourceTables(spark, source_dir)
    wh = run_warehouse(spark, "shipments")
    mart = load_shipment_mart(src, wh, wanted=["fact_shipments"])
    history = load_history(src, wh, effective_date=CALENDAR_START)
    return scd.version_in_force(
        mart.table("fact_shipments"),
        "full_date",
        history,
        scd.SHIPPER_HISTORY,
        grain=["product_key", "customer_key", "day_key", "shipper_key"],
        show=["company_name"],
    )
