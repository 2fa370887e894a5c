"""Jobs that follow a later delivery of the source tables.

Each works in fresh warehouse folders inside the session's shared folder.  The
star before and the star after a delivery have a folder each, so a reader never
meets a fact with the other star's dimensions.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import deliveries, dimensions, facts, star
from starwright.plans import sales_mart
from starwright.plans.parallel import run_together
from starwright.sources.deliveries import DeliveredTables
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import Warehouse, run_warehouse

FIRST_DELIVERY, LATER_DELIVERY = dt.date(1999, 1, 1), dt.date(2000, 1, 1)
#: Columns of each sales dimension that must hold a value; the first is its natural id.
REQUIRED = {
    "dim_customer": ("customer_id", "company_name"),
    "dim_day": ("full_date",),
    "dim_employee": ("employee_id", "last_name", "first_name"),
    "dim_product": ("product_id",),
}


def _both_stars(spark: SparkSession, source_dir: str) -> tuple[sales_mart.SalesStar, sales_mart.SalesStar]:
    """The stored stars before and after the later delivery."""
    before = sales_mart.load_sales_star(SourceTables(spark, source_dir), run_warehouse(spark, "sales-before"))
    after = sales_mart.load_sales_star(DeliveredTables(spark, source_dir), run_warehouse(spark, "sales-after"))
    return before, after


def changed_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the sales star after a delivery; store and return the fact rows that changed."""
    before, after = _both_stars(spark, source_dir)
    report = deliveries.changed_sales(before.table(sales_mart.FACT), after.table(sales_mart.FACT))
    after.warehouse.replace("fact_sales_changes", report)
    return after.table("fact_sales_changes")


def restated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category dollars as first reported and as restated by a delivery."""
    sides = {}
    for name, mart in zip(("reported_dollars", "restated_dollars"), _both_stars(spark, source_dir)):
        sides[name] = star.sales_by_category_month(mart.star()).withColumnRenamed("order_dollars", name)
    rows = sides["reported_dollars"].unionByName(sides["restated_dollars"], allowMissingColumns=True)
    both = rows.groupBy("year", "month", "category_name").agg(*[F.max(c).alias(c) for c in sides])
    change = F.coalesce("restated_dollars", F.lit(0)) - F.coalesce("reported_dollars", F.lit(0))
    return both.withColumn("difference", change.cast("decimal(38,2)"))


def refresh_sales_star(src: SourceTables, wh: Warehouse) -> dict[str, DataFrame]:
    """Bring the stored star of ``wh`` up to date with ``src`` under its old keys.

    Returns each dimension with every row's ``previous_key`` and ``status``.
    The fact uses only rows that ``src`` still holds.
    """

    def refresh(name: str) -> DataFrame:
        key, build = sales_mart.SALES_DIMENSIONS[name]
        rows = deliveries.refresh_dimension(wh.read(name), build(src).drop(key), key, REQUIRED[name][0])
        wh.replace(f"{name}_refresh", rows)
        rows = wh.read(f"{name}_refresh")
        sales_mart.store_dimension(wh, name, rows.drop("previous_key", "status"), key)
        return rows

    refreshed = run_together({name: partial(refresh, name) for name in sales_mart.SALES_DIMENSIONS})
    live = {name: rows.where("status != 'gone'").drop("previous_key", "status") for name, rows in refreshed.items()}
    sales_mart.store_sales_fact(wh, sales_mart.sales_fact(src, live))
    return refreshed


def refreshed_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales star, refresh it from the later delivery, and list every dimension row's key."""
    wh = run_warehouse(spark, "sales")
    sales_mart.load_sales_star(SourceTables(spark, source_dir), wh)
    refreshed = refresh_sales_star(DeliveredTables(spark, source_dir), wh)
    return reduce(
        DataFrame.unionByName,
        [
            rows.select(
                F.lit(name.removeprefix("dim_")).alias("dimension"),
                F.col(sales_mart.SALES_DIMENSIONS[name][0]).alias("surrogate_key"),
                F.col(REQUIRED[name][0]).cast("string").alias("natural_id"),
                "previous_key",
                "status",
            )
            for name, rows in refreshed.items()
        ],
    )


def guarded_sales_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales star table by table and report what was refused.

    A dimension with a missing required value or a repeated natural id is not
    written, and the fact is written only when all dimensions are.
    """
    src, wh = SourceTables(spark, source_dir), run_warehouse(spark, "sales")

    def load(name: str) -> tuple:
        key, build = sales_mart.SALES_DIMENSIONS[name]
        rows, natural_id = build(src), F.col(REQUIRED[name][0])
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
        ids = rows.groupBy(natural_id.alias("id")).agg(F.count("*").alias("n"), F.count_if(missing).alias("missing"))
        repeated = F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
        offered, null_rows, repeated_rows = (x or 0 for x in ids.agg(F.sum("n"), F.sum("missing"), F.sum(repeated)).first())
        accepted = not null_rows and not repeated_rows
        stored = sales_mart.store_dimension(wh, name, rows, key).count() if accepted else 0
        return name, offered, null_rows, repeated_rows, accepted, stored

    report = list(run_together({name: partial(load, name) for name in REQUIRED}).values())
    complete, stored = all(row[4] for row in report), 0
    if complete:
        sales_mart.store_sales_fact(wh, sales_mart.sales_fact(src, {name: wh.read(name) for name in REQUIRED}))
        stored = wh.read(sales_mart.FACT).count()
    report.append((sales_mart.FACT, None, None, None, complete, stored))
    return spark.createDataFrame(
        report,
        "table_name string, offered_rows bigint, null_rows bigint, repeated_rows bigint, loaded boolean, stored_rows bigint",
    )


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of products, from comparing each delivery with the versions in force."""
    wh = run_warehouse(spark, "product-history")
    first, later = SourceTables(spark, source_dir), DeliveredTables(spark, source_dir)
    seed = dimensions.dim_product(first["products"], first["categories"])
    wh.replace("product_history", deliveries.new_versions(seed, FIRST_DELIVERY))
    offered = dimensions.product_with_category(later["products"], later["categories"])
    compared = [c for c in dimensions.PRODUCT.columns if c != "product_id"]
    history = wh.read("product_history")
    wh.replace(
        "product_history",
        deliveries.apply_delivery(history, offered, "product_key", "product_id", LATER_DELIVERY, compared),
    )
    return wh.read("product_history")


def _fulfilment(headers: DataFrame, details: DataFrame) -> DataFrame:
    """One row per order: its dates, quantity and whether it shipped in time."""
    orders = facts.distinct_orders(headers, ["customer_id", "ship_via", "order_date", "required_date", "shipped_date"])
    quantities = details.groupBy("order_id").agg(F.sum("quantity").alias("quantity"))
    return orders.join(quantities, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.col("ship_via").alias("shipper_id"),
        "order_date",
        "required_date",
        "shipped_date",
        "quantity",
        F.datediff("shipped_date", "order_date").alias("days_to_ship"),
        F.when(F.col("shipped_date").isNull(), "open")
        .when(F.col("shipped_date") > F.col("required_date"), "late")
        .otherwise("on_time")
        .alias("status"),
    )


def order_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every order's fulfilment, then renew the orders that a later delivery touches."""
    wh, name = run_warehouse(spark, "fulfilment"), "order_fulfilment"
    first, later = SourceTables(spark, source_dir), DeliveredTables(spark, source_dir)
    tables = ("order_headers", "order_details")
    wh.replace(name, _fulfilment(*[first[t] for t in tables]))
    touched = reduce(DataFrame.union, [later.delivery(t).select("order_id") for t in tables]).distinct()
    renewed = _fulfilment(*[later[t].join(touched, "order_id", "left_semi") for t in tables])
    wh.replace(name, wh.read(name).join(touched, "order_id", "left_anti").unionByName(renewed))
    return wh.read(name)
