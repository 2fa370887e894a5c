"""What customers buy: together, instead of one another, how many of them, and how much next month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators.facts import distinct_orders, orders_for_lines
from starwright.plans.sales_mart import FACT, SalesStar, load_sales_star
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import run_warehouse

#: A set of products counts as frequent if at least one order in this many holds it.
ONE_ORDER_IN = 1000
#: log2 of a buyer sketch's registers: numbers are off by 0.8% at one standard deviation, small ones exact.
SKETCH_SIZE = 14
#: Orders of a customer and category that are compared in one group.
STRETCH = 1000
FORECAST_MONTHS = dt.date(1998, 7, 1), dt.date(1999, 1, 1)
#: Months of past demand that a forecast rests on.
PAST_MONTHS = 24


def frequent_sets(lines: DataFrame, one_in: int = ONE_ORDER_IN) -> DataFrame:
    """Every set of two or more products that at least one order in ``one_in`` holds.

    Products so frequent are at most ``one_in`` times as many as an average
    order has products, however many orders there are, so their own counts can
    go to every task.
    """
    orders = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    total = lines.select("order_id").distinct().count()
    schema = "products array<bigint>, orders bigint, share double, lift double"
    if not total:
        return lines.sparkSession.createDataFrame([], schema)
    least = -(-total // one_in)
    # Half an order less keeps rounding from asking for one order more.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(orders).freqItemsets
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("own"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))
    return (
        sets.select("*", F.explode("products").alias("item"))
        .join(F.broadcast(single), "item")
        .groupBy("products", "orders")
        .agg(F.product("own").alias("by_chance"))
        .withColumn("share", F.col("orders") / total)
        .select("products", "orders", "share", (F.col("share") / F.col("by_chance")).alias("lift"))
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent product sets of all orders."""
    return frequent_sets(SourceTables(spark, source_dir)["order_details"])


def switches(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Switches between products of a category: two orders with only the one, then two with only the other.

    ``orders`` has one row per order.  A customer's orders are numbered month
    by month and compared in stretches, so no task needs all orders of a
    customer.  A stretch lends its first three orders to the one before it, where
    a run of four may have started.  Lines are shuffled by order, where they are summed up and
    also meet their order.
    """
    customer = ["customer_id", "category_id"]
    held = (
        lines.select("order_id", "product_id")
        .join(products.select("product_id", "category_id").dropna(), "product_id")
        .repartition("order_id")
        .groupBy("order_id", "category_id")
        .agg(F.min("product_id").alias("first"), F.max("product_id").alias("last"))
        .join(orders.dropna(subset=["customer_id", "order_date"]), "order_id")
        .withColumn("month", F.trunc("order_date", "month"))
    )
    months = held.groupBy(*customer, "month").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*customer).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*customer, "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_month = Window.partitionBy(*customer, "month").orderBy("order_date", "order_id")
    numbered = held.withColumn("number", F.row_number().over(in_month)).join(months, [*customer, "month"])
    only = numbered.where("first = last").select(*customer, F.col("first").alias("product"), F.expr("before + number as at"))
    own, lent_to = (F.floor(F.greatest(F.col("at") - back, F.lit(0)) / STRETCH) for back in (0, 3))
    along = Window.partitionBy(*customer, "stretch").orderBy("at")
    made = (
        only.withColumn("stretch", F.explode(F.array_distinct(F.array(own, lent_to))))
        .select(
            "customer_id",
            (own == F.col("stretch")).alias("starts_here"),
            (F.lead("at", 3).over(along) == F.col("at") + 3).alias("in_a_row"),
            F.col("product").alias("from_product_id"), F.lead("product", 1).over(along).alias("second"),
            F.lead("product", 2).over(along).alias("to_product_id"), F.lead("product", 3).over(along).alias("fourth"),
        )
        .where("starts_here and in_a_row and from_product_id = second and to_product_id = fourth and second != fourth")
    )
    return (
        made.groupBy("from_product_id", "to_product_id", "customer_id")
        .agg(F.count("*").alias("n"))
        .groupBy("from_product_id", "to_product_id")
        .agg(F.sum("n").alias("switches"), F.count("*").alias("customers"))
    )


def product_substitutions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products customers switch to within a category."""
    src = SourceTables(spark, source_dir)
    orders = distinct_orders(src["order_headers"], ["customer_id", "order_date"])
    return switches(orders, src["order_details"], src["products"])


def store_buyer_sketches(mart: SalesStar) -> DataFrame:
    """Store one mergeable summary of buyers per category and month beside the star."""
    categories = mart.table("dim_product").select("product_key", "category_name")
    sketches = (
        mart.table(FACT)
        .select("product_key", "customer_id", F.trunc("full_date", "month").alias("month"))
        .join(categories, "product_key")
        .groupBy("category_name", "month")
        .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("buyers"))
    )
    return mart.warehouse.read_snapshot(mart.warehouse.replace("buyers_by_category_month", sketches))


def buyers_in_periods(sketches: DataFrame) -> DataFrame:
    """Different buyers per category in every run of months, from the stored summaries alone."""
    months = sketches.select("month").distinct()
    ends = months.agg(F.sort_array(F.collect_list("month")).alias("ends"))  # as many rows as the calendar has months
    in_period = (
        sketches.join(F.broadcast(ends))
        .withColumn("from_month", F.explode(F.expr("filter(ends, x -> x <= month)")))
        .withColumn("to_month", F.explode(F.expr("filter(ends, x -> x >= month)")))
    )
    merged = in_period.groupBy("category_name", "from_month", "to_month").agg(F.hll_union_agg("buyers").alias("buyers"))
    return merged.withColumn("buyers", F.hll_sketch_estimate("buyers"))


def distinct_buyers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales star, summarise its buyers and answer every period."""
    mart = load_sales_star(SourceTables(spark, source_dir), run_warehouse(spark, "sales"))
    return buyers_in_periods(store_buyer_sketches(mart))


def forecast_demand(
    orders: DataFrame, lines: DataFrame, products: DataFrame, months: tuple[dt.date, dt.date] = FORECAST_MONTHS
) -> DataFrame:
    """Each product's demand in each month from the first to the last of ``months``.

    A month is forecast from the product's mean demand per day over the 24
    months before it, or since the first order of all.  Later orders have no part.
    """
    dated = orders.where("order_date is not null").select("order_id", "order_date")
    first_day = dated.agg(F.min("order_date")).first()[0]
    all_months = F.sequence(F.lit(months[0]), F.lit(months[1]), F.expr("interval 1 month"))
    demand = (
        lines.join(dated, "order_id")
        .groupBy("product_id", F.trunc("order_date", "month").alias("sold_in"))
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("month", F.explode(all_months))
        .where(F.col("sold_in").between(F.add_months("month", -PAST_MONTHS), F.date_sub("month", 1)))
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("quantity"))
    )
    past_days = F.datediff("month", F.greatest(F.add_months("month", -PAST_MONTHS), F.lit(first_day)))
    days = F.dayofmonth(F.last_day("month"))
    return (
        products.select("product_id", F.explode(all_months).alias("month"))
        .join(demand, ["product_id", "month"], "left")
        .select(
            "product_id",
            "month",
            F.greatest(F.coalesce(F.col("quantity") * days / past_days, F.lit(0.0)), F.lit(0.0)).alias("forecast_quantity"),
        )
    )


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly demand forecasts for purchasing, and for past months to compare with what was sold."""
    src = SourceTables(spark, source_dir)
    orders = orders_for_lines(src["order_headers"], src["order_details"], ["order_date"])
    return forecast_demand(orders, src["order_details"], src["products"])
