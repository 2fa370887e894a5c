"""Questions about orders that the sales fact does not answer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators.facts import distinct_orders
from starwright.sources.deliveries import DeliveredTables
from starwright.sources.operational import SourceTables

#: An order's shipping texts and the customer texts they are compared with.
ADDRESS = {"ship_name": "company_name", "ship_address": "address", "ship_city": "city", "ship_postal_code": "postal_code"}
LEAST_AGREEMENTS = 3


def header_differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key``, ``header`` and ``changed_columns`` for every row of either side; ``key`` is unique in each."""
    columns = sorted(c for c in before.columns if c != key)
    sides = [df.select(key, F.struct(*columns).alias(name)) for df, name in ((before, "old"), (after, "new"))]
    changed = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return (
        sides[0]
        .join(sides[1], key, "full")
        .withColumn("changed_columns", F.when(both, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>")))
        .select(
            key,
            F.when(F.col("old").isNull(), "added")
            .when(F.col("new").isNull(), "removed")
            .when(F.size("changed_columns") > 0, "changed")
            .otherwise("same")
            .alias("header"),
            "changed_columns",
        )
    )


def copies_lost_and_gained(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per ``key``, how many copies of whole rows only one side has; keys without any are left out."""
    signed = before.withColumn("__copies", F.lit(1)).unionByName(after.withColumn("__copies", F.lit(-1)))
    surplus = signed.groupBy(*before.columns).agg(F.sum("__copies").alias("n")).where("n != 0")
    return surplus.groupBy(key).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("lines_removed"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("lines_added")
    )


def delivery_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a later delivery changes in the header and lines of each order.

    Only orders that the delivery names can differ, so only those are compared.
    """
    first, later = SourceTables(spark, source_dir), DeliveredTables(spark, source_dir)
    tables = ("order_headers", "order_details")
    named = reduce(DataFrame.union, [later.delivery(t).select("order_id") for t in tables]).distinct()
    (old_headers, old_lines), (new_headers, new_lines) = (
        [source[t].join(named, "order_id", "left_semi") for t in tables] for source in (first, later)
    )
    headers = header_differences(old_headers.distinct(), new_headers.distinct(), "order_id")
    lines = copies_lost_and_gained(old_lines, new_lines, "order_id")
    return (
        headers.join(lines, "order_id", "full")
        .where("header is distinct from 'same' or lines_removed is not null")
        .select(
            "order_id",
            "header",
            F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"),
            F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
            F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
        )
    )


def _agreement_keys(texts: Sequence[str], least: int) -> Column:
    """One (texts compared, their values) per choice of ``least`` or more texts that all say something."""
    forms = [F.lower(F.trim(c)) for c in texts]
    keys = []
    for n in range(least, len(texts) + 1):
        for chosen in combinations(range(len(texts)), n):
            filled = reduce(lambda a, b: a & b, [F.coalesce(forms[i] != "", F.lit(False)) for i in chosen])
            values = F.array(*[forms[i] for i in chosen])
            keys.append(F.when(filled, F.struct(F.lit(str(chosen)).alias("choice"), F.lit(n).alias("agreements"), values.alias("texts"))))
    return F.explode(F.array_compact(F.array(*keys)))


def order_customer_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer whose address best agrees with that of an order without a known customer.

    Customers are first summed up per combination of texts, so an order meets
    one row per combination however many customers share an address.
    """
    src = SourceTables(spark, source_dir)
    customers = src["customers"]
    orders = distinct_orders(src["order_headers"], ["customer_id", *ADDRESS]).join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    known = (
        customers.select("customer_id", _agreement_keys(list(ADDRESS.values()), LEAST_AGREEMENTS).alias("key"))
        .groupBy("key")
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    )
    found = (
        orders.select("order_id", _agreement_keys(list(ADDRESS), LEAST_AGREEMENTS).alias("key"))
        .join(known, "key")
        .groupBy("order_id", "key.agreements")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("order_id")
        .agg(F.max(F.struct("agreements", "first", "last")).alias("best"))
    )
    dollars = (
        src["order_details"]
        .join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("order_dollars"))
    )
    return (
        orders.select("order_id", "customer_id")
        .join(found, "order_id", "left")
        .join(dollars, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            F.when(F.col("best.first") == F.col("best.last"), F.col("best.first")).alias("matched_customer_id"),
            F.col("best.agreements").alias("agreements"),
            "order_dollars",
        )
    )


def days_to_ship_quantiles(spark: SparkSession, source_dir: str, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Exact usual and slow shipping times per shipper and month.

    Orders are counted per number of days first, so a group's ranks come from
    a few counts and not from its orders.
    """
    dated = SourceTables(spark, source_dir)["order_headers"].where("order_date is not null and shipped_date is not null")
    groups = ["shipper_id", "year", "month"]
    counts = (
        distinct_orders(dated, ["ship_via", "order_date", "shipped_date"])
        .groupBy(
            F.col("ship_via").alias("shipper_id"),
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            F.datediff("shipped_date", "order_date").alias("days"),
        )
        .agg(F.count("*").alias("n"))
    )
    group = Window.partitionBy(*groups)
    ranked = counts.withColumns({"up_to": F.sum("n").over(group.orderBy("days")), "orders": F.sum("n").over(group)})
    names = ["median_days" if p == 50 else f"p{p}_days" for p in percents]
    reached = [F.min(F.when(F.col("up_to") * 100 >= F.col("orders") * p, F.col("days"))).alias(n) for p, n in zip(percents, names)]
    return ranked.groupBy(*groups, "orders").agg(*reached).select(*groups, "orders", *names)
