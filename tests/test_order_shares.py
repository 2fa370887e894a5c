"""Orders meet their lines in shares that follow the number of lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import multiset
from starwright.jobs import JOBS
from starwright.operators import facts
from starwright.plans import sales_mart
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import Warehouse


def test_more_lines_make_more_shares(spark, small_dir, monkeypatch):
    src = SourceTables(spark, small_dir)
    lines = src["order_details"].count()
    monkeypatch.setattr(facts, "LINES_PER_SHARE", lines // 20)
    orders = facts.orders_for_lines(src["order_headers"], src["order_details"], ["order_date"])
    assert orders.rdd.getNumPartitions() >= 20
    assert multiset(orders.collect()) == multiset(facts.distinct_orders(src["order_headers"], ["order_date"]).collect())


@pytest.mark.parametrize("name", ["product_demand_forecast", "fact_orders", "fact_shipments", "source_product_sales"])
def test_shares_do_not_change_results(spark, odd_dir, monkeypatch, name):
    expected = multiset(JOBS[name](spark, odd_dir).collect())
    monkeypatch.setattr(facts, "LINES_PER_SHARE", 50)
    assert multiset(JOBS[name](spark, odd_dir).collect()) == expected


def test_each_share_of_a_busy_month_has_its_own_task(spark, small_dir, tmp_path, monkeypatch):
    src = SourceTables(spark, small_dir)
    dims = sales_mart.build_sales_dimensions(src, Warehouse(spark, f"{tmp_path}/stored"))
    monkeypatch.setattr(facts, "ORDERS_PER_SHARE", 30)
    busy, _ = facts.busy_months(src["order_headers"])
    fact = sales_mart.sales_fact(src, dims).select(facts.month_of("full_date").alias("month"), F.spark_partition_id().alias("task"))
    tasks = fact.distinct().groupBy("task").agg(F.count("*").alias("months")).collect()
    assert busy and len(tasks) > len(busy)
    assert {t.months for t in tasks} == {1}
