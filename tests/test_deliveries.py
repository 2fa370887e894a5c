"""Following a later delivery: kept keys, repeated refreshes and refused tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starwright.operators import deliveries as operators
from starwright.operators.facts import SALES_COLUMNS, sales_lines
from starwright.plans import deliveries, sales_mart
from starwright.sources.deliveries import DeliveredTables
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import run_warehouse

from compare import multiset


def natural_rows(wh):
    """The stored fact with natural ids looked up through its keys."""
    fact = wh.read("fact_sales").select(*[c for c in SALES_COLUMNS if c not in operators.SALES_GRAIN])
    for name, (key, _) in sales_mart.SALES_DIMENSIONS.items():
        fact = fact.join(wh.read(name).select(key, deliveries.REQUIRED[name][0]), key)
    return multiset(fact.select(*operators.SALES_GRAIN, "quantity_ordered", "order_dollars").collect())


def test_refresh_keeps_keys_and_equals_a_new_star(spark, odd_dir):
    wh, fresh = run_warehouse(spark, "refreshed"), run_warehouse(spark, "fresh")
    sales_mart.load_sales_star(SourceTables(spark, odd_dir), wh)
    before = {n: dict(wh.read(n).select(k, deliveries.REQUIRED[n][0]).collect()) for n, (k, _) in sales_mart.SALES_DIMENSIONS.items()}
    later = DeliveredTables(spark, odd_dir)
    deliveries.refresh_sales_star(later, wh)
    stored = {n: multiset(wh.read(n).collect()) for n in before}
    for name, ids in before.items():
        now = dict(wh.read(name).select(sales_mart.SALES_DIMENSIONS[name][0], deliveries.REQUIRED[name][0]).collect())
        assert ids.items() <= now.items()
        assert sorted(now) == list(range(1, len(now) + 1))
    sales_mart.load_sales_star(later, fresh)
    assert natural_rows(wh) == natural_rows(fresh)
    again = deliveries.refresh_sales_star(later, wh)
    assert {n: multiset(wh.read(n).collect()) for n in before} == stored
    assert all(rows.where("status = 'new'").isEmpty() for rows in again.values())


def test_delivered_lines_are_shuffled_once_on_their_way_to_the_orders(spark, odd_dir):
    later = DeliveredTables(spark, odd_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = sales_lines(SourceTables(spark, odd_dir)["order_headers"], later["order_details"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_facts_are_compared_in_one_shuffle_of_stored_rows(spark):
    # Made-up fact rows: one as before, one changed, one removed and one added.
    columns = "product_id long, employee_id long, customer_id string, full_date date, quantity_ordered long, order_dollars decimal(38,2)"
    day, cents = dt.date(1997, 1, 1), Decimal("2.50")
    before = spark.createDataFrame([(1, 1, "A", day, 1, cents), (2, 1, "A", day, 1, None), (3, 1, "A", day, 1, cents)], columns)
    after = spark.createDataFrame([(1, 1, "A", day, 1, cents), (2, 1, "A", day, 1, cents), (4, 1, "A", day, 1, cents)], columns)
    changed = operators.changed_sales(before, after)
    assert sorted((r.product_id, r.status) for r in changed.collect()) == [(2, "changed"), (3, "removed"), (4, "added")]
    plan = changed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and plan.index("partial_sum") < plan.index("Exchange")


def test_guarded_load_refuses_and_accepts(spark, small_dir, odd_dir):
    refused = {r.table_name: r for r in deliveries.guarded_sales_star_load(spark, odd_dir).collect()}
    customers = refused["dim_customer"]
    assert customers.null_rows + customers.repeated_rows > 0
    assert not customers.loaded and customers.stored_rows == 0
    assert refused["dim_day"].loaded and not refused["fact_sales"].loaded
    accepted = deliveries.guarded_sales_star_load(spark, small_dir).collect()
    assert len(accepted) == 5 and all(r.loaded and r.stored_rows > 0 for r in accepted)


def test_same_delivery_twice_adds_no_version(spark):
    columns = "product_key bigint, product_id bigint, name string"
    seed = operators.new_versions(spark.createDataFrame([(1, 5, "a"), (2, 6, None), (3, 7, "c")], columns), deliveries.FIRST_DELIVERY)
    offered = spark.createDataFrame([(5, "b"), (6, None), (8, "d")], "product_id bigint, name string")
    once = operators.apply_delivery(seed, offered, "product_key", "product_id", deliveries.LATER_DELIVERY, ["name"])
    rows = sorted((r.product_key, r.product_id, r.name, r.is_current) for r in once.collect())
    assert rows == [(1, 5, "a", False), (2, 6, None, True), (3, 7, "c", False), (4, 5, "b", True), (5, 8, "d", True)]
    twice = operators.apply_delivery(once, offered, "product_key", "product_id", deliveries.LATER_DELIVERY, ["name"])
    assert multiset(twice.collect()) == multiset(once.collect())
