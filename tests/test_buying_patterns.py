"""Buying patterns against plain Python over small made-up orders, and against the source tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations
from math import prod

import pytest

from compare import duckdb_rows
from starwright.plans import buying_patterns


@pytest.mark.parametrize("orders, one_in", [(200, 20), (1000, 1000), (7, 1000), (0, 10)])
def test_frequent_sets_equal_all_subsets(spark, orders, one_in):
    rng = random.Random(orders)
    held = {i: {7 if rng.random() < 0.3 else rng.randint(1, 12) for _ in range(rng.randint(1, 6))} for i in range(orders)}
    lines = [(i, p) for i, items in held.items() for p in [*items, min(items)]]
    counts = Counter(s for items in held.values() for n in range(1, 7) for s in combinations(sorted(items), n))
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n * one_in >= orders}
    found = buying_patterns.frequent_sets(spark.createDataFrame(lines, "order_id long, product_id long"), one_in).collect()
    assert {tuple(r.products): r.orders for r in found} == expected
    for r in found:
        assert r.share == pytest.approx(r.orders / orders)
        assert r.lift == pytest.approx(r.share / prod(counts[(p,)] / orders for p in r.products))


def test_switches_may_share_orders(spark):
    bought = {"A": [1, 1, 2, 2, 1, 1], "B": [1, 1, 1, 2, 2, 2], "C": [1, 1, (1, 2), 2, 2], "D": [1, 9, 1, 2, 9, 2]}
    orders, lines = [], []
    for customer, items in bought.items():
        for day, item in enumerate(items):
            number = len(orders)
            orders.append((number, customer, dt.date(1997, 1, 25) + dt.timedelta(3 * day)))
            lines += [(number, x) for x in (item if isinstance(item, tuple) else (item, item))]
    found = buying_patterns.switches(
        spark.createDataFrame(orders, "order_id long, customer_id string, order_date date"),
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame([(1, 5), (2, 5), (9, 6)], "product_id long, category_id long"),
    )
    assert {tuple(r) for r in found.collect()} == {(1, 2, 3, 3), (2, 1, 1, 1)}


def test_switches_across_stretches_shuffle_lines_by_order_alone(spark, monkeypatch):
    monkeypatch.setattr(buying_patterns, "STRETCH", 4)
    rng = random.Random(5)
    bought = {c: [rng.choice((1, 2)) for _ in range(40)] for c in "ABC"}
    orders = [(100 * i + n, c, dt.date(1997, 1, 1) + dt.timedelta(n)) for i, c in enumerate(bought) for n in range(40)]
    lines = [(100 * i + n, p) for i, items in enumerate(bought.values()) for n, p in enumerate(items)]
    made = Counter((a, b, c) for c, items in bought.items() for a, a2, b, b2 in zip(items, items[1:], items[2:], items[3:]) if a == a2 != b == b2)
    found = buying_patterns.switches(
        spark.createDataFrame(orders, "order_id long, customer_id string, order_date date"),
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame([(1, 5), (2, 5)], "product_id long, category_id long"),
    )
    pairs = {(a, b) for a, b, _ in made}
    assert {tuple(r) for r in found.collect()} == {
        (a, b, sum(made[a, b, c] for c in bought), sum((a, b, c) in made for c in bought)) for a, b in pairs
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(order_id#\d+L, category_id", plan)


BUYERS = """
WITH sold AS (
    SELECT DISTINCT g.category_name, o.customer_id, date_trunc('month', o.order_date)::DATE AS month
    FROM order_details l JOIN order_headers o USING (order_id) JOIN products p ON l.product_id = p.product_id
    JOIN categories g USING (category_id) JOIN customers c ON c.customer_id = o.customer_id
    JOIN employees e ON e.employee_id = o.employee_id
    WHERE o.order_date IS NOT NULL
),
months AS (SELECT DISTINCT month FROM sold)
SELECT category_name, a.month, b.month, count(DISTINCT customer_id)
FROM months a JOIN months b ON a.month <= b.month JOIN sold s ON s.month BETWEEN a.month AND b.month
GROUP BY ALL
"""


def test_buyers_of_every_period(spark, small_dir):
    found = {tuple(r)[:3]: r.buyers for r in buying_patterns.distinct_buyers_any_period(spark, small_dir).collect()}
    expected = {row[:3]: row[3] for row in duckdb_rows(small_dir, BUYERS)[1]}
    assert found.keys() == expected.keys()
    for period, buyers in expected.items():
        assert abs(found[period] - buyers) <= buyers * 0.05


DEMAND = """
SELECT product_id, date_trunc('month', order_date)::DATE AS month, coalesce(sum(quantity), 0)::DOUBLE AS quantity
FROM order_details JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) USING (order_id)
WHERE order_date IS NOT NULL GROUP BY ALL
"""


def test_forecasts_beat_last_month_and_ignore_later_orders(spark, small_dir):
    sold = {row[:2]: row[2] for row in duckdb_rows(small_dir, DEMAND)[1]}
    rows = buying_patterns.product_demand_forecast(spark, small_dir).collect()
    assert all(r.forecast_quantity >= 0 for r in rows) and len({tuple(r)[:2] for r in rows}) == len(rows)
    error = naive = 0
    for r in rows:
        if r.month < dt.date(1999, 1, 1):
            before = (r.month - dt.timedelta(1)).replace(day=1)
            demand = sold.get((r.product_id, r.month), 0)
            error += abs(r.forecast_quantity - demand)
            naive += abs(sold.get((r.product_id, before), 0) - demand)
    assert error < 0.9 * naive

    orders = spark.read.parquet(f"{small_dir}/order_headers.parquet").dropDuplicates(["order_id"])
    lines, products = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("order_details", "products"))
    month = dt.date(1998, 9, 1)
    cut = buying_patterns.forecast_demand(orders.where(orders.order_date < month), lines, products, (month, month))
    assert {tuple(r) for r in cut.collect()} == {tuple(r) for r in rows if r.month == month}
