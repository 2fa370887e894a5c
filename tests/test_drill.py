"""Drill-across on literal facts: summing first against joining first."""

from __future__ import annotations

from starwright.operators import drill

FACT = "day_key bigint, customer_key bigint, product_key bigint, quantity bigint"


def facts(spark, orders, shipments):
    o = drill.FactMeasure(spark.createDataFrame(orders, FACT), "quantity", "ordered")
    s = drill.FactMeasure(spark.createDataFrame(shipments, FACT), "quantity", "shipped")
    return o, s


def as_dict(df):
    return {r.product_key: (r.ordered, r.shipped) for r in df.collect()}


def test_worked_example(spark):
    o, s = facts(
        spark,
        [(123, 777, 111, 100), (123, 777, 222, 200), (123, 777, 333, 50)],
        [(456, 777, 111, 100), (456, 777, 222, 75), (789, 777, 222, 125)],
    )
    assert as_dict(drill.drill_across(o, s, on=["product_key"])) == {
        111: (100, 100), 222: (200, 200), 333: (50, None),
    }
    assert as_dict(drill.drill_across_fanout(o, s, ["product_key"])) == {
        111: (100, 100), 222: (400, 200), 333: (50, None),
    }


def brute_force_fanout(orders, shipments):
    """Join every raw row on product, then sum: the m x n pairs, spelled out."""
    keys = {r[2] for r in orders} | {r[2] for r in shipments}
    out = {}
    for k in keys:
        os_ = [r[3] for r in orders if r[2] == k]
        ss = [r[3] for r in shipments if r[2] == k]
        pairs = [(a, b) for a in (os_ or [None]) for b in (ss or [None])]
        osum = [a for a, _ in pairs if a is not None]
        ssum = [b for _, b in pairs if b is not None]
        out[k] = (sum(osum) if osum else None, sum(ssum) if ssum else None)
    return out


def test_fanout_equals_the_literal_join(spark):
    orders = [(1, 1, 1, 5), (2, 1, 1, 7), (3, 1, 1, None), (1, 1, 2, 4), (1, 1, 4, None)]
    shipments = [(1, 1, 1, 3), (2, 1, 1, 2), (1, 1, 3, 9), (1, 1, 4, 1), (2, 1, 4, 1)]
    o, s = facts(spark, orders, shipments)
    assert as_dict(drill.drill_across_fanout(o, s, ["product_key"])) == brute_force_fanout(orders, shipments)


def test_inflation_lists_only_inflated_products(spark):
    orders = [(1, 1, 1, 5), (2, 1, 1, 7), (1, 1, 2, 4)]
    shipments = [(1, 1, 1, 3), (2, 1, 1, 2), (1, 1, 2, 4)]
    o, s = facts(spark, orders, shipments)
    rows = drill.drill_across_inflation(o, s, ["product_key"]).collect()
    assert [(r.product_key, r.ordered_rows, r.shipped_rows, r.fanout_ordered) for r in rows] == [(1, 2, 2, 24)]


def test_empty_fact_leaves_the_other_side(spark):
    o, s = facts(spark, [(1, 1, 1, 5)], [])
    assert as_dict(drill.drill_across(o, s, on=["product_key"])) == {1: (5, None)}
    assert as_dict(drill.drill_across_fanout(o, s, ["product_key"])) == {1: (5, None)}


def test_totals_are_preserved(spark):
    orders = [(d, 1, d % 5, d) for d in range(1, 40)]
    shipments = [(d, 1, d % 7, 2 * d) for d in range(1, 30)]
    o, s = facts(spark, orders, shipments)
    res = drill.drill_across(o, s, on=["product_key"]).collect()
    assert sum(r.ordered or 0 for r in res) == sum(r[3] for r in orders)
    assert sum(r.shipped or 0 for r in res) == sum(r[3] for r in shipments)
