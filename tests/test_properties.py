"""Property tests: laws of drill-across and of applying a change log."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starwright.operators import drill, scd
from starwright.operators.scd import SHIPPER_HISTORY
from starwright.sources.schemas import SHIPPER_CHANGES

FACT = "day_key bigint, customer_key bigint, product_key bigint, quantity bigint"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

fact_rows = st.lists(
    st.tuples(
        st.integers(1, 3), st.just(1), st.integers(1, 4), st.one_of(st.none(), st.integers(0, 50))
    ),
    max_size=12,
)


@SLOW
@given(orders=fact_rows, shipments=fact_rows)
def test_drill_across_keeps_each_fact_total(spark, orders, shipments):
    o = drill.FactMeasure(spark.createDataFrame(orders, FACT), "quantity", "ordered")
    s = drill.FactMeasure(spark.createDataFrame(shipments, FACT), "quantity", "shipped")
    rows = drill.drill_across(o, s, on=["product_key"]).collect()
    assert sum(r.ordered or 0 for r in rows) == sum(q or 0 for *_, q in orders)
    assert sum(r.shipped or 0 for r in rows) == sum(q or 0 for *_, q in shipments)
    assert len(rows) == len({r[2] for r in orders} | {r[2] for r in shipments})
    # Each product's answer does not depend on how many rows carry it.
    doubled = drill.FactMeasure(
        spark.createDataFrame([(d, c, p, None) for d, c, p, _ in orders] + orders, FACT),
        "quantity", "ordered",
    )
    again = {r.product_key: (r.ordered, r.shipped) for r in drill.drill_across(doubled, s, on=["product_key"]).collect()}
    assert again == {r.product_key: (r.ordered, r.shipped) for r in rows}


changes = st.lists(
    st.tuples(
        st.sampled_from(["Update", "Insert", None]),
        st.one_of(st.none(), st.dates(dt.date(1998, 1, 1), dt.date(2002, 1, 1))),
        st.one_of(st.none(), st.integers(1, 4)),
    ),
    min_size=1,
    max_size=14,
)


@SLOW
@given(log=changes, cut=st.integers(0, 14))
def test_log_split_into_two_runs_gives_the_same_history(spark, log, cut):
    seed_rows = [(1, "a", None), (2, "b", "p"), (3, "c", None)]
    seed = scd.scd2_init(spark.createDataFrame(seed_rows, "shipper_id bigint, company_name string, phone string"), SHIPPER_HISTORY)
    rows = [(i, 1, t, d, sid, f"n{i}", None) for i, (t, d, sid) in enumerate(log, start=1)]
    staged = scd.stage_changes(spark.createDataFrame(rows, SHIPPER_CHANGES))
    at_once = scd.scd2_apply(seed, staged, SHIPPER_HISTORY, offset=3, segment_size=4)
    cut = min(cut, len(log))
    first = scd.scd2_apply(seed, staged.where(f"changes_key <= {cut}"), SHIPPER_HISTORY, offset=3, segment_size=4)
    both = scd.scd2_apply(first, staged.where(f"changes_key > {cut}"), SHIPPER_HISTORY, offset=3, segment_size=4)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, at_once.collect()))
