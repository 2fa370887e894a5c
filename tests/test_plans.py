"""Physical plans stay JVM-side and never pair rows blindly."""

from __future__ import annotations

import re

import pytest

from starwright.jobs import JOBS

FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
)

# Jobs whose final plan is a query over sources or stored tables.
PLANNED = [
    "fact_sales", "star_product_sales", "source_product_sales", "star_slice_detail",
    "source_slice_total", "star_sales_by_country_quarter", "reconcile",
    "drill_across", "drill_across_fanout", "drill_across_inflation",
    "scd2_expire", "shipper_version_as_of", "unmatched_order_lines",
    "fact_source_totals_check", "source_quality_audit", "check_type_bounds",
    "slice_total_reconcile", "star_source_reconciliation", "date_spine_from_data",
    "scd2_apply", "shipper_history_by_batches", "dim_day", "shipments_with_shipper_version",
    "drill_across_by_category_month",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_sales_fact_shuffles_lines_once(spark, small_dir):
    """Lines reach the fact through one aggregate shuffle (plus the order join)."""
    from starwright.plans import sales_mart
    from starwright.sources.operational import SourceTables
    from starwright.sources.warehouse import run_warehouse

    src = SourceTables(spark, small_dir)
    dims = sales_mart.build_sales_dimensions(src, run_warehouse(spark, "plan"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(sales_mart.sales_fact(src, dims))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Without broadcasts: orders and lines on order_id, the natural-grain
    # aggregate (of partial sums), then both sides of each of the four
    # dimension joins.
    assert text.count("Exchange hashpartitioning(order_id") == 2
    assert "Exchange rangepartitioning" not in text
    assert "partial_sum" in text
    assert text.count("Exchange hashpartitioning") == 2 + 1 + 2 * 4
    assert "IsNotNull(order_id)" in text


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_sales_fact_has_few_files_per_month(spark, small_dir, threshold):
    """A small month is one file, whether or not the dimensions can be broadcast."""
    from starwright.plans import sales_mart
    from starwright.sources.operational import SourceTables
    from starwright.sources.warehouse import run_warehouse

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        star = sales_mart.load_sales_star(SourceTables(spark, small_dir), run_warehouse(spark, "files"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    fact = star.table("fact_sales")
    months = fact.selectExpr("year(full_date)", "month(full_date)").distinct().count()
    assert len(fact.inputFiles()) == months


@pytest.mark.parametrize(
    "name, date", [("fact_orders", "order_date"), ("fact_shipments", "order_date"), ("fact_shipments", "shipped_date")]
)
def test_calendar_bounds_reach_the_order_scan(spark, small_dir, name, date):
    from starwright.plans import shipment_mart
    from starwright.sources.operational import SourceTables
    from starwright.sources.warehouse import run_warehouse

    src, wh = SourceTables(spark, small_dir), run_warehouse(spark, "bounds")
    dims = shipment_mart.build_dimensions(src, wh, [name])
    assert set(dims) == {"dim_day", "dim_customer", "dim_product"} | ({"dim_shipper"} if name == "fact_shipments" else set())
    text = plan_text(shipment_mart.fact(name, src, dims, date))
    assert f"GreaterThanOrEqual({date},1997-01-01)" in text
    assert re.search(rf"{date}#\d+ <= 1997-12-31", text)


def _bracket_groups(text: str) -> int:
    """Top-level ``[...]`` groups in ``text``."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


@pytest.mark.parametrize("name", [*PLANNED, "surrogate_keys"])
def test_no_window_runs_over_all_rows_in_one_task(spark, small_dir, name):
    """Windows without a partition are only the one over per-partition counts."""
    text = plan_text(JOBS[name](spark, small_dir))
    for line in text.splitlines():
        body = line.split("Window ", 1)
        if len(body) == 2 and body[1].startswith("[") and _bracket_groups(body[1]) == 2:
            assert "__sw_part" in line, f"{name}: {line.strip()[:160]}"


def test_busy_months_are_shared_out_and_stored_without_another_shuffle(spark, small_dir, monkeypatch):
    from starwright.operators import facts
    from starwright.plans import sales_mart
    from starwright.sources.warehouse import Warehouse

    plans, store = [], Warehouse.replace_partitions

    def stored(wh, table, df, *rest, **named):
        plans.append(plan_text(df))
        return store(wh, table, df, *rest, **named)

    monkeypatch.setattr(Warehouse, "replace_partitions", stored)
    whole = sorted(map(tuple, sales_mart.sales_star_load(spark, small_dir).collect()))
    monkeypatch.setattr(facts, "ORDERS_PER_SHARE", 20)
    shared = sorted(map(tuple, sales_mart.sales_star_load(spark, small_dir).collect()))
    assert whole and shared == whole
    assert len(plans) == 2 and not any("REBALANCE" in plan for plan in plans)


def test_sales_fact_keeps_an_order_together_in_a_busy_month(spark, tmp_path, monkeypatch):
    """Lines of one order share most of their values, which pack well only side by side."""
    from pyspark.sql import functions as F

    from small_source import ROWS, write_small_source
    from starwright.operators import facts
    from starwright.plans import sales_mart
    from starwright.sources.operational import SourceTables
    from starwright.sources.warehouse import Warehouse

    cider = ROWS["products"][0]
    rows = {
        **ROWS,
        "products": [(n, *cider[1:]) for n in range(40)],
        "order_details": [(100, n, cider[4], 1, 0.0) for n in range(40)],
    }
    src = SourceTables(spark, write_small_source(spark, str(tmp_path), rows))
    dims = sales_mart.build_sales_dimensions(src, Warehouse(spark, f"{tmp_path}/stored"))
    monkeypatch.setattr(facts, "ORDERS_PER_SHARE", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fact = sales_mart.sales_fact(src, dims).select(F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(fact) == 40 and len(set(fact)) == 1


def test_totals_check_reads_the_lines_once(spark, small_dir):
    text = plan_text(JOBS["fact_source_totals_check"](spark, small_dir))
    assert len(re.findall(r"FileScan parquet.*order_details\.parquet", text)) == 1
