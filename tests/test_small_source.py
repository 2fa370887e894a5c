"""Hand-worked results on a tiny source: merging, line prices, sorting, fan-out."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from small_source import write_small_source
from starwright.functions.slices import Slice
from starwright.operators import star
from starwright.plans import sales_mart, shipment_mart
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import run_warehouse


@pytest.fixture(scope="module")
def source(spark):
    return write_small_source(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="module")
def sales(spark, source):
    return sales_mart.load_sales_star(SourceTables(spark, source), run_warehouse(spark, "test"))


def test_calendar_spans_first_to_last_order(spark, source):
    assert sales_mart.order_date_spine(spark, source).count() == 448


def test_product_without_category_is_left_out(spark, source):
    assert sales_mart.product_dimension(spark, source).count() == 3
    orphans = sales_mart.product_orphans(spark, source).collect()
    assert [(r.product_id, r.reason) for r in orphans] == [(13, "null_category")]


def test_sales_fact_merges_orders_and_uses_line_price(sales):
    fact = sales.table("fact_sales").collect()
    assert len(fact) == 4
    cider = [r for r in fact if r.product_id == 10 and str(r.full_date) == "1997-01-10"]
    assert [(r.quantity_ordered, r.order_dollars) for r in cider] == [(5, Decimal("21.00"))]


def test_product_report_sorts_by_collation(sales):
    rows = star.product_report(sales.star(), 1997, 1).collect()
    assert [(r.product_name, r.order_dollars) for r in rows] == [
        ("Cider", Decimal("21.00")), ("Pâte", Decimal("3.00")), ("Pesto", Decimal("20.00")),
    ]


def test_source_report_equals_star_report(spark, source, sales):
    star_rows = star.product_report(sales.star(), 1997, 1).collect()
    assert sales_mart.source_product_sales(spark, source).collect() == star_rows


def test_slice_counts_april_of_any_year(spark, source, sales):
    drinks = Slice(
        {
            "product": {"category_name": ["Drinks"]},
            "day": {"month": [4]},
            "employee": {"title": ["Sales Representative"]},
            "customer": {"country": ["Germany", "France"]},
        }
    )
    assert star.slice_total(sales.star(), drinks).first().total_sales == Decimal("20.00")
    src = SourceTables(spark, source)
    rows = sales_mart._source_slice(src, drinks)
    assert star.source_slice_total(rows).first().total_sales == Decimal("20.00")


def test_empty_slice_total_is_one_null_row(sales):
    none = Slice({"product": {"category_name": ["Nothing"]}})
    rows = star.slice_total(sales.star(), none).collect()
    assert len(rows) == 1 and rows[0].total_sales is None


def test_order_and_shipment_facts(spark, source):
    assert shipment_mart.fact_orders(spark, source).count() == 3
    shipments = shipment_mart.fact_shipments(spark, source).collect()
    assert len(shipments) == 3
    assert {str(r.full_date) for r in shipments} == {"1997-01-10"}


def test_drill_across_and_fanout(spark, source):
    right = {r.product_id: (r.ordered, r.shipped) for r in shipment_mart.drill_across_products(spark, source).collect()}
    assert right == {10: (5, 5), 11: (1, 1), 12: (5, None)}
    naive = {r.product_id: (r.ordered, r.shipped) for r in shipment_mart.drill_across_fanout(spark, source).collect()}
    assert naive == {10: (10, 5), 11: (1, 1), 12: (5, None)}


def test_history_of_the_two_change_log(spark, source):
    from starwright.plans import shipper_history

    rows = sorted(tuple(r) for r in shipper_history.shipper_history_load(spark, source).collect())
    assert [(r[0], r[1], r[6]) for r in rows] == [(1, 1, False), (2, 2, True), (3, 1, True), (4, 7, True)]
    assert str(rows[0][5]) == "2001-03-09"


def test_audit_gates_the_load(spark, source, odd_dir):
    from starwright.operators.checks import ConstraintViolation
    from starwright.plans import quality

    clean = run_warehouse(spark, "test")
    mart = quality.audited_sales_star_load(SourceTables(spark, source), clean)
    assert clean.read("source_quality_audit").count() == 0
    assert mart.table("fact_sales").count() == 4
    dirty = run_warehouse(spark, "test")
    with pytest.raises(ConstraintViolation):
        quality.audited_sales_star_load(SourceTables(spark, odd_dir), dirty)
    assert dirty.read("source_quality_audit").count() > 0
    assert not dirty.exists("fact_sales")


def test_a_rerun_replaces_every_table_with_the_same_rows(spark, source):
    wh = run_warehouse(spark, "test")
    src = SourceTables(spark, source)
    first = sales_mart.load_sales_star(src, wh)
    before = {t: sorted(map(tuple, first.table(t).collect())) for t in ("dim_day", "dim_product", "fact_sales")}
    versions = {t: wh.snapshot(t).version for t in before}
    again = sales_mart.load_sales_star(src, wh)
    for t, rows in before.items():
        assert wh.snapshot(t).version == versions[t] + 1
        assert sorted(map(tuple, again.table(t).collect())) == rows


def test_reports_are_exported_as_csv(spark, source):
    from starwright.plans import storage
    from starwright.sources import csvfiles

    wh = run_warehouse(spark, "test")
    report = storage.export_sales_reports(SourceTables(spark, source), wh).collect()
    back = csvfiles.read_csv_text(spark, f"{wh.root}/exports/product_report", storage.REPORT_COLUMNS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        (r.category_name, r.product_name, str(r.order_dollars)) for r in report
    )
    # No line here is a beverage, so the one-row total is NULL, written as ""
    # so that the one-column row is not an empty line.
    import glob

    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{wh.root}/exports/slice_total/part-*")))
    assert text == 'total_sales\n""\n'
    detail = spark.read.option("header", "true").csv(f"{wh.root}/exports/slice_detail")
    assert detail.columns == [
        "product_name", "product_key", "category_id", "month_name", "title", "country", "order_dollars",
    ]
