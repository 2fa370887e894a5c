"""The catalog of warehouse jobs by name, for command-line runs and tests.

Every job is a function of ``(spark, source_dir)`` returning a DataFrame.
A job may have reference SQL for DuckDB in a ``<name>.sql`` file beside its
module; :func:`reference_sql` finds it.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import (
    buying_patterns,
    deliveries,
    order_insight,
    quality,
    sales_increments,
    sales_mart,
    shipment_mart,
    shipper_history,
    storage,
    teams,
)
from starwright.streaming import late_lookups, order_lines, shipper_changes

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
        "source_scan": storage.scan_order_details,
        "warehouse_scan": storage.product_dimension_read_back,
        "table_rebuild": storage.rebuild_shipper_dimension,
        "insert_select": storage.append_shippers_to_history,
        "csv_export": storage.export_product_report,
        "surrogate_keys": sales_mart.surrogate_keys_for_customers,
        "date_spine_from_data": sales_mart.order_date_spine,
        "dim_day": sales_mart.day_dimension,
        "dim_customer": sales_mart.customer_dimension,
        "dim_employee": sales_mart.employee_dimension,
        "dim_product": sales_mart.product_dimension,
        "dim_shipper": sales_mart.shipper_dimension,
        "dim_product_orphans": sales_mart.product_orphans,
        "order_headers_dedup": sales_mart.order_headers_dedup,
        "fact_sales": sales_mart.sales_fact_job,
        "fact_orders": shipment_mart.fact_orders,
        "fact_shipments": shipment_mart.fact_shipments,
        "fact_shipments_by_ship_date": shipment_mart.fact_shipments_by_ship_date,
        "unmatched_order_lines": sales_mart.unmatched_order_lines,
        "fact_source_totals_check": sales_mart.fact_source_totals_check,
        "fact_sales_incremental_merge": sales_increments.fact_sales_incremental_merge,
        "star_product_sales": sales_mart.star_product_sales,
        "source_product_sales": sales_mart.source_product_sales,
        "star_slice_detail": sales_mart.star_slice_detail,
        "source_slice_detail": sales_mart.source_slice_detail,
        "star_slice_total": sales_mart.star_slice_total,
        "source_slice_total": sales_mart.source_slice_total,
        "star_sales_by_category_month": sales_mart.star_sales_by_category_month,
        "star_sales_by_employee_year": sales_mart.star_sales_by_employee_year,
        "star_sales_by_country_quarter": sales_mart.star_sales_by_country_quarter,
        "star_sales_by_fiscal_period": sales_mart.star_sales_by_fiscal_period,
        "sales_star_load": sales_mart.sales_star_load,
        "sales_star_reports": storage.sales_star_reports,
        "reconcile": sales_mart.reconcile_category_months,
        "slice_total_reconcile": sales_mart.slice_total_reconcile,
        "star_source_reconciliation": sales_mart.star_source_reconciliation,
        "order_shipment_star_load": shipment_mart.order_shipment_star_load,
        "drill_across": shipment_mart.drill_across_products,
        "drill_across_fanout": shipment_mart.drill_across_fanout,
        "drill_across_by_customer": shipment_mart.drill_across_by_customer,
        "drill_across_by_month": shipment_mart.drill_across_by_month,
        "drill_across_by_category_month": shipment_mart.drill_across_by_category_month,
        "drill_across_inflation": shipment_mart.drill_across_inflation,
        "orders_shipments_drill_across": shipment_mart.orders_shipments_drill_across,
        "shipments_with_shipper_version": shipment_mart.shipments_with_shipper_version,
        "scd2_init": shipper_history.scd2_init_job,
        "change_log_stage": shipper_history.change_log_stage,
        "scd2_expire": shipper_history.scd2_expire_job,
        "scd2_append": shipper_history.scd2_append_job,
        "scd2_apply": shipper_history.shipper_history_load,
        "shipper_history_load": shipper_history.shipper_history_load,
        "shipper_history_by_batches": shipper_history.shipper_history_by_batches,
        "shipper_current_versions": shipper_history.shipper_current_versions,
        "shipper_version_as_of": shipper_history.shipper_version_as_of,
        "shipper_history_current_check": shipper_history.shipper_history_current_check,
        "shipper_changes_stream_apply": shipper_changes.shipper_changes_stream_apply,
        "order_lines_stream_fact": order_lines.order_lines_stream_fact,
        "check_not_null": quality.check_not_null_job,
        "check_primary_key": quality.check_primary_key_job,
        "check_domain": quality.check_domain_job,
        "check_type_bounds": quality.check_type_bounds_job,
        "source_quality_audit": quality.source_quality_audit,
        "sales_star_rebuild_changed_sources": deliveries.changed_fact_rows,
        "sales_star_refresh_keeping_keys": deliveries.refreshed_dimension_rows,
        "restated_sales_report": deliveries.restated_sales,
        "guarded_sales_star_load": deliveries.guarded_sales_star_load,
        "product_history_from_deliveries": deliveries.product_history,
        "order_fulfilment_snapshot": deliveries.order_fulfilment,
        "manager_team_sales": teams.manager_team_sales,
        "late_lookup_stream": late_lookups.late_lookup_stream,
        "shipper_history_corrected": shipper_history.shipper_history_corrected,
        "delivery_difference": order_insight.delivery_difference,
        "order_customer_matches": order_insight.order_customer_matches,
        "days_to_ship_quantiles": order_insight.days_to_ship_quantiles,
        "products_bought_together": buying_patterns.products_bought_together,
        "product_substitutions": buying_patterns.product_substitutions,
        "distinct_buyers_any_period": buying_patterns.distinct_buyers_any_period,
        "product_demand_forecast": buying_patterns.product_demand_forecast,
}


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job ``name`` returns, if it has one."""
    pkg = JOBS[name].__module__.split(".")[1]
    path = Path(__file__).resolve().parent / pkg / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def main(argv: list[str] | None = None) -> None:
    """``python -m starwright.jobs SOURCE_DIR NAME...``: run jobs and show their rows."""
    import argparse

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir")
    parser.add_argument("names", nargs="*", help="jobs to run (default: list them)")
    args = parser.parse_args(argv)
    if not args.names:
        print("\n".join(sorted(JOBS)))
        return
    spark = SparkSession.builder.getOrCreate()
    for name in args.names:
        JOBS[name](spark, args.source_dir).show(truncate=False)


if __name__ == "__main__":
    main()
