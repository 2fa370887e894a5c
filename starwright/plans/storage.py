"""Source scans, warehouse reads, rebuilds, appends and CSV exports as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.ordering import linguistic_order
from starwright.functions.slices import SALES_SLICE
from starwright.operators import dimensions, star
from starwright.operators.keys import append_with_keys
from starwright.plans import sales_mart
from starwright.plans.parallel import run_together
from starwright.sources import csvfiles
from starwright.sources.operational import SourceTables, source_scan
from starwright.sources.schemas import SHIPPER_DIMENSION, SHIPPER_HISTORY
from starwright.sources.warehouse import Warehouse, conform, run_warehouse

REPORT_COLUMNS = ["category_name", "product_name", "order_dollars"]


def scan_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_details with its declared schema, every stored row unchanged."""
    return source_scan(spark, source_dir, "order_details")


def product_dimension_read_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dim_product, then read the newest complete version back."""
    src = SourceTables(spark, source_dir)
    wh = run_warehouse(spark, "scan")
    wh.replace("dim_product", dimensions.dim_product(src["products"], src["categories"]))
    return wh.read("dim_product")


def rebuild_table(wh: Warehouse, name: str, df: DataFrame, schema=None) -> DataFrame:
    """Drop and recreate ``name`` from ``df`` atomically; return it read back."""
    return wh.read_snapshot(wh.replace(name, df, schema=schema))


def rebuild_shipper_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild dim_shipper from shippers (twice, as a rerun would) and read it back."""
    src = SourceTables(spark, source_dir)
    wh = run_warehouse(spark, "rebuild")
    dim = dimensions.dim_shipper(src["shippers"])
    rebuild_table(wh, "dim_shipper", dim, SHIPPER_DIMENSION)
    return rebuild_table(wh, "dim_shipper", dim, SHIPPER_DIMENSION)


def insert_select(
    wh: Warehouse,
    table: str,
    df: DataFrame,
    key: str,
    columns: list[str] | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Append ``df`` to ``table``: cast to the table's types, omitted columns NULL.

    ``df``'s columns fill the target ``columns`` by position when given (an
    ``INSERT INTO t (c1, c2) SELECT ...``), else the target columns of the
    same names.  The key continues from ``max(key) + 1``; stored rows are not
    rewritten.
    """
    if columns is not None:
        if len(columns) != len(df.columns):
            raise ValueError(f"{len(df.columns)} values for {len(columns)} target columns")
        df = df.toDF(*columns)
    existing = wh.read(table)
    schema = wh.snapshot(table).schema
    keyed = append_with_keys(existing, df, key, order_by or df.columns)
    return wh.read_snapshot(wh.append(table, conform(keyed, schema)))


def append_shippers_to_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every shipper to an empty versioned shipper table by column list."""
    src = SourceTables(spark, source_dir)
    wh = run_warehouse(spark, "insert")
    wh.create_empty("dim_shipper_history", SHIPPER_HISTORY)
    rows = src["shippers"].select("shipper_id", "company_name", "phone")
    return insert_select(
        wh, "dim_shipper_history", rows, "shipper_key", columns=["shipper_id", "company_name", "phone"]
    )


def export_product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the January 1997 product report as CSV; return the files read back."""
    src = SourceTables(spark, source_dir)
    wh = run_warehouse(spark, "export")
    st = sales_mart.load_sales_star(src, wh).star()
    report = star.product_report(st, sales_mart.REPORT_YEAR, sales_mart.REPORT_MONTH)
    path = csvfiles.csv_export(report, f"{wh.root}/exports/product_report")
    return csvfiles.read_csv_text(spark, path, REPORT_COLUMNS)


def export_sales_reports(src: SourceTables, wh: Warehouse) -> DataFrame:
    """Load the sales star, export its three reports as CSV under ``<warehouse>/exports``.

    Returns the stored product report in linguistic order.
    """
    st = sales_mart.load_sales_star(src, wh).star()
    report = star.product_report(st, sales_mart.REPORT_YEAR, sales_mart.REPORT_MONTH)
    wh.replace("report_product_sales", report)
    stored = wh.read("report_product_sales")
    exports = f"{wh.root}/exports"
    run_together(
        {
            "product_report": lambda: csvfiles.csv_export(stored, f"{exports}/product_report"),
            "slice_detail": lambda: csvfiles.csv_export(
                star.slice_detail(st, SALES_SLICE), f"{exports}/slice_detail"
            ),
            "slice_total": lambda: csvfiles.csv_export(
                star.slice_total(st, SALES_SLICE), f"{exports}/slice_total"
            ),
        }
    )
    return stored.orderBy(*linguistic_order("category_name", "product_name"))


def sales_star_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales star, export its three reports as CSV, return the product report."""
    return export_sales_reports(SourceTables(spark, source_dir), run_warehouse(spark, "reports"))
