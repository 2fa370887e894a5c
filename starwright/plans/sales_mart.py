"""The sales mart: a star of day, employee, customer and product around sales.

:func:`load_sales_star` builds and stores the star; the job functions of
``(spark, source_dir)`` each read the operational tables under
``source_dir``, work in a fresh warehouse folder inside the session's shared
folder (``spark.checkpoint.dir``) and return their result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.calendar import spine_from_data
from starwright.functions.ordering import linguistic_order
from starwright.functions.slices import SALES_SLICE, Slice
from starwright.operators import checks, dimensions, facts, star
from starwright.operators.keys import assign_surrogate_keys
from starwright.plans.parallel import run_together
from starwright.sources.operational import SourceTables
from starwright.sources.schemas import SALES_FACT
from starwright.sources.warehouse import Snapshot, Warehouse, conform, run_warehouse

SALES_SOURCES = (
    "order_headers", "order_details", "products", "categories", "employees", "customers",
)
REPORT_YEAR, REPORT_MONTH = 1997, 1


@dataclass(frozen=True)
class SalesStar:
    """The stored sales star in one warehouse."""

    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    def fact_for_days(self, days: DataFrame) -> DataFrame:
        """The stored fact, reading only the month partitions of ``days``."""
        snap = self.warehouse.snapshot(FACT)
        months = [r[0] for r in days.select(month_key("full_date")).distinct().collect()]
        return self.warehouse.read_partitions(snap, months)

    def star(self) -> star.Star:
        return star.Star(
            self.table(FACT),
            {
                "product": (self.table("dim_product"), "product_key"),
                "employee": (self.table("dim_employee"), "employee_key"),
                "customer": (self.table("dim_customer"), "customer_key"),
                "day": (day_view(self.table("dim_day")), "day_key"),
            },
            clustered_by="day",
            fact_for_days=self.fact_for_days,
        )


def day_view(dim_day: DataFrame) -> DataFrame:
    """The day dimension as reports see it: with the month number derived."""
    return dim_day.withColumn("month", F.month("full_date"))


def store_dimension(wh: Warehouse, name: str, dim: DataFrame, key: str) -> DataFrame:
    """Check the surrogate key, then replace the stored dimension; return it read back."""
    checks.require_unique_keys(dim, key, name)
    wh.replace(name, dim)
    return wh.read(name)


#: Each sales dimension's key and how it is built from the source tables.
SALES_DIMENSIONS: dict[str, tuple[str, Callable[[SourceTables], DataFrame]]] = {
    "dim_day": ("day_key", lambda src: dimensions.dim_day_from_data(src["order_headers"], "order_date")),
    "dim_employee": ("employee_key", lambda src: dimensions.dim_employee(src["employees"])),
    "dim_customer": ("customer_key", lambda src: dimensions.dim_customer(src["customers"])),
    "dim_product": ("product_key", lambda src: dimensions.dim_product(src["products"], src["categories"])),
}


def build_sales_dimensions(src: SourceTables, wh: Warehouse) -> dict[str, DataFrame]:
    """Build, check and store the four sales dimensions, side by side."""

    def load(name: str) -> DataFrame:
        key, build = SALES_DIMENSIONS[name]
        return store_dimension(wh, name, build(src), key)

    return run_together({name: partial(load, name) for name in SALES_DIMENSIONS})


def sales_fact(src: SourceTables, dims: dict[str, DataFrame], orders_filter=None) -> DataFrame:
    """The sales fact from the source lines and stored dimensions."""
    headers = src["order_headers"]
    if orders_filter is not None:
        headers = headers.where(orders_filter)
    return facts.fact_sales(
        headers, src["order_details"],
        dims["dim_product"], dims["dim_employee"], dims["dim_customer"], dims["dim_day"],
    )


def load_sales_star(src: SourceTables, wh: Warehouse) -> SalesStar:
    """Build and store dim_day, dim_employee, dim_customer, dim_product and fact_sales.

    A rerun replaces every table with the same rows.
    """
    dims = build_sales_dimensions(src, wh)
    store_sales_fact(wh, sales_fact(src, dims))
    return SalesStar(wh)


FACT = "fact_sales"
MONTH = "__month"


def month_key(date_col: str) -> F.Column:
    """``yyyymm`` of a date: the partition of the stored sales fact."""
    return facts.month_of(date_col).alias(MONTH)


def store_sales_fact(
    wh: Warehouse,
    fact: DataFrame,
    base: Snapshot | None = None,
    meta: dict | None = None,
    by_month: bool = True,
) -> Snapshot:
    """Store the sales fact partitioned by month and sorted by day within each file.

    Month partitions let a merge rewrite only the months it touches and let
    reports read only the months they ask for; the day sort (a local sort,
    no shuffle) makes row groups cover narrow day ranges.  With ``base``,
    months ``fact`` does not hold keep their stored rows.  Rows that are not
    kept together ``by_month`` yet are rebalanced before the write: a small month
    is one file, and adaptive execution splits a big one over several tasks.
    """
    rows = conform(fact, SALES_FACT).withColumn(MONTH, month_key("full_date"))
    if not by_month:
        rows = rows.hint("rebalance", F.col(MONTH))
    return wh.replace_partitions(FACT, rows.sortWithinPartitions(MONTH, "day_key"), MONTH, base=base, meta=meta)


def _sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


# ---------------------------------------------------------------- load jobs


def sales_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales star and return the stored fact with its natural values."""
    mart = load_sales_star(_sources(spark, source_dir), run_warehouse(spark, "sales"))
    return mart.table("fact_sales")


def surrogate_keys_for_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row, unchanged, with a dense key 1..n."""
    customers = _sources(spark, source_dir)["customers"]
    return assign_surrogate_keys(customers, "customer_key")


def _store_and_read(spark: SparkSession, name: str, df: DataFrame, key: str) -> DataFrame:
    wh = run_warehouse(spark, name)
    return store_dimension(wh, name, df, key)


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return _store_and_read(spark, "dim_customer", dimensions.dim_customer(src["customers"]), "customer_key")


def employee_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return _store_and_read(spark, "dim_employee", dimensions.dim_employee(src["employees"]), "employee_key")


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    dim = dimensions.dim_product(src["products"], src["categories"])
    return _store_and_read(spark, "dim_product", dim, "product_key")


def shipper_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return _store_and_read(spark, "dim_shipper", dimensions.dim_shipper(src["shippers"]), "shipper_key")


def day_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    dim = dimensions.dim_day_from_data(src["order_headers"], "order_date")
    return _store_and_read(spark, "dim_day", dim, "day_key")


def order_date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last order date."""
    return spine_from_data(_sources(spark, source_dir)["order_headers"], "order_date")


def product_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return dimensions.product_orphans(src["products"], src["categories"])


def order_headers_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct order row, with how many copies the export held."""
    headers = _sources(spark, source_dir)["order_headers"]
    cols = ["order_id", "customer_id", "employee_id", "order_date", "shipped_date", "ship_via"]
    return (
        headers.where(F.col("order_id").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("repeats"))
    )


def sales_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, loaded with its dimensions and read back."""
    return sales_star_load(spark, source_dir)


def classified_lines(src: SourceTables) -> DataFrame:
    """Every order line with the first sales-fact lookup it fails (or NULL)."""
    return facts.classify_sales_lines(*[src[n] for n in SALES_SOURCES])


def unmatched_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star and quarantine the lines its fact drops, stored next to it.

    Once the dimensions are stored, the fact and the quarantine are written
    side by side.
    """
    src = _sources(spark, source_dir)
    wh = run_warehouse(spark, "sales")
    dims = build_sales_dimensions(src, wh)
    run_together(
        {
            "fact": lambda: store_sales_fact(wh, sales_fact(src, dims)),
            "quarantine": lambda: wh.replace(
                "fact_sales_unmatched", facts.unmatched_lines(classified_lines(src))
            ),
        }
    )
    return wh.read("fact_sales_unmatched")


def fact_source_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-by-month sales fact dollars against source dollars kept and dropped."""
    src = _sources(spark, source_dir)
    mart = load_sales_star(src, run_warehouse(spark, "sales"))
    return facts.totals_by_month(
        classified_lines(src), mart.table("fact_sales"), mart.table("dim_day")
    ).orderBy("year", "month")


# -------------------------------------------------------------- report jobs


def _star(spark: SparkSession, source_dir: str) -> star.Star:
    return load_sales_star(_sources(spark, source_dir), run_warehouse(spark, "sales")).star()


def star_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.product_report(_star(spark, source_dir), REPORT_YEAR, REPORT_MONTH)


def star_slice_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.slice_detail(_star(spark, source_dir), SALES_SLICE)


def star_slice_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.slice_total(_star(spark, source_dir), SALES_SLICE)


def star_sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.sales_by_category_month(_star(spark, source_dir))


def star_sales_by_employee_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.sales_by_employee_year(_star(spark, source_dir))


def star_sales_by_country_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.sales_by_country_quarter(_star(spark, source_dir))


def star_sales_by_fiscal_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.sales_by_fiscal_period(_star(spark, source_dir))


def _dated_lines(src: SourceTables) -> DataFrame:
    """Order lines with their order's date only: the narrowest scan of the orders."""
    orders = facts.orders_for_lines(src["order_headers"], src["order_details"], ["order_date"])
    return facts.order_lines(src["order_details"], orders)


def _source_lines(src: SourceTables) -> DataFrame:
    return facts.sales_lines(src["order_headers"], src["order_details"])


def source_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return star.source_product_report(
        _dated_lines(src), src["products"], src["categories"], REPORT_YEAR, REPORT_MONTH
    )


def _source_slice(src: SourceTables, where: Slice = SALES_SLICE) -> DataFrame:
    return star.source_slice_rows(
        _source_lines(src), src["products"], src["categories"], src["employees"], src["customers"], where
    )


def source_slice_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.source_slice_detail(_source_slice(_sources(spark, source_dir)))


def source_slice_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.source_slice_total(_source_slice(_sources(spark, source_dir)))


def reconcile_category_months(
    spark: SparkSession, source_dir: str, tolerance: float = 0
) -> DataFrame:
    """Monthly category dollars from the star against the source, key by key."""
    src = _sources(spark, source_dir)
    st = load_sales_star(src, run_warehouse(spark, "sales")).star()
    left = star.sales_by_category_month(st)
    right = star.source_by_category_month(_dated_lines(src), src["products"], src["categories"])
    return checks.reconcile(
        checks.Side(left, "order_dollars"),
        checks.Side(right, "order_dollars"),
        ["year", "month", "category_name"],
        tolerance=tolerance,
    ).orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
    )


def slice_total_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    st = load_sales_star(src, run_warehouse(spark, "sales")).star()
    return checks.reconcile_totals(
        star.slice_total(st, SALES_SLICE), star.source_slice_total(_source_slice(src))
    )


def star_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The January 1997 product report and the slice total, star against source.

    Writes both comparisons to the warehouse and returns the product one;
    the number of rows of each not in status ``match`` is stored with them.
    """
    src = _sources(spark, source_dir)
    wh = run_warehouse(spark, "sales")
    st = load_sales_star(src, wh).star()
    products = checks.reconcile(
        checks.Side(star.product_report(st, REPORT_YEAR, REPORT_MONTH), "order_dollars"),
        checks.Side(
            star.source_product_report(
                _dated_lines(src), src["products"], src["categories"], REPORT_YEAR, REPORT_MONTH
            ),
            "order_dollars",
        ),
        ["category_name", "product_name"],
    )
    totals = checks.reconcile_totals(
        star.slice_total(st, SALES_SLICE), star.source_slice_total(_source_slice(src))
    )
    stored = wh.replace("reconcile_product_report", products)
    slice_stored = wh.replace("reconcile_slice_total", totals)
    report = wh.read_snapshot(stored)
    compared = {"product_report": report, "slice_total": wh.read_snapshot(slice_stored)}
    not_matching = [(name, rows.where(F.col("status") != "match").count()) for name, rows in compared.items()]
    wh.replace(
        "reconcile_summary",
        spark.createDataFrame(not_matching, "check string, not_matching bigint"),
    )
    return report.orderBy(*linguistic_order("category_name", "product_name"))
