"""Declared constraints of the operational tables, checked before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import checks
from starwright.operators.scd import ALLOWED_CHANGE_TYPES
from starwright.plans.sales_mart import SalesStar, load_sales_star
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import Warehouse, run_warehouse

# Columns a dimension load requires, per source table.
REQUIRED = {
    "customers": ("customer_id", "company_name"),
    "employees": ("employee_id", "last_name", "first_name"),
}

# Natural keys that must be unique, per source table.
UNIQUE = {
    "customers": "customer_id",
    "employees": "employee_id",
    "products": "product_id",
}

# Declared text widths (characters after trailing spaces are removed).
WIDTHS = {
    "customers": {"customer_id": 5, "company_name": 40, "contact_name": 30, "city": 15},
    "employees": {"last_name": 20, "first_name": 10, "title": 30},
    "products": {"product_name": 40},
    "shipper_changes": {"company_name": 40, "phone": 24},
}

# The width checks the pre-load audit runs (a subset of WIDTHS).
AUDIT_WIDTHS = {
    "customers": {"customer_id": 5, "company_name": 40},
    "employees": {"last_name": 20, "first_name": 10, "title": 30},
    "products": {"product_name": 40},
    "shipper_changes": {"company_name": 40, "phone": 24},
}


def not_null_violations(src: SourceTables) -> DataFrame:
    return reduce(
        DataFrame.unionAll,
        [checks.check_not_null(src[t], t, cols) for t, cols in REQUIRED.items()],
    )


def width_violations(src: SourceTables, widths=WIDTHS) -> DataFrame:
    return reduce(
        DataFrame.unionAll,
        [checks.check_type_bounds(src[t], t, w) for t, w in widths.items()],
    )


def audit(src: SourceTables) -> DataFrame:
    """Every violation of every declared constraint, in one table.

    Columns: table_name, column_name, check, row_key, detail.
    """
    parts = []
    nn = not_null_violations(src)
    parts.append(
        nn.select(
            "table_name", "column_name", F.lit("not_null").alias("check"), "row_key",
            F.lit(None).cast("string").alias("detail"),
        )
    )
    for table, key in UNIQUE.items():
        df = src[table]
        parts.append(
            checks.duplicate_key_rows(df, key).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                F.lit("unique").alias("check"), checks.row_key(df).alias("row_key"),
                F.lit(None).cast("string").alias("detail"),
            )
        )
    changes = src["shipper_changes"]
    parts.append(
        checks.check_domain(changes, "change_type", ALLOWED_CHANGE_TYPES).select(
            F.lit("shipper_changes").alias("table_name"), F.lit("change_type").alias("column_name"),
            F.lit("domain").alias("check"), checks.row_key(changes).alias("row_key"),
            F.col("change_type").alias("detail"),
        )
    )
    parts.append(
        width_violations(src, AUDIT_WIDTHS).select(
            "table_name", "column_name", F.lit("length").alias("check"), "row_key",
            F.col("length").cast("string").alias("detail"),
        )
    )
    return reduce(DataFrame.unionAll, parts)


# --------------------------------------------------------------------- jobs


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return not_null_violations(SourceTables(spark, source_dir))


def check_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_primary_key(SourceTables(spark, source_dir)["customers"], "customer_id")


def check_domain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    changes = SourceTables(spark, source_dir)["shipper_changes"]
    return checks.check_domain(changes, "change_type", ALLOWED_CHANGE_TYPES).select(
        "change_seq", "change_type"
    )


def check_type_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return width_violations(SourceTables(spark, source_dir))


def write_audit(src: SourceTables, wh: Warehouse) -> DataFrame:
    """Store the violation report; return it read back."""
    snap = wh.replace("source_quality_audit", audit(src))
    return wh.read_snapshot(snap)


def gate_load(report: DataFrame) -> None:
    """Stop the load that follows if the audit found anything."""
    checks.require_clean(report, "source quality audit")


def audited_sales_star_load(src: SourceTables, wh: Warehouse) -> SalesStar:
    """Write the audit report, then load the sales star only if it is empty.

    Raises :class:`~starwright.operators.checks.ConstraintViolation` (after
    the report is stored) when any source row breaks a declared constraint.
    """
    gate_load(write_audit(src, wh))
    return load_sales_star(src, wh)


def source_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_audit(SourceTables(spark, source_dir), run_warehouse(spark, "audit"))
