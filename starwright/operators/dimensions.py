"""Dimension loads: descriptive columns plus a surrogate key.

Each dimension is a :class:`DimensionSpec` applied by :func:`build_dimension`.
Rows are copied as stored (no deduplication, trimming or case folding), so a
repeated natural key yields several dimension rows; the constraint checks in
:mod:`starwright.operators.checks` find such keys before a load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import calendar
from starwright.operators.keys import assign_surrogate_keys


@dataclass(frozen=True)
class DimensionSpec:
    """Which source columns a dimension carries and what its key is called.

    Keys follow the ascending order of ``order_by`` (default: every carried
    column, NULLs first), so the same source rows always get the same keys.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    columns: tuple[str, ...]
    order_by: tuple[str, ...] | None = None


CUSTOMER = DimensionSpec(
    name="dim_customer",
    key="customer_key",
    natural_key=("customer_id",),
    columns=(
        "customer_id", "company_name", "contact_name", "contact_title", "city",
        "region", "postal_code", "country", "phone", "fax",
    ),
)

EMPLOYEE = DimensionSpec(
    name="dim_employee",
    key="employee_key",
    natural_key=("employee_id",),
    columns=(
        "employee_id", "last_name", "first_name", "title", "title_of_courtesy",
        "birth_date", "hire_date", "address", "city", "region", "postal_code",
        "country", "home_phone", "reports_to",
    ),
)

PRODUCT = DimensionSpec(
    name="dim_product",
    key="product_key",
    natural_key=("product_id",),
    columns=(
        "product_id", "product_name", "unit_price", "category_id",
        "category_name", "description",
    ),
)

SHIPPER = DimensionSpec(
    name="dim_shipper",
    key="shipper_key",
    natural_key=("shipper_id",),
    columns=("shipper_id", "company_name", "phone"),
)


def build_dimension(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``spec.columns`` of every ``source`` row plus ``spec.key`` numbered 1..n."""
    rows = source.select(*spec.columns)
    return assign_surrogate_keys(rows, spec.key, list(spec.order_by or spec.columns))


def product_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products flattened with their category; products without one drop out.

    An inner equality join: a NULL or unknown ``category_id`` matches nothing.
    The category table is tiny next to products, and Spark's size-checked
    broadcast (or a sort-merge join beyond the threshold) handles it.
    """
    cats = categories.select("category_id", "category_name", "description")
    return products.join(cats, "category_id", "inner").select(*PRODUCT.columns)


def dim_customer(customers: DataFrame) -> DataFrame:
    return build_dimension(customers, CUSTOMER)


def dim_employee(employees: DataFrame) -> DataFrame:
    return build_dimension(employees, EMPLOYEE)


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    return build_dimension(product_with_category(products, categories), PRODUCT)


def dim_shipper(shippers: DataFrame) -> DataFrame:
    return build_dimension(shippers, SHIPPER)


def product_orphans(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products the product dimension leaves out, with the reason.

    ``null_category`` when ``category_id`` is NULL, ``unknown_category`` when
    it names no category.
    """
    known = categories.select("category_id", F.lit(True).alias("__known")).distinct()
    return (
        products.select("product_id", "product_name", "category_id")
        .join(known, "category_id", "left")
        .where(F.col("__known").isNull())
        .select(
            "product_id",
            "product_name",
            "category_id",
            F.when(F.col("category_id").isNull(), F.lit("null_category"))
            .otherwise(F.lit("unknown_category"))
            .alias("reason"),
        )
    )


def dim_day_from_data(df: DataFrame, date_col: str) -> DataFrame:
    """Day dimension over every day from the first to the last ``date_col``."""
    lo, hi = calendar.date_bounds(df, date_col)
    if lo is None:
        return calendar.day_attributes(
            df.sparkSession.createDataFrame([], f"{calendar.FULL_DATE} date"),
            dt.date(1970, 1, 1),
        )
    return calendar.day_attributes(calendar.spine_between(df.sparkSession, lo, hi), lo)


def dim_day_between(spark, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Day dimension over a fixed calendar, ``day_key`` 1 on ``start``."""
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    return calendar.day_attributes(calendar.spine_between(spark, lo, end), lo)
