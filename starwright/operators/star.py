"""Queries over a star: filter dimensions, join them to the fact, aggregate.

A :class:`Star` names a fact and its dimensions by role.  :func:`star_query`
joins only the dimensions a query filters or groups on, narrows each to the
key and the attributes it needs, and filters the dimension *before* the join,
so a selective slice shrinks the join input (and Spark can broadcast the
filtered dimension when its measured size allows).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.ordering import linguistic_order
from starwright.functions.slices import Slice

DOLLARS = "decimal(38,2)"


@dataclass(frozen=True)
class Star:
    """A fact and its dimensions: ``dimensions[role] = (table, key column)``.

    ``clustered_by`` names a dimension role whose key the stored fact is
    sorted on (the day, for facts loaded by this library).  A slice on that
    dimension then also bounds the fact's key by the smallest and largest
    matching key, a range Parquet checks against row-group statistics so
    non-matching row groups are never read.  ``fact_for_days``, when given,
    returns the fact restricted to the partitions holding a filtered set of
    that dimension's rows, so a sliced report reads only those partitions.
    """

    fact: DataFrame
    dimensions: Mapping[str, tuple[DataFrame, str]]
    clustered_by: str | None = None
    fact_for_days: Callable[[DataFrame], DataFrame] | None = None


def star_rows(
    star: Star,
    attributes: Mapping[str, Sequence[str]],
    where: Slice | None = None,
) -> DataFrame:
    """Fact rows joined with the requested dimension attributes, slice applied.

    ``attributes[role]`` lists the columns of that dimension to carry.  Roles
    the slice filters are joined even when no attribute is requested.
    """
    roles = list(dict.fromkeys([*attributes, *(where.roles() if where else [])]))
    rows = star.fact
    if where is not None and star.clustered_by in where.roles():
        dim, key = star.dimensions[star.clustered_by]
        days = dim.where(where.predicate(star.clustered_by))
        if star.fact_for_days is not None:
            rows = star.fact_for_days(days)
        # One tiny aggregate over the filtered dimension.
        lo, hi = days.agg(F.min(key), F.max(key)).first()
        if lo is None:
            rows = rows.where(F.lit(False))
        else:
            rows = rows.where(F.col(key).between(lo, hi))
    for role in roles:
        dim, key = star.dimensions[role]
        pred = where.predicate(role) if where else None
        if pred is not None:
            dim = dim.where(pred)
        wanted = [c for c in attributes.get(role, ()) if c != key]
        # The fact may show a natural column too; the dimension's value wins.
        rows = rows.drop(*[c for c in wanted if c in rows.columns])
        rows = rows.join(dim.select(key, *wanted), key, "inner")
    return rows


def star_query(
    star: Star,
    by: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    where: Slice | None = None,
) -> DataFrame:
    """Aggregate ``measures`` per the ``by`` attributes over the sliced star."""
    rows = star_rows(star, by, where)
    keys = [c for cols in by.values() for c in cols]
    if keys:
        return rows.groupBy(*keys).agg(*measures)
    return rows.agg(*measures)


def month_slice(year: int, month: int) -> Slice:
    return Slice({"day": {"year": [year], "month": [month]}})


def sum_dollars(col: str = "order_dollars", name: str = "order_dollars") -> Column:
    return F.sum(col).cast(DOLLARS).alias(name)


def sum_count(col: str, name: str | None = None) -> Column:
    return F.sum(col).cast("bigint").alias(name or col)


def product_report(star: Star, year: int, month: int) -> DataFrame:
    """Dollars by category and product name for one month, in linguistic order.

    Products sharing both names merge into one row.
    """
    agg = star_query(
        star,
        {"product": ["category_name", "product_name"]},
        [sum_dollars()],
        month_slice(year, month),
    )
    return agg.orderBy(*linguistic_order("category_name", "product_name"))


def slice_detail(star: Star, where: Slice) -> DataFrame:
    """The fact rows in a slice with product, month, title and country."""
    rows = star_rows(
        star,
        {
            "product": ["product_name", "category_id"],
            "day": ["month_name"],
            "employee": ["title"],
            "customer": ["country"],
        },
        where,
    )
    return rows.select(
        "product_name", "product_key", "category_id", "month_name", "title",
        "country", F.col("order_dollars").cast(DOLLARS).alias("order_dollars"),
    )


def slice_total(star: Star, where: Slice) -> DataFrame:
    """One row: total dollars in the slice, NULL when nothing qualifies."""
    return star_query(star, {}, [sum_dollars(name="total_sales")], where)


def sales_by_category_month(star: Star) -> DataFrame:
    agg = star_query(
        star,
        {"day": ["year", "month"], "product": ["category_name"]},
        [sum_count("quantity_ordered"), sum_dollars()],
    )
    return agg.select(
        "year", "month", "category_name", "quantity_ordered", "order_dollars"
    ).orderBy(
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
    )


def sales_by_employee_year(star: Star) -> DataFrame:
    agg = star_query(
        star,
        {
            "employee": ["employee_key", "employee_id", "last_name", "first_name", "title", "reports_to"],
            "day": ["year"],
        },
        [sum_dollars()],
    )
    return agg.select(
        "employee_key", "employee_id", "last_name", "first_name", "title",
        "reports_to", "year", "order_dollars",
    ).orderBy("employee_key", "year")


def sales_by_country_quarter(star: Star) -> DataFrame:
    """Quarterly sales per stored country value, with distinct customer ids."""
    rows = star_rows(star, {"customer": ["country", "customer_id"], "day": ["year", "quarter"]})
    # The fact also carries customer_id; take the dimension's (equal) value.
    agg = rows.groupBy("country", "year", "quarter").agg(
        sum_count("quantity_ordered"),
        sum_dollars(),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
    )
    return agg.orderBy(
        F.col("country").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("quarter").asc_nulls_last(),
    )


def sales_by_fiscal_period(star: Star) -> DataFrame:
    agg = star_query(
        star,
        {"day": ["fiscal_period"], "product": ["category_name"]},
        [sum_count("quantity_ordered"), sum_dollars()],
    )
    return agg.select(
        "fiscal_period", "category_name", "quantity_ordered", "order_dollars"
    ).orderBy(
        F.col("fiscal_period").asc_nulls_last(), F.col("category_name").asc_nulls_last()
    )


# --------------------------------------------------------------------------
# The same questions asked of the operational tables.


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next: a prunable range."""
    lo = dt.date(year, month, 1)
    hi = dt.date(year + (month == 12), month % 12 + 1, 1)
    return lo, hi


def source_product_report(
    lines: DataFrame, products: DataFrame, categories: DataFrame, year: int, month: int
) -> DataFrame:
    """The monthly product report straight from order lines.

    ``lines`` are order lines joined to their distinct orders (with
    ``order_date``).  The month is a date range, so the filter reaches the
    order scan as a pushed-down predicate.
    """
    lo, hi = month_range(year, month)
    rows = (
        lines.where((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi)))
        .join(products.select("product_id", "product_name", "category_id"), "product_id")
        .join(categories.select("category_id", "category_name"), "category_id")
    )
    return (
        rows.groupBy("category_name", "product_name")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(DOLLARS).alias("order_dollars"))
        .orderBy(*linguistic_order("category_name", "product_name"))
    )


def source_slice_rows(
    lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    employees: DataFrame,
    customers: DataFrame,
    where: Slice,
) -> DataFrame:
    """Order lines in the slice with product, category, title and country.

    The slice's dimension roles map onto source tables: product and category
    attributes onto products/categories, ``day.month`` onto the order date,
    employee onto employees and customer onto customers.
    """
    prod_pred = where.predicate("product")
    cats = categories.select("category_id", "category_name")
    prods = products.select("product_id", "product_name", "category_id").join(cats, "category_id")
    if prod_pred is not None:
        prods = prods.where(prod_pred)
    emp_pred = where.predicate("employee")
    emps = employees.select("employee_id", "title")
    if emp_pred is not None:
        emps = emps.where(emp_pred)
    cust_pred = where.predicate("customer")
    custs = customers.select("customer_id", "country")
    if cust_pred is not None:
        custs = custs.where(cust_pred)
    rows = lines
    months = where.members.get("day", {}).get("month")
    if months:
        rows = rows.where(F.month("order_date").isin(list(months)))
    years = where.members.get("day", {}).get("year")
    if years:
        rows = rows.where(F.year("order_date").isin(list(years)))
    return rows.join(prods, "product_id").join(emps, "employee_id").join(custs, "customer_id")


def source_slice_detail(rows: DataFrame) -> DataFrame:
    return rows.select("order_id", "product_name", "category_id", "order_date", "title", "country")


def source_slice_total(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast(DOLLARS).alias("total_sales")
    )


def source_by_category_month(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Dollars per (year, month, category_name) of the order date, from the source."""
    rows = lines.join(products.select("product_id", "category_id"), "product_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    return rows.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "category_name",
    ).agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(DOLLARS).alias("order_dollars"))
