"""Fact loads: order lines summed to a grain, natural keys swapped for surrogates.

:func:`build_fact` loads the order and shipment facts.  It sums the lines to their
*natural* grain first (one shuffle, with map-side partial aggregation), then
swaps natural keys for surrogate keys with inner joins.  Because every
dimension row carries exactly one natural key value, each (natural grain,
matched dimension rows) combination is one surrogate grain, so no second
aggregation is needed after the lookups, and the lookups see pre-aggregated
rows instead of raw lines.  A line that misses any dimension drops out; a
natural key repeated in a dimension yields one fact row per dimension row.
:func:`fact_sales` gives the same kind of rows, kept together by month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOLLARS = "decimal(38,2)"
COUNT = "bigint"


@dataclass(frozen=True)
class Lookup:
    """How a line finds its row in one dimension.

    ``on`` maps line columns to the dimension's natural columns; ``show`` maps
    output names to line columns whose (equal) values the fact displays.
    """

    dimension: DataFrame
    key: str
    on: Mapping[str, str]
    show: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Measure:
    """An additive measure: ``sum(expr)`` cast to ``dtype``; NULL terms are skipped.

    ``expr`` is a SQL expression over line columns.
    """

    name: str
    expr: str
    dtype: str


def distinct_orders(order_headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order rows counted once, narrowed to ``columns`` (which include ``order_id``).

    The export repeats some orders as identical rows.  Hash-partitioning on
    ``order_id`` before the distinct satisfies both the distinct and the
    following join with the lines, so the orders are shuffled only once.
    """
    cols = list(dict.fromkeys(["order_id", *columns]))
    return order_headers.select(*cols).repartition("order_id").distinct()


#: Order lines that one task joins with their orders.
LINES_PER_SHARE = 1_000_000


def orders_for_lines(order_headers: DataFrame, order_details: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`distinct_orders` in shares small enough to meet their lines in one task each.

    The number of shares follows the number of lines, so a task's memory does not
    grow with the tables.  Few lines are left to adaptive execution, which gives
    every core a part.  The lines must not be partitioned yet: they follow the orders.
    """
    shares = -(-order_details.count() // LINES_PER_SHARE)
    if shares <= order_headers.sparkSession.sparkContext.defaultParallelism:
        return distinct_orders(order_headers, columns)
    cols = list(dict.fromkeys(["order_id", *columns]))
    return order_headers.select(*cols).repartition(shares, "order_id").distinct()


def order_lines(
    order_details: DataFrame, orders: DataFrame, line_columns: Sequence[str] = ()
) -> DataFrame:
    """Each order line joined with its (distinct) order; lines without one drop."""
    lines = order_details.select(
        *list(dict.fromkeys(["order_id", "product_id", "unit_price", "quantity", *line_columns]))
    )
    return lines.join(orders, "order_id", "inner")


def sum_measure(m: Measure) -> Column:
    return F.sum(F.expr(m.expr)).cast(m.dtype).alias(m.name)


def build_fact(
    lines: DataFrame,
    lookups: Sequence[Lookup],
    measures: Sequence[Measure],
) -> DataFrame:
    """Sum ``lines`` to the grain of ``lookups``' surrogate keys.

    Output columns: each lookup's key, then each lookup's ``show`` columns,
    then the measures.  Each task sums its own lines before the shuffle, so a
    product with very many lines sends only its partial sums.
    """
    grain = list(dict.fromkeys(c for lk in lookups for c in lk.on))
    summed = lines.groupBy(*grain).agg(*[sum_measure(m) for m in measures])
    for lk in lookups:
        # Rename the dimension's natural columns to the line's names so the
        # join is a plain equi-join on shared names.
        dim = lk.dimension.select(
            F.col(lk.key), *[F.col(dcol).alias(lcol) for lcol, dcol in lk.on.items()]
        )
        summed = summed.join(dim, list(lk.on), "inner")
    out = [F.col(lk.key) for lk in lookups]
    out += [F.col(src).alias(name) for lk in lookups for name, src in lk.show.items()]
    out += [F.col(m.name) for m in measures]
    return summed.select(*out)


# --------------------------------------------------------------------------
# The three facts of the order marts.

QUANTITY_ORDERED = Measure("quantity_ordered", "quantity", COUNT)
ORDER_DOLLARS = Measure("order_dollars", "quantity * unit_price", DOLLARS)
QUANTITY_SHIPPED = Measure("quantity_shipped", "quantity", COUNT)


def product_lookup(dim_product: DataFrame) -> Lookup:
    return Lookup(dim_product, "product_key", {"product_id": "product_id"}, {"product_id": "product_id"})


def employee_lookup(dim_employee: DataFrame) -> Lookup:
    return Lookup(dim_employee, "employee_key", {"employee_id": "employee_id"}, {"employee_id": "employee_id"})


def customer_lookup(dim_customer: DataFrame) -> Lookup:
    return Lookup(dim_customer, "customer_key", {"customer_id": "customer_id"}, {"customer_id": "customer_id"})


def day_lookup(dim_day: DataFrame, date_col: str = "order_date") -> Lookup:
    return Lookup(dim_day, "day_key", {date_col: "full_date"}, {"full_date": date_col})


def shipper_lookup(dim_shipper: DataFrame) -> Lookup:
    return Lookup(dim_shipper, "shipper_key", {"ship_via": "shipper_id"}, {"shipper_id": "ship_via"})


def _reorder(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    return fact.select(*columns)


SALES_COLUMNS = (
    "product_key", "employee_key", "customer_key", "day_key", "product_id",
    "employee_id", "customer_id", "full_date", "quantity_ordered", "order_dollars",
)
ORDERS_COLUMNS = (
    "product_key", "customer_key", "day_key", "product_id", "customer_id",
    "full_date", "quantity_ordered",
)
SHIPMENTS_COLUMNS = (
    "product_key", "customer_key", "day_key", "shipper_key", "product_id",
    "customer_id", "full_date", "shipper_id", "quantity_shipped",
)


def sales_lines(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    orders = distinct_orders(order_headers, ["customer_id", "employee_id", "order_date"])
    return order_lines(order_details, orders)


#: Orders of one month that are summed together; a busier month is shared out.
ORDERS_PER_SHARE = 250_000


def month_of(date_col: str) -> Column:
    """``yyyymm`` of a date."""
    return F.year(date_col) * 100 + F.month(date_col)


def busy_months(order_headers: DataFrame) -> tuple[dict[int, int], int]:
    """How many shares each month needs that has more than one share of orders, and the number of other months."""
    months = order_headers.groupBy(month_of("order_date").alias("month")).count().dropna().collect()
    busy = {r["month"]: -(-r["count"] // ORDERS_PER_SHARE) for r in months if r["count"] > ORDERS_PER_SHARE}
    return busy, len(months) - len(busy)


def fact_sales(
    order_headers: DataFrame,
    order_details: DataFrame,
    dim_product: DataFrame,
    dim_employee: DataFrame,
    dim_customer: DataFrame,
    dim_day: DataFrame,
) -> DataFrame:
    """Quantity and dollars (quantity x the line's own price) per product, employee, customer, day.

    An order's keys are looked up before it meets its lines, where rows are few.
    The joined lines are then shuffled once, by month and, in busy months, by share.
    Each share holds whole fact rows, so they are summed in place and can be stored
    by month without another shuffle.  It also holds whole orders: their lines stay
    next to each other, so what they have in common takes little room.  Once months are
    busy, every share has a task of its own.
    """

    def keyed(rows: DataFrame, lk: Lookup) -> DataFrame:
        named = [F.col(theirs).alias(ours) for ours, theirs in lk.on.items()]
        return rows.join(lk.dimension.select(lk.key, *named), list(lk.on))

    busy, tasks = busy_months(order_headers)
    share = F.pmod(F.year("full_date") * 12 + F.month("full_date"), F.lit(max(tasks, 1)))
    for month, count in busy.items():
        own = F.pmod(F.hash("customer_key", "employee_key", "day_key"), F.lit(count)) + tasks
        share = F.when(F.col("month") == month, own).otherwise(share)
        tasks += count
    orders = order_headers.select("order_id", "customer_id", "employee_id", "order_date")
    for lookup in (employee_lookup(dim_employee), customer_lookup(dim_customer), day_lookup(dim_day)):
        orders = keyed(orders, lookup)
    lines = keyed(order_lines(order_details, distinct_orders(orders, orders.columns)), product_lookup(dim_product))
    of_order = ("day_key", "customer_key", "employee_key", "employee_id", "customer_id", "full_date")
    lines = (
        lines.withColumnRenamed("order_date", "full_date")
        .withColumn("month", month_of("full_date"))
        .withColumn("share", share)
        .select("month", "share", *of_order, "product_key", "product_id", "quantity", "unit_price")
    )
    lines = lines.repartitionById(tasks, F.col("share")) if busy else lines.repartition("month", "share")
    return (
        lines.groupBy("month", "share", *SALES_COLUMNS[:8])
        .agg(sum_measure(QUANTITY_ORDERED), sum_measure(ORDER_DOLLARS))
        .select(*SALES_COLUMNS)
    )


def fact_orders(
    order_headers: DataFrame,
    order_details: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_day: DataFrame,
) -> DataFrame:
    """Quantity ordered per product, customer and order day of the given calendar."""
    orders = orders_for_lines(order_headers, order_details, ["customer_id", "order_date"])
    fact = build_fact(
        order_lines(order_details, orders),
        [product_lookup(dim_product), customer_lookup(dim_customer), day_lookup(dim_day)],
        [QUANTITY_ORDERED],
    )
    return _reorder(fact, ORDERS_COLUMNS)


def fact_shipments(
    order_headers: DataFrame,
    order_details: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_day: DataFrame,
    dim_shipper: DataFrame,
    date_col: str = "order_date",
) -> DataFrame:
    """Quantity shipped per product, customer, day and shipper, for shipped orders.

    The day is the order date by default; ``date_col="shipped_date"`` dates
    each shipment by the day it left instead.
    """
    orders = orders_for_lines(
        order_headers.where(F.col("shipped_date").isNotNull()),
        order_details,
        ["customer_id", "ship_via", date_col],
    )
    fact = build_fact(
        order_lines(order_details, orders),
        [
            product_lookup(dim_product),
            customer_lookup(dim_customer),
            day_lookup(dim_day, date_col),
            shipper_lookup(dim_shipper),
        ],
        [QUANTITY_SHIPPED],
    )
    return _reorder(fact, SHIPMENTS_COLUMNS)


# --------------------------------------------------------------------------
# Lines a sales fact load drops, and the month-by-month totals check.

def _flag(keys: DataFrame, cols: Sequence[str], flag: str) -> DataFrame:
    """Distinct non-NULL key values with a marker column, for existence checks."""
    present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & F.col(c).isNotNull()
    sel = keys.select(*cols).where(present)
    return sel.distinct().withColumn(flag, F.lit(True))


def classify_sales_lines(
    order_headers: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    employees: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Every order line with ``reason``: the first lookup it fails, or NULL.

    Existence is tested against distinct key sets, so a key repeated in a
    source table never multiplies a line here.  Carries ``order_date`` for
    per-month accounting.
    """
    orders = distinct_orders(order_headers, ["customer_id", "employee_id", "order_date"])
    return classify_lines(order_details, orders, products, categories, employees, customers)


def classify_lines(
    order_details: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    employees: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """:func:`classify_sales_lines` with the distinct orders already prepared."""
    orders = orders.select("order_id", "customer_id", "employee_id", "order_date").withColumn(
        "__has_order", F.lit(True)
    )
    lines = order_details.select("order_id", "product_id", "unit_price", "quantity")
    prods = products.select("product_id", F.col("category_id").alias("__cat")).withColumn(
        "__has_product", F.lit(True)
    )
    cats = _flag(categories.withColumnRenamed("category_id", "__cat"), ["__cat"], "__has_category")
    emps = _flag(employees, ["employee_id"], "__has_employee")
    custs = _flag(customers, ["customer_id"], "__has_customer")
    joined = (
        lines.join(orders, "order_id", "left")
        .join(prods, "product_id", "left")
        .join(cats, "__cat", "left")
        .join(emps, "employee_id", "left")
        .join(custs, "customer_id", "left")
    )
    reason = (
        F.when(F.col("__has_order").isNull(), F.lit("no_order"))
        .when(F.col("__has_product").isNull(), F.lit("no_product"))
        .when(F.col("__has_category").isNull(), F.lit("no_category"))
        .when(F.col("__has_employee").isNull(), F.lit("no_employee"))
        .when(F.col("__has_customer").isNull(), F.lit("no_customer"))
        .when(F.col("order_date").isNull(), F.lit("no_day"))
    )
    return joined.select(
        "order_id", "product_id", "unit_price", "quantity", "order_date",
        reason.alias("reason"),
    )


def unmatched_lines(classified: DataFrame) -> DataFrame:
    """The quarantined lines: one row per dropped line with its first failure."""
    return classified.where(F.col("reason").isNotNull()).select(
        "order_id", "product_id", "unit_price", "quantity", "reason"
    )


def totals_by_month(classified: DataFrame, fact: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Fact dollars against source dollars per (year, month) of the order date.

    ``classified`` is the output of :func:`classify_sales_lines`.  It has every
    line of the source, so one pass over it sums all lines and the dropped ones.
    ``difference`` is ``fact - (source - dropped)``: non-zero only where a line
    matched several dimension rows.  Months come from the source side; missing
    sums are 0.
    """
    zero = F.lit(0).cast(DOLLARS)

    def by_month(df: DataFrame, date_col: str, **sums: Column) -> DataFrame:
        return (
            df.where(F.col(date_col).isNotNull())
            .groupBy(F.year(date_col).alias("year"), F.month(date_col).alias("month"))
            .agg(*[F.coalesce(F.sum(value).cast(DOLLARS), zero).alias(name) for name, value in sums.items()])
        )

    dollars = F.col("quantity") * F.col("unit_price")
    dropped = F.when(F.col("reason").isNotNull(), dollars)
    source = by_month(classified, "order_date", source_dollars=dollars, dropped_dollars=dropped)
    fact_days = fact.select("day_key", "order_dollars").join(
        dim_day.select("day_key", "full_date"), "day_key"
    )
    fact_m = by_month(fact_days, "full_date", fact_dollars=F.col("order_dollars"))
    f = F.coalesce(F.col("fact_dollars"), zero)
    return source.join(fact_m, ["year", "month"], "left").select(
        "year",
        "month",
        "source_dollars",
        f.alias("fact_dollars"),
        "dropped_dollars",
        (f - (F.col("source_dollars") - F.col("dropped_dollars"))).cast(DOLLARS).alias("difference"),
    )


# --------------------------------------------------------------------------
# Merging a later batch into a stored fact at its grain.


def _add_nullable(a: Column, b: Column) -> Column:
    """``a + b`` with SQL ``SUM`` semantics: NULL terms are skipped, all-NULL is NULL."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_at_grain(
    fact: DataFrame, delta: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``delta``'s measures into ``fact`` row by row at ``grain``.

    A full outer join on the grain: rows present on one side keep their
    values, rows on both sides add up, and no grain is ever duplicated.
    Descriptive columns are taken from whichever side has them.
    """
    others = [c for c in fact.columns if c not in grain and c not in measures]
    f = fact.alias("f")
    d = delta.alias("d")
    cond = [F.col(f"f.{g}") == F.col(f"d.{g}") for g in grain]
    joined = f.join(d, cond, "full")
    cols = []
    for c in fact.columns:
        if c in grain or c in others:
            cols.append(F.coalesce(F.col(f"f.{c}"), F.col(f"d.{c}")).alias(c))
        else:
            cols.append(
                _add_nullable(F.col(f"f.{c}"), F.col(f"d.{c}")).cast(
                    fact.schema[c].dataType
                ).alias(c)
            )
    return joined.select(*cols)
