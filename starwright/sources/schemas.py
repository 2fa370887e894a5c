"""Declared schemas of the operational source tables.

The warehouse never infers a schema: every source is read with the types
below, and a file that does not carry them fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()

ORDER_HEADERS = _fields(
    ("order_id", _L),
    ("customer_id", _S),
    ("employee_id", _L),
    ("order_date", _D),
    ("required_date", _D),
    ("shipped_date", _D),
    ("ship_via", _L),
    ("freight", MONEY),
    ("ship_name", _S),
    ("ship_address", _S),
    ("ship_city", _S),
    ("ship_region", _S),
    ("ship_postal_code", _S),
    ("ship_country", _S),
)

ORDER_DETAILS = _fields(
    ("order_id", _L),
    ("product_id", _L),
    ("unit_price", MONEY),
    ("quantity", _I),
    ("discount", T.FloatType()),
)

PRODUCTS = _fields(
    ("product_id", _L),
    ("product_name", _S),
    ("category_id", _L),
    ("quantity_per_unit", _S),
    ("unit_price", MONEY),
    ("units_in_stock", _I),
    ("units_on_order", _I),
    ("reorder_level", _I),
    ("discontinued", T.BooleanType()),
)

CATEGORIES = _fields(
    ("category_id", _L),
    ("category_name", _S),
    ("description", _S),
)

CUSTOMERS = _fields(
    ("customer_id", _S),
    ("company_name", _S),
    ("contact_name", _S),
    ("contact_title", _S),
    ("address", _S),
    ("city", _S),
    ("region", _S),
    ("postal_code", _S),
    ("country", _S),
    ("phone", _S),
    ("fax", _S),
)

EMPLOYEES = _fields(
    ("employee_id", _L),
    ("last_name", _S),
    ("first_name", _S),
    ("title", _S),
    ("title_of_courtesy", _S),
    ("birth_date", _D),
    ("hire_date", _D),
    ("address", _S),
    ("city", _S),
    ("region", _S),
    ("postal_code", _S),
    ("country", _S),
    ("home_phone", _S),
    ("extension", _S),
    ("notes", _S),
    ("reports_to", _L),
)

SHIPPERS = _fields(
    ("shipper_id", _L),
    ("company_name", _S),
    ("phone", _S),
)

SHIPPER_CHANGES = _fields(
    ("change_seq", _L),
    ("changes_id", _L),
    ("change_type", _S),
    ("change_date", _D),
    ("shipper_id", _L),
    ("company_name", _S),
    ("phone", _S),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "customers": CUSTOMERS,
    "employees": EMPLOYEES,
    "shippers": SHIPPERS,
    "shipper_changes": SHIPPER_CHANGES,
}

SHIPPER_DIMENSION = _fields(("shipper_key", _L), *((f.name, f.dataType) for f in SHIPPERS.fields))

# Versioned (type 2) shipper dimension.
SHIPPER_HISTORY = _fields(
    ("shipper_key", _L),
    ("shipper_id", _L),
    ("company_name", _S),
    ("phone", _S),
    ("effective_date", _D),
    ("expiry_date", _D),
    ("is_current", T.BooleanType()),
)

# The sales fact: four surrogate keys, their natural values and two measures.
SALES_FACT = _fields(
    ("product_key", _L),
    ("employee_key", _L),
    ("customer_key", _L),
    ("day_key", _L),
    ("product_id", _L),
    ("employee_id", _L),
    ("customer_id", _S),
    ("full_date", _D),
    ("quantity_ordered", _L),
    ("order_dollars", T.DecimalType(38, 2)),
)
