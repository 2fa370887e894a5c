"""A tiny operational source written to Parquet, with rows worked out by hand.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starwright.sources.schemas import SOURCE_SCHEMAS

D = dt.date


def _customer(cid, country):
    return (cid, f"Company {cid}", "Contact", "Owner", "1 Street", "City", None, "11111", country, "555", None)


def _employee(eid, title):
    return (eid, f"Last{eid}", f"First{eid}", title, "Ms.", D(1970, 1, 1), D(1990, 1, 1), "2 Road",
            "Town", None, "22222", "Germany", "555", "1", "notes", None)


def _order(oid, cust, emp, ordered, shipped, via):
    return (oid, cust, emp, ordered, ordered, shipped, via, Decimal("1.00"), "n", "a", "c", None, "p", "x")


ROWS = {
    "categories": [(1, "Drinks", "d"), (2, "Pantry", "p")],
    "products": [
        (10, "Cider", 1, "1", Decimal("5.00"), 1, 0, 0, False),
        (11, "Pâte", 2, "1", Decimal("3.00"), 1, 0, 0, False),
        (12, "Pesto", 2, "1", Decimal("4.00"), 1, 0, 0, False),
        (13, "Orphan", None, "1", Decimal("1.00"), 1, 0, 0, False),
    ],
    "customers": [_customer("AAAAA", "Germany"), _customer("BBBBB", "Spain")],
    "employees": [_employee(1, "Sales Representative"), _employee(2, "Sales Manager")],
    "shippers": [(1, "North Freight", "555-0101"), (2, "Bay Cargo", "555-0102")],
    "order_headers": [
        _order(100, "AAAAA", 1, D(1997, 1, 10), D(1997, 1, 12), 1),
        _order(101, "AAAAA", 1, D(1997, 1, 10), D(1997, 2, 1), 2),
        _order(102, "BBBBB", 2, D(1997, 1, 31), None, 1),
        _order(103, "AAAAA", 1, D(1998, 4, 2), D(1998, 4, 3), 1),
    ],
    "order_details": [
        (100, 10, Decimal("4.50"), 2, 0.0),
        (101, 10, Decimal("4.00"), 3, 0.0),
        (101, 11, Decimal("3.00"), 1, 0.0),
        (102, 12, Decimal("4.00"), 5, 0.0),
        (102, 13, Decimal("1.00"), 9, 0.0),
        (103, 10, Decimal("5.00"), 4, 0.0),
    ],
    "shipper_changes": [
        (1, 1, "Update", D(2001, 3, 9), 1, "Harbour Lines", "555-0171"),
        (2, 1, "Insert", D(2001, 3, 9), 7, "Ridgeway Couriers", "555-0172"),
    ],
}


def write_small_source(spark: SparkSession, folder: str, rows: dict | None = None) -> str:
    """Write every table as ``<folder>/<name>.parquet``; return the folder."""
    for name, data in (rows or ROWS).items():
        spark.createDataFrame(data, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
