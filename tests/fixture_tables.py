"""A hand-made set of twelve carts, four customers and six products that
covers band edges, orphan keys, NULL measures, a NULL flag, a customer with
no cart, a category with no sale and ties at third place."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartlens.schema import CARTS, CUSTOMERS, PRODUCTS

CUSTOMER_ROWS = [
    (1, 30, "Female", "Alpha", "Mobile"),
    (2, 41, "Male", "Alpha", "Desktop"),
    (3, 25, "Male", "Beta", "Mobile"),
    (4, 52, "Female", "Gamma", "Mobile"),
]

PRODUCT_ROWS = [
    (1, "P1", "A", Decimal("10.00")),
    (2, "P2", "A", Decimal("20.00")),
    (3, "P3", "A", Decimal("30.00")),
    (4, "P4", "A", Decimal("40.00")),
    (5, "P5", "B", Decimal("50.00")),
    (6, "P6", "C", Decimal("60.00")),
]


def _d(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


_LOADED = _d("2025-02-01 00:00:00")

# cart_id, customer_id, product_id, cart_date, cart_value, items, minutes, source, abandoned
_CARTS = [
    (1, 1, 1, "2024-01-31", "299.99", 1, 4, "Ads", 1),
    (2, 1, 1, "2024-01-31", "300.00", 2, 5, "Ads", 0),
    (3, 2, 2, "2024-02-01", "300.00", 2, 14, "Email", 0),
    (4, 2, 3, "2024-02-29", "600.00", 2, 15, "Email", 0),
    (5, 3, 4, "2024-12-31", "900.00", 5, 29, "Ads", 0),
    (6, 3, 5, "2024-12-31", "899.99", 3, 30, "Social", 1),
    (7, 99, 5, "2025-01-01", "100.00", 1, 60, "Social", 0),
    (8, 1, 99, "2025-01-01", "50.00", 1, 10, "Ads", 0),
    (9, 2, 6, "2025-01-02", None, None, None, None, 1),
    (10, 3, 5, "2025-01-02", "599.99", 4, 5, "Email", 1),
    (11, 1, 2, "2025-01-03", "10.00", 1, 15, "Ads", None),
    (12, 2, 1, "2025-01-03", "20.00", 1, 15, "Email", 1),
]

CART_ROWS = [
    (cid, cust, prod, _d(day + " 00:00:00"), Decimal(v) if v is not None else None,
     items, mins, src, flag, _LOADED)
    for cid, cust, prod, day, v, items, mins, src, flag in _CARTS
]


def frames(spark, carts=None):
    """(carts, customers, products) DataFrames; ``carts`` may replace the rows."""
    return (
        spark.createDataFrame(CART_ROWS if carts is None else carts, CARTS),
        spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
    )
