"""Empty tables, values on a fence, very large ids and totals, and positions
that hold whatever Spark does with its shuffles."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from cartlens.plans import approx, products, quality, segments, trends
from cartlens.schema import CARTS
from cartlens.sources.tables import CartTables

DAY = dt.datetime(2024, 1, 5)


def cart(**given):
    row = dict(cart_id=1, customer_id=1, product_id=1, cart_date=DAY, cart_value=Decimal("1.00"), items_in_cart=1,
               session_minutes=1, traffic_source="Ads", abandoned=0, loaded_at=DAY) | given
    return tuple(row[f.name] for f in CARTS.fields)


def test_empty_tables_keep_their_fixed_rows(spark, data_root):
    t = CartTables(spark, os.path.join(data_root, "sf0.001"))
    none = t.carts.limit(0)
    assert [r.cart_value for r in approx.cart_value_quantiles(none).collect()] == [None] * 5
    assert {(r.total_rows, r.null_rows, r.distinct_values) for r in quality.cart_null_profile(none).collect()} == {(0, 0, 0)}
    assert [r.level for r in products.revenue_rollup_category_product(none, t.products).collect()] == ["all"]
    assert [r.level for r in segments.abandonment_cube_device_source(none, t.customers).collect()] == ["all"]


def test_month_without_values_is_not_zero(spark):
    carts = spark.createDataFrame([cart(), cart(cart_date=dt.datetime(2024, 2, 1), cart_value=None), cart(cart_date=dt.datetime(2024, 4, 1))], CARTS)
    assert [r.revenue for r in trends.revenue_month_over_month(carts).collect()] == [1.0, None, 0.0, 1.0]


def test_value_on_the_fence_is_inside(spark):
    # Quartiles 0.20 and 0.40, so the upper fence is exactly 1.00.
    values = ("0.10", "0.20", "0.30", "0.40", "1.00")
    carts = spark.createDataFrame([cart(cart_value=Decimal(v)) for v in values], CARTS)
    assert quality.cart_value_outliers(carts).isEmpty()


def test_ids_beyond_double_precision(spark):
    carts = spark.createDataFrame([cart(customer_id=c) for c in [9007199254740993] * 5 + [None] * 3], CARTS)
    assert [tuple(r) for r in approx.approx_heavy_customers(carts).collect()] == [(9007199254740993, 5)]
