"""Physical plan checks: no Python evaluation in the KPI plans, top-k
pushed below the shuffle, filters and column pruning at the scan, and
dimension joins fed by aggregated carts."""

from __future__ import annotations

import pytest

from cartlens.plans import kpis, quality
from cartlens.sources.tables import CartTables
from tests.conftest import table_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return CartTables(spark, table_dir(data_root, "sf0.01"))


@pytest.mark.parametrize("name", sorted(kpis.KPI_INPUTS))
def test_no_python_in_kpis(tables, name):
    plan = _plan(kpis.compute(name, tables.carts, tables.customers, tables.products))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_uses_window_group_limit(tables):
    plan = _plan(kpis.top_products_by_revenue(tables.carts, tables.products))
    assert "WindowGroupLimit" in plan


def test_revenue_filter_and_columns_reach_the_scan(tables):
    df = kpis.revenue_by_month(tables.carts)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(abandoned), EqualTo(abandoned,0)]" in text
    assert "ReadSchema: struct<cart_date:timestamp,cart_value:decimal(18,2),abandoned:bigint>" in text


def test_device_join_sees_aggregated_carts(tables):
    plan = kpis.abandonment_by_device(tables.carts, tables.customers)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [customer_id" in plan[join_at:]


def test_column_profile_counts_each_column_in_its_own_type(tables):
    plan = quality.cart_null_profile(tables.carts)._jdf.queryExecution().optimizedPlan().toString()
    # Rows of all columns in one aggregate would put every distinct value of a split in one task's memory.
    assert "Expand" not in plan and "as string" not in plan
    assert "Aggregate [cart_id" in plan and "Aggregate [loaded_at" in plan
