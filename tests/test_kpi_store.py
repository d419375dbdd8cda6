"""Stored KPIs that follow merges, withdrawals and stops, against full recomputation."""

from __future__ import annotations

import datetime as dt

import pytest

from cartlens import jobs
from cartlens.ingest import kpi_store
from cartlens.plans import kpis, views
from cartlens.sources.tables import CartTables
from tests.conftest import rows_equal, table_dir

AT = dt.datetime(2025, 3, 1)


def recomputed(carts, customers, products):
    return kpi_store.long_rows({name: kpis.compute(name, carts, customers, products) for name in views.KPI_NAMES}).collect()


def same(got, want):
    # An array has no order in the row comparison if it holds NULLs.
    ok, why = rows_equal(*[[(r.view_name, repr(r.labels), r.measure, r.value) for r in rows] for rows in (got, want)])
    assert ok, why


def line(batch, number, cart_id, customer="1", value="50.00", source="Chat", abandoned="0", product="1"):
    return (batch, number, AT, cart_id, customer, product, "2025-02-03", value, "2", "9", source, abandoned)


def channels(rows):
    return {r.labels[0] for r in rows if r.view_name == "traffic_source_summary"}


@pytest.mark.parametrize("dataset", ["odd"])
def test_three_moments_of_given_tables(spark, data_root, dataset):
    folder = table_dir(data_root, dataset)
    got = jobs.kpi_incremental_refresh(spark, folder)
    assert got.columns == ["moment", "view_name", "labels", "measure", "value"]
    tables = CartTables(spark, folder)
    states = {"loaded": tables.carts, "merged": jobs.cart_sheet_merge(spark, folder), "withdrawn": jobs.cart_export_withdrawal(spark, folder)}
    rows = got.collect()
    for moment, carts in states.items():
        same([r for r in rows if r.moment == moment], recomputed(carts, tables.customers, tables.products))
