"""KPI views that outlive the session that published them."""

from __future__ import annotations

import os

import pytest

from cartlens import jobs
from cartlens.plans import kpis, views
from tests.conftest import table_dir


@pytest.mark.parametrize("dataset", ["odd"])
def test_published_totals_are_those_of_the_merged_table(spark, data_root, dataset):
    folder = table_dir(data_root, dataset)
    got = {r.view_name: r for r in jobs.kpi_view_publication(spark, folder).collect()}
    assert set(got) == set(views.KPI_NAMES)
    merged = jobs.cart_sheet_merge(spark, folder)
    customers, products = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("customers", "products"))
    for name, row in got.items():
        want = kpis.compute(name, merged, customers, products).collect()
        assert row.row_count == len(want)
    revenue = kpis.gross_revenue(merged).first()[0]
    assert got["gross_revenue"].measure_total == revenue and got["abandonment_rate"].measure_total == merged.count()
