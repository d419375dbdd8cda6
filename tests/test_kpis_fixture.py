"""The seventeen KPIs on the hand-made fixture, rows compared in order."""

from __future__ import annotations

import pytest

from cartlens.plans import kpis
from tests.conftest import normalize
from tests.fixture_tables import CART_ROWS, frames

EXPECTED = {
    "abandonment_rate": [(12, 5, 41.67)],
    "abandonment_by_session_length": [
        ("01: <5", 1, 20.0), ("02: 5-15", 1, 20.0), ("03: 15-30", 1, 20.0), ("04: 30+", 2, 40.0),
    ],
    "abandonment_by_device": [("Desktop", 4, 2, 50.0, 40.0), ("Mobile", 7, 3, 42.86, 60.0)],
    "gross_revenue": [(2250.0,)],
    "abandonment_by_cart_value": [
        ("01: <300", 5, 2, 40.0, 40.0), ("02: 300-600", 3, 1, 33.33, 20.0),
        ("03: 600-900", 2, 1, 50.0, 20.0), ("04: 900+", 2, 1, 50.0, 20.0),
    ],
    "abandonment_by_traffic_source": [
        (None, 1, 1, 100.0, 20.0), ("Email", 4, 2, 50.0, 40.0),
        ("Social", 2, 1, 50.0, 20.0), ("Ads", 5, 1, 20.0, 20.0),
    ],
    "customers_by_device_gender": [
        ("Desktop", "Male", 1, 100.0), ("Mobile", "Female", 2, 66.67), ("Mobile", "Male", 1, 33.33),
    ],
    "revenue_by_category": [("A", 2100.0), ("B", 100.0)],
    "top_products_by_revenue": [
        ("A", 4, "P4", 900.0, 1), ("A", 3, "P3", 600.0, 2), ("A", 1, "P1", 300.0, 3),
        ("B", 5, "P5", 100.0, 1),
    ],
    "top_products_by_units": [
        ("A", 4, "P4", 5, 1), ("A", 1, "P1", 2, 2), ("A", 2, "P2", 2, 3), ("B", 5, "P5", 1, 1),
    ],
    "avg_cart_value": [(370.91,)],
    "avg_session_minutes": [(18.36,)],
    "avg_items_per_cart": [(2.09,)],
    "city_summary": [
        ("Alpha", 2, 1250.0, 625.0), ("Beta", 1, 900.0, 900.0), ("Gamma", 1, 0.0, 0.0),
    ],
    "revenue_by_device": [("Mobile", 1250.0), ("Desktop", 900.0)],
    "revenue_by_month": [
        ("2024-01", 300.0), ("2024-02", 900.0), ("2024-12", 900.0), ("2025-01", 150.0),
    ],
    "traffic_source_summary": [
        ("Ads", 2, 1250.0), ("Email", 2, 900.0), ("Social", 2, 100.0), (None, 1, 0.0),
    ],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_fixture_rows_in_order(spark, name):
    carts, customers, products = frames(spark)
    got = [tuple(normalize(v) for v in r) for r in kpis.compute(name, carts, customers, products).collect()]
    assert got == EXPECTED[name]


def test_empty_carts(spark):
    carts, customers, products = frames(spark, carts=[])
    assert kpis.abandonment_rate(carts).collect()[0] == (0, None, None)
    assert kpis.gross_revenue(carts).collect()[0] == (None,)
    assert kpis.avg_cart_value(carts).collect()[0] == (None,)
    assert kpis.abandonment_by_device(carts, customers).count() == 0
    assert [r.revenue for r in kpis.city_summary(carts, customers).collect()] == [0.0, 0.0, 0.0]


def test_only_completed_gives_null_shares(spark):
    carts, customers, _ = frames(spark, carts=[r for r in CART_ROWS if r[8] == 0])
    rows = kpis.abandonment_by_device(carts, customers).collect()
    assert rows and all(r.share_of_abandoned_pct is None for r in rows)
    assert all(r.abandonment_pct == 0.0 for r in rows)


def test_only_abandoned_has_no_revenue_rows(spark):
    carts, customers, products = frames(spark, carts=[r for r in CART_ROWS if r[8] == 1])
    assert kpis.revenue_by_category(carts, products).count() == 0
    assert kpis.revenue_by_month(carts).count() == 0
    assert kpis.gross_revenue(carts).collect()[0] == (None,)


def test_band_and_channel_counts_add_up(spark):
    carts, _, _ = frames(spark)
    total = kpis.abandonment_rate(carts).collect()[0].total_carts
    for df in (kpis.abandonment_by_cart_value(carts), kpis.abandonment_by_traffic_source(carts)):
        assert sum(r.total_carts for r in df.collect()) == total


@pytest.mark.parametrize("source", ["fixture", "odd"])
def test_published_report_round_trips_every_kpi(spark, data_root, source, tmp_path):
    from cartlens.plans import views
    from cartlens.sources.tables import CartTables
    from tests.conftest import table_dir

    if source == "fixture":
        carts, customers, products = frames(spark)
    else:
        t = CartTables(spark, table_dir(data_root, "odd"))
        carts, customers, products = t.carts, t.customers, t.products
    out = str(tmp_path / "report")
    counts = {r.view_name: r.row_count for r in
              views.publish_report(spark, carts, customers, products, out).collect()}
    assert set(counts) == set(views.KPI_NAMES)
    for name in views.KPI_NAMES:
        want = kpis.compute(name, carts, customers, products)
        got = views.read_report(spark, out, name)
        # Parquet reads every column back as nullable; names and types must hold.
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema], name
        rows = sorted(map(repr, got.collect()))
        assert rows == sorted(map(repr, want.collect())), name
        assert counts[name] == len(rows), name
