"""Sketch-based summaries against exact answers, and the order operators
against brute force on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cartlens.plans import approx
from cartlens.sources.tables import CartTables
from tests.conftest import table_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def carts(spark, data_root, request):
    return CartTables(spark, table_dir(data_root, request.param)).carts


def test_distinct_customers_within_bounds(carts):
    exact = {r[0]: r[1] for r in carts.groupBy("traffic_source").agg(F.count_distinct("customer_id")).collect()}
    got = approx.approx_distinct_customers_by_source(carts).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.traffic_source]
        if e <= 100:
            assert r.approx_customers == e
        else:
            assert abs(r.approx_customers - e) <= 0.05 * e


def test_value_quantiles_rank_bound(carts):
    values = np.sort(np.array([float(r[0]) for r in carts.where("cart_value IS NOT NULL").select("cart_value").collect()]))
    n = len(values)
    for r in approx.cart_value_quantiles(carts).collect():
        lo = np.searchsorted(values, r.cart_value, side="left") + 1
        hi = np.searchsorted(values, r.cart_value, side="right")
        assert hi >= lo, "value must come from the data"
        best = min(abs(rank - r.quantile * n) for rank in (lo, hi, min(max(round(r.quantile * n), lo), hi)))
        assert best <= 0.001 * n + 1


def test_heavy_customers_bounds(carts):
    n = carts.count()
    exact = {r[0]: r[1] for r in carts.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.approx_carts for r in approx.approx_heavy_customers(carts).collect()}
    for cid, c in exact.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.009 * n:
            assert cid not in got
    for cid, a in got.items():
        assert abs(a - exact[cid]) <= 0.001 * n


def test_heavy_customers_many_partitions_skewed(spark):
    rng = random.Random(3)
    # Made-up carts: customer 1 holds a third of the rows.
    ids = [1] * 3000 + [rng.randint(2, 400) for _ in range(6000)] + [None] * 50
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "customer_id long").repartition(7)
    got = {r.customer_id: r.approx_carts for r in approx.approx_heavy_customers(df).collect()}
    assert got[1] > 0.33 * len(ids) - 0.001 * len(ids)
    exact = pd.Series([i for i in ids if i is not None]).value_counts()
    for cid, c in exact.items():
        if c >= 0.01 * len(ids):
            assert cid in got
