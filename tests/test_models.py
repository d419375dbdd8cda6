"""Model and test-statistic queries against brute force and held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cartlens.plans import models, segments
from cartlens.schema import CARTS, CUSTOMERS
from cartlens.sources.tables import CartTables
from tests.conftest import table_dir


def _newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ beta)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_logistic_fit_matches_brute_force(spark, data_root):
    carts = CartTables(spark, table_dir(data_root, "odd")).carts
    got = {r.term: r for r in models.abandonment_logistic_fit(carts).collect()}
    rows = carts.where(
        "abandoned IN (0, 1) AND session_minutes IS NOT NULL AND cart_value IS NOT NULL AND items_in_cart IS NOT NULL"
    ).select("abandoned", "session_minutes", "cart_value", "items_in_cart").collect()
    y = np.array([r[0] for r in rows], dtype=float)
    x = np.array([[1.0, r[1], float(r[2]) / 100, r[3]] for r in rows])
    want = _newton(x, y)
    assert {r.rows_used for r in got.values()} == {len(rows)}
    for term, w in zip(models.LOGISTIC_TERMS, want):
        assert math.isclose(got[term].coefficient, w, rel_tol=1e-4, abs_tol=1e-6)


def test_logistic_fit_empty_with_one_outcome(spark):
    rows = [(i, 1, 1, dt.datetime(2024, 1, 1), Decimal("10.00"), 1, i, "Ads", 1, dt.datetime(2024, 1, 2))
            for i in range(20)]
    assert models.abandonment_logistic_fit(spark.createDataFrame(rows, CARTS)).count() == 0


@pytest.mark.parametrize("x,dof,want", [
    (3.841458820694124, 1, 0.05), (6.6348966010212145, 1, 0.01), (5.991464547107979, 2, 0.05),
    (11.070497693516351, 5, 0.05), (0.0, 3, 1.0), (124.342113404, 100, 0.05),
])
def test_chi_square_upper_tail(x, dof, want):
    assert math.isclose(segments.chi_square_upper_tail(x, dof), want, rel_tol=1e-7)


def test_chi_square_statistic_matches_full_table(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    t = CartTables(spark, folder)
    got = {r.segmentation: r for r in segments.abandonment_segment_chi_square(t.carts, t.customers).collect()}
    cells = t.carts.where("abandoned IN (0, 1)").groupBy("traffic_source", "abandoned").count().toPandas()
    observed = cells.groupby([cells["traffic_source"].fillna("<NULL>"), "abandoned"])["count"].sum().unstack(fill_value=0)
    n = observed.values.sum()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
    chi = ((observed.values - expected) ** 2 / expected).sum()
    r = got["traffic_source"]
    assert r.n == n
    assert math.isclose(r.chi_square, chi, rel_tol=1e-9)
    assert r.degrees_of_freedom == (observed.shape[0] - 1) * (observed.shape[1] - 1)
    assert math.isclose(r.p_value, segments.chi_square_upper_tail(chi, r.degrees_of_freedom), rel_tol=1e-9)


def _made_up_carts(spark, n=3000, seed=1):
    """Made-up carts whose abandonment depends on session length."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        minutes = rng.randint(1, 60)
        flag = 1 if rng.random() < 1 / (1 + math.exp(-(minutes - 30) / 4)) else 0
        rows.append((i, i % 50, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 300),
                     Decimal(rng.randint(100, 90000)) / 100, rng.randint(1, 5), minutes,
                     rng.choice(["Ads", "Email", "social "]), flag, dt.datetime(2024, 12, 1)))
    customers = [(c, 20 + c, "F" if c % 2 else "Male", "X", "Mobile" if c % 3 else "Desktop") for c in range(50)]
    return spark.createDataFrame(rows, CARTS), spark.createDataFrame(customers, CUSTOMERS)


def test_abandonment_model_held_out_accuracy(spark):
    carts, customers = _made_up_carts(spark)
    scored = models.abandonment_model(carts, customers)
    assert scored.count() == carts.count()
    test = scored.where("split = 'test'").toPandas()
    assert 0.1 * len(scored.toPandas()) < len(test) < 0.3 * len(scored.toPandas())
    accuracy = (test["predicted"] == test["abandoned"]).mean()
    assert accuracy > 0.8


def test_driver_ranking_puts_the_real_driver_first(spark):
    carts, customers = _made_up_carts(spark, seed=2)
    ranked = models.abandonment_driver_ranking(carts, customers).orderBy("rank").collect()
    assert ranked[0].factor == "session_minutes"
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]


def test_customer_segments_assign_nearest_centre(spark, data_root):
    carts = CartTables(spark, table_dir(data_root, "sf0.01")).carts
    seg = models.customer_segments(carts).toPandas()
    buyers = carts.where("abandoned = 0 AND customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert len(seg) == buyers and seg["customer_id"].is_unique
    assert set(seg["segment"]) <= {0, 1, 2, 3} and seg["segment"].nunique() >= 2
    feats = np.column_stack([
        np.log1p(seg["recency_days"]), np.log1p(seg["frequency"]),
        np.sign(seg["monetary"]) * np.log1p(np.abs(seg["monetary"])), seg["abandonment_pct"].fillna(0),
    ])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    centres = np.array([z[seg["segment"] == s].mean(axis=0) for s in sorted(seg["segment"].unique())])
    labels = sorted(seg["segment"].unique())
    nearest = np.array(labels)[np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == seg["segment"].to_numpy()).mean() > 0.99


def test_models_score_after_an_observation_in_the_session(spark, data_root):
    # Observed metrics give the session state that cannot be serialized;
    # scoring must not ship anything that refers to the session.
    obs = Observation("rows_seen")
    spark.range(10).observe(obs, F.count(F.lit(1)).alias("n")).collect()
    assert obs.get["n"] == 10
    carts, customers = _made_up_carts(spark, n=600, seed=3)
    assert models.abandonment_model(carts, customers).count() == 600
    assert models.abandonment_driver_ranking(carts, customers).count() == len(models.FACTORS)
    real = CartTables(spark, table_dir(data_root, "sf0.001")).carts
    assert models.customer_segments(real).count() > 0


def test_wilson_interval_matches_formula(spark, data_root):
    carts = CartTables(spark, table_dir(data_root, "sf0.01")).carts
    z = segments.Z95
    for r in segments.abandonment_rate_intervals(carts).collect():
        p = r.k / r.n
        c = p + z * z / (2 * r.n)
        s = z * math.sqrt(p * (1 - p) / r.n + z * z / (4 * r.n * r.n))
        d = 1 + z * z / r.n
        assert math.isclose(r.low_pct, 100 * (c - s) / d, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.high_pct, 100 * (c + s) / d, rel_tol=1e-9, abs_tol=1e-9)
        assert r.low_pct <= r.rate_pct <= r.high_pct
