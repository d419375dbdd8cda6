"""Attribution, product sets, suggestions and the row-before operator, against
small cases solved by hand or by brute force."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from cartlens.operators.best_products import best_products
from cartlens.plans import attribution, baskets
from cartlens.schema import CARTS

DAY = dt.datetime(2025, 1, 1)


def carts(spark, rows):
    """Made-up carts from (customer, product, day, channel, abandoned)."""
    return spark.createDataFrame(
        [(i, c, p, DAY + dt.timedelta(days=d), Decimal(5), 1, 5, source, left, DAY) for i, (c, p, d, source, left) in enumerate(rows)], CARTS)


def test_effects_of_a_chain_solved_by_hand():
    # Half of all paths go Ads, Email, bought; the others are lost after Ads.
    effects = attribution.removal_effects({("start", "Ads"): 2, ("Ads", "Email"): 1}, {"Email": 1}, {"Ads": 1})
    assert effects == pytest.approx({"Ads": 1.0, "Email": 1.0})
    # From the start one in two goes to each channel, and each sells to one in two.
    effects = attribution.removal_effects({("start", "Ads"): 2, ("start", "Email"): 2}, {"Ads": 1, "Email": 1}, {"Ads": 1, "Email": 1})
    assert effects == pytest.approx({"Ads": 0.5, "Email": 0.5})
    assert attribution.removal_effects({("start", "Ads"): 2}, {}, {"Ads": 2}) == {"Ads": None}


def test_channels_share_the_completed_carts(spark):
    rows = [(1, 1, 1, "ads", 1), (1, 1, 2, "Email?x=1", 0), (2, 1, 1, "Ads", 1), (None, 1, 1, "Ads", 0), (3, 1, 1, "Ads", None)]
    got = {r.channel: tuple(r)[1:] for r in attribution.channel_attribution(carts(spark, rows)).collect()}
    assert got == {"Ads": (2, 0, pytest.approx(1.0), pytest.approx(0.5)), "Email": (1, 1, pytest.approx(1.0), pytest.approx(0.5))}


def test_product_sets_equal_brute_force(spark):
    pick = random.Random(2)
    rows = [(c, pick.choice([1, 1, 2, 2, 3, 4, 5, 6]), 1, "Ads", 0) for c in range(60) for _ in range(5)] + [(c, 9, 1, "Ads", 1) for c in range(60)]
    own = collections.defaultdict(set)
    for c, p, *_, left in rows:
        if not left:
            own[c].add(p)
    held = collections.Counter(s for items in own.values() for n in range(1, 7) for s in itertools.combinations(sorted(items), n))
    want = {s: n for s, n in held.items() if len(s) > 1 and n >= 8}
    found = baskets.product_sets_bought_together(carts(spark, rows), least=8).collect()
    assert {tuple(r.products): r.customers for r in found} == want and len(found) == len(want) > 5
    for r in found:
        share = 1.0
        for p in r.products:
            share *= held[(p,)] / 60
        assert r.lift == pytest.approx(r.customers / 60 / share)
    assert baskets.product_sets_bought_together(carts(spark, rows).limit(0)).count() == 0


def test_suggestions_beat_the_most_popular_products(spark):
    pick = random.Random(3)
    rows, held_out = [], {}
    for c in range(120):
        liked = [p for p in range(60) if p % 4 == c % 4]
        own = pick.sample(liked, 8)
        held_out[c] = own[0]
        rows += [(c, 10**10 + p, 1, "Ads", 0) for p in own[1:]]
    got = baskets.product_suggestions(carts(spark, rows), k=8).collect()
    bought = {(c, p) for c, p, *_ in rows}
    assert not [r for r in got if (r.customer_id, r.product_id) in bought]
    assert collections.Counter(r.customer_id for r in got) == dict.fromkeys(range(120), 8)
    hits = sum(r.product_id == 10**10 + held_out[r.customer_id] for r in got)
    popular = [p for p, _ in collections.Counter(p for _, p, *_ in rows).most_common()]
    by_popularity = sum(10**10 + held_out[c] in [p for p in popular if (c, p) not in bought][:8] for c in range(120))
    assert hits > 2 * by_popularity


def test_suggestions_do_not_pair_every_customer_with_every_product(spark, capsys):
    pick = random.Random(4)
    rows = [(c, pick.randrange(20), 1, "Ads", 0) for c in range(30) for _ in range(3)]
    baskets.product_suggestions(carts(spark, rows), k=2).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_best_products_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    products = draw.normal(size=(300, 4)) * draw.exponential(size=(300, 1)) ** 3
    products[100:200] = products[100] * draw.uniform(0.5, 1, size=(100, 1))  # many alike
    products[200:210] = 0
    customers = draw.normal(size=(80, 4)) * draw.exponential(size=(80, 1))
    customers[7], customers[8] = 0, 1e-30 * customers[8]
    products, customers = products.astype(np.float32).astype(float), customers.astype(np.float32).astype(float)
    taken = {(c, p) for c in range(80) for p in draw.integers(0, 300, 20).tolist()} | {(3, p) for p in range(297)} | {(4, p) for p in range(300)}

    def vectors(x, name):
        return spark.createDataFrame([(i + 10**10, v.tolist()) for i, v in enumerate(x)], f"{name} long, features array<float>")

    pairs = spark.createDataFrame([(c + 10**10, p + 10**10) for c, p in taken], "customer_id long, product_id long")
    got = collections.defaultdict(list)
    for r in best_products(vectors(customers, "customer_id"), vectors(products, "product_id"), pairs, 5, shelf=40, leaf=8).orderBy("customer_id", "rank").collect():
        got[r.customer_id - 10**10].append((r.rank, r.product_id - 10**10, r.score))
    for c in range(80):
        left = [p for p in range(300) if (c, p) not in taken]
        want = sorted((float(products[p] @ customers[c]) for p in left), reverse=True)[:5]
        assert [n for n, *_ in got[c]] == list(range(1, len(want) + 1))
        assert len({p for _, p, _ in got[c]} & set(left)) == len(want)
        assert [s for *_, s in got[c]] == pytest.approx(want, rel=1e-5, abs=0)
        assert [s for *_, s in got[c]] == pytest.approx([float(products[p] @ customers[c]) for _, p, _ in got[c]], rel=1e-5, abs=0)
