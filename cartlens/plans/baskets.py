"""What customers buy together, and what they may want to buy next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.best_products import best_products
from cartlens.operators.sequence import global_positions
from cartlens.plans.kpis import completed
from cartlens.session import work_root

TASTES = 16  # numbers that describe a customer or a product


def purchases(carts: DataFrame) -> DataFrame:
    """How often each customer bought each product."""
    known = completed(carts).where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return known.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times"))


def product_sets_bought_together(carts: DataFrame, least: int = 20, one_in: int = 2000) -> DataFrame:
    """Sets of two or more products that at least ``least`` customers, and at
    least one in ``one_in``, have all bought at some time.

    lift compares their number with what it would be if each product was bought
    independently of the others.

    Each set is found from its least bought product: that one's customers go to
    one task with what else they bought more of, and sets grow there one product
    at a time while enough customers share them. So the most bought products,
    which have the most customers, have the fewest others to grow by.
    """
    work_root(carts.sparkSession)
    bought = purchases(carts).select("customer_id", "product_id").checkpoint()
    n = bought.select("customer_id").distinct().count()
    wanted = max(least, -(-n // one_in))
    often = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= wanted).checkpoint()
    baskets = bought.join(often, "product_id").groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("buyers", "product_id"))).alias("items"))
    after = baskets.select("items", F.posexplode("items").alias("at", "item")).select(
        F.col("item.product_id").alias("first"), F.slice(F.col("items.product_id"), F.col("at") + 2, F.size("items")).alias("others")).where(F.size("others") > 0)

    def grow(group: pa.Table) -> pa.Table:
        others, found = group["others"].combine_chunks(), []
        owner = np.repeat(np.arange(len(others)), others.value_lengths().to_numpy())
        items, place = np.unique(others.flatten().to_numpy(), return_inverse=True)
        shared = []  # each product with its customers, a bit for each
        for item, own in zip(items.tolist(), np.split(owner[np.argsort(place, kind="stable")], np.cumsum(np.bincount(place))[:-1])):
            if len(own) >= wanted:
                who = np.zeros(len(others), bool)
                who[own] = True
                shared.append((item, int.from_bytes(np.packbits(who).tobytes())))

        def extend(products: list[int], candidates: list[tuple[int, int]]) -> None:
            for i, (item, who) in enumerate(candidates):
                found.append((sorted([*products, item]), who.bit_count()))
                both = ((other, who & theirs) for other, theirs in candidates[i + 1 :])
                extend([*products, item], [(other, b) for other, b in both if b.bit_count() >= wanted])

        extend([group["first"][0].as_py()], shared)
        return pa.table({"products": pa.array([f[0] for f in found], pa.list_(pa.int64())), "customers": pa.array([f[1] for f in found], pa.int64())})

    sets = after.groupBy("first").applyInArrow(grow, "products array<bigint>, customers bigint")
    share = often.select(F.col("product_id").alias("product"), (F.col("buyers") / n).alias("share"))
    expected = sets.select("products", "customers", F.explode("products").alias("product")).join(share, "product").groupBy("products", "customers").agg(
        F.product("share").alias("share"))
    return expected.select("products", "customers", (F.col("customers") / n / F.col("share")).alias("lift"))


def product_suggestions(carts: DataFrame, k: int = 10) -> DataFrame:
    """``k`` products for each customer with a purchase that they haven't bought
    yet, best first, learned from what all customers bought.

    Customers and products are described by a few numbers each, fitted so that
    their products say who bought what (matrix factorisation of implicit
    feedback). A customer has fewer suggestions only where fewer products are left.
    """
    bought = purchases(carts)
    users = global_positions(bought.select("customer_id").distinct(), [F.col("customer_id")], "user").checkpoint()
    items = global_positions(bought.select("product_id").distinct(), [F.col("product_id")], "item").checkpoint()
    numbered = bought.join(users, "customer_id").join(items, "product_id").select(
        "customer_id", "product_id", F.col("user").cast("int"), F.col("item").cast("int"), F.col("times").cast("float")).checkpoint()
    if numbered.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    model = ALS(rank=TASTES, maxIter=8, regParam=0.05, alpha=20.0, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="times",
                seed=1, coldStartStrategy="drop").fit(numbered)
    customers = users.join(model.userFactors, F.col("user") == F.col("id")).select("customer_id", "features")
    products = items.join(model.itemFactors, F.col("item") == F.col("id")).select("product_id", "features")
    return best_products(customers, products, numbered.select("customer_id", "product_id"), k)
