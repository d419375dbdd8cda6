"""Each customer's best products by the product of two vectors, without
comparing every customer with every product.

Products are put on shelves, those with the longest vectors first, and each
shelf is cut into leaves of products whose vectors are close together. A leaf's
centre, its radius and its longest vector bound what any of its products can
score. A customer meets the first shelf, and after it only shelves with a leaf
that could still hold something better than what they have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ranking import top_k_per_group
from cartlens.operators.sequence import global_positions

SHELF = 16_384  # products
LEAF = 128  # products, at most
ASKED = 20_000  # customers, about, that meet a shelf in one task
EQUAL = 1 + 1e-6  # scores closer than this are equal: vectors have single precision


def best_products(customers: DataFrame, products: DataFrame, taken: DataFrame, k: int, shelf: int = SHELF, leaf: int = LEAF) -> DataFrame:
    """The ``k`` products with the highest scores for each customer, without
    those that ``taken`` pairs them with: customer_id, rank, product_id, score.

    ``customers`` and ``products`` have an id and its vector, ``features``. No
    product that is left out scores higher than one that is returned.
    """

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)

    def directions(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of length 1, as their length doesn't change which products are best, and that length."""
        x = matrix(column)
        length = np.sqrt((x**2).sum(1))
        return x / np.where(length > 0, length, 1)[:, None], length

    def bounds(q: np.ndarray, length: np.ndarray, centres: np.ndarray, radius: np.ndarray, longest: np.ndarray) -> np.ndarray:
        return np.where(length > 0, 1, 0)[:, None] * np.minimum(q @ centres.T + radius, longest)

    def cut(group: pa.Table) -> pa.Table:
        ids, x, parts = group["product_id"].to_numpy(), matrix(group["features"]), [np.arange(len(group))]
        leaves = []
        while parts:
            at = parts.pop()
            centre = x[at].mean(0)
            apart = x[at] - centre
            if len(at) > leaf:  # in halves, across the direction in which they differ most
                order = np.argsort(apart @ np.linalg.eigh(apart.T @ apart)[1][:, -1], kind="stable")
                parts += [at[order[: len(at) // 2]], at[order[len(at) // 2 :]]]
            else:
                radius, longest = np.sqrt((apart**2).sum(1).max()), np.sqrt((x[at] ** 2).sum(1).max())
                leaves.append((group["shelf"][0].as_py(), centre, radius, longest, ids[at], x[at].astype(np.float32).ravel()))
        return pa.table(dict(zip(("shelf", "centre", "radius", "longest", "products", "vectors"), map(list, zip(*leaves)))), schema=pa.schema({
            "shelf": pa.int64(), "centre": pa.list_(pa.float64()), "radius": pa.float64(), "longest": pa.float64(), "products": pa.list_(pa.int64()),
            "vectors": pa.list_(pa.float32())}))

    square = F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    placed = global_positions(products.select("product_id", "features", square.alias("square")), [F.desc("square"), F.asc("product_id")]).select(
        "product_id", "features", F.floor((F.col("position") - 1) / shelf).alias("shelf"))
    leaves = placed.groupBy("shelf").applyInArrow(
        cut, "shelf bigint, centre array<double>, radius double, longest double, products array<bigint>, vectors array<float>").checkpoint()
    own = taken.join(placed.select("product_id", "shelf"), "product_id").groupBy("customer_id", "shelf").agg(F.collect_list("product_id").alias("own"))

    def compare(asked: pa.Table, shelf: pa.Table) -> pa.Table:
        q, length = directions(asked["features"])
        ids, own = shelf["products"].combine_chunks(), asked["own"].combine_chunks()
        starts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        ids = ids.flatten().to_numpy()
        x = shelf["vectors"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(ids), -1)
        # What customers have taken, by its place on the shelf.
        by_id = np.argsort(ids)
        place = by_id[np.searchsorted(ids, own.flatten().to_numpy(zero_copy_only=False), sorter=by_id)]
        order = np.argsort(place, kind="stable")
        place, owner = place[order], np.repeat(np.arange(len(q)), own.value_lengths().to_numpy())[order]

        least = asked["least"].to_numpy().copy()  # a product must score more than this
        best, which = np.full((len(q), k), -np.inf), np.zeros((len(q), k), int)
        bound = bounds(q, length, matrix(shelf["centre"]), shelf["radius"].to_numpy(), shelf["longest"].to_numpy())
        row = np.empty(len(q), int)
        for n in np.argsort(-bound.mean(0)):
            rows = np.flatnonzero(bound[:, n] > least * EQUAL)
            score = q[rows] @ x[starts[n] : starts[n + 1]].T
            row[:] = -1
            row[rows] = np.arange(len(rows))
            held = slice(*np.searchsorted(place, starts[n : n + 2]))
            met = row[owner[held]] >= 0
            score[row[owner[held]][met], place[held][met] - starts[n]] = -np.inf
            better = score.max(1) > least[rows]
            rows, score = rows[better], np.hstack([best[rows[better]], score[better]])
            places = np.hstack([which[rows], np.broadcast_to(np.arange(starts[n], starts[n + 1]), (len(rows), starts[n + 1] - starts[n]))])
            top = np.argpartition(-score, k - 1, axis=1)[:, :k]
            best[rows], which[rows] = np.take_along_axis(score, top, 1), np.take_along_axis(places, top, 1)
            least[rows] = np.maximum(least[rows], best[rows].min(1))
        found = best > -np.inf
        ends = pa.array(np.concatenate([[0], np.cumsum(found.sum(1))]), pa.int32())
        return pa.table({"customer_id": asked["customer_id"], "least": least, "products": pa.ListArray.from_arrays(ends, pa.array(ids[which[found]])),
                         "scores": pa.ListArray.from_arrays(ends, pa.array((best * length[:, None])[found].astype(np.float32)))})

    def meet(asked: DataFrame) -> DataFrame:
        """The best products of each shelf for the customers who are sent to it."""
        parts = F.broadcast(asked.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / ASKED).alias("parts")))
        dealt = asked.join(own, ["customer_id", "shelf"], "left").join(parts, "shelf").select(
            "shelf", F.pmod(F.xxhash64("customer_id"), "parts").alias("part"), "customer_id", "features", "least", F.coalesce("own", F.array().cast("array<bigint>")).alias("own"))
        copies = leaves.join(parts, "shelf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
        return dealt.groupBy("shelf", "part").cogroup(copies.groupBy("shelf", "part")).applyInArrow(
            compare, "customer_id bigint, least double, products array<bigint>, scores array<float>")

    found = meet(customers.select("customer_id", "features", F.lit(0).cast("bigint").alias("shelf"), F.lit(float("-inf")).alias("least"))).checkpoint()
    further = leaves.where("shelf > 0").select("shelf", "centre", "radius", "longest").orderBy("shelf").toArrow()
    if len(further):
        shelves, first = np.unique(further["shelf"].to_numpy(), return_index=True)
        sizes = matrix(further["centre"]), further["radius"].to_numpy(), further["longest"].to_numpy()

        @F.arrow_udf("array<bigint>")
        def shelves_to_visit(features: pa.Array, least: pa.Array) -> pa.Array:
            (q, length), least = directions(pa.chunked_array([features])), least.to_numpy()
            visits = []
            for at in np.array_split(np.arange(len(q)), len(q) // 500 + 1):
                could = np.maximum.reduceat(bounds(q[at], length[at], *sizes), first, axis=1) > least[at, None] * EQUAL
                visits += [shelves[c] for c in could]
            return pa.array(visits, pa.list_(pa.int64()))

        unsure = found.where(F.col("least") < float(sizes[2].max())).select("customer_id", "least").join(customers, "customer_id")
        onward = unsure.select("customer_id", "features", "least", F.explode(shelves_to_visit("features", "least")).alias("shelf")).checkpoint()
        found = found.unionByName(meet(onward))
    scored = found.select("customer_id", F.inline(F.arrays_zip("products", "scores"))).withColumnsRenamed({"products": "product_id", "scores": "score"})
    best = top_k_per_group(scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], k, "rank")
    return best.select("customer_id", F.col("rank").cast("int"), "product_id", F.col("score").cast("double"))
