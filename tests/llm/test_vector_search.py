"""Nearest vectors at a size where the search is no longer exhaustive, and of several lengths."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartlens.llm import neighbours


def test_recall_on_many_vectors(spark):
    pick = np.random.default_rng(9)
    x = (pick.standard_normal((200, 16))[pick.integers(0, 200, 20_000)] + 0.4 * pick.standard_normal((20_000, 16))).round(3)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 400 == 0).toPandas()
    hits = 0
    for i, own in got.groupby("query_id"):
        score = ((x - x[i]) ** 2).sum(1)
        score[i] = np.inf
        hits += len(set(np.argsort(score)[:10]) & set(own.vec_id))
    assert got.groupby("query_id").size().eq(10).all() and hits >= 0.9 * 10 * 50


def test_each_length_is_searched_on_its_own(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.5, 0.0]), (4, [1.0]), (5, [4.0]), (6, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.lit(True), k=1).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in got} == {(1, 2, 1.0), (2, 1, 1.0), (3, 2, 1.5), (4, 5, 3.0), (5, 4, 3.0)}


def test_a_part_gives_exact_neighbours_in_order(spark):
    pick = np.random.default_rng(3)
    # Far from the origin, products of vectors round more than their distances differ.
    x = pick.integers(0, 4, (3000, 6)) * 1e-3 + 1e3
    names = pick.permutation(3000)
    for place, at, score in neighbours._nearest_of_part(x[:40], names[:40], x, names, 10):
        i = place[0]
        true = np.sqrt(((x - x[i]) ** 2).sum(1))
        want = [j for j in np.lexsort((names, true)) if j != i][:10]
        assert at.tolist() == want and score.tolist() == true[want].tolist()


def test_the_driver_keeps_few_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 0.001)  # as many cells as a very large table asks for
    pick = np.random.default_rng(5).standard_normal((600, 4))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(pick.tolist())], "vec_id long, embedding array<double>")
    kept = []
    learn = neighbours._centroids
    monkeypatch.setattr(neighbours, "_centroids", lambda x, k: kept.append(k) or learn(x, k))
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).count() == 60
    assert max(kept) <= 128
