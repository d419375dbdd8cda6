"""Hard negatives and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cartlens.llm import hard_negatives, near_vectors

VECTORS = "vec_id long, embedding array<double>, label int"
ODD = [(9001, None, 1), (9002, [1.0, None], 1), (9003, [float("nan"), 1.0], 1), (9004, [float("inf"), 1.0], 2), (None, [1.0, 1.0], 1), (9005, [0.5, 0.5], None)]


def negatives_by_hand(rows, anchors, positives=5, negatives=3):
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label = {i: c for i, _, c in rows}

    def ranked(a, others):
        return sorted(((-int(x[a] @ x[o]), o) for o in others))

    out = []
    for a in anchors:
        for p, positive in ranked(a, [o for o in x if o != a and label[o] == label[a]])[:positives]:
            near = [(n, o) for n, o in ranked(a, [o for o in x if label[o] != label[a]]) if -50 * p <= -100 * n <= -95 * p]
            out += [(a, positive, r, o, -p, -n) for r, (n, o) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (101, 35, 47), (0, 64, 40)])
def test_recursive_product_is_exact(shape):
    pick = np.random.default_rng(1)
    a, b = pick.integers(-(2**28), 2**28, shape[:2]), pick.integers(-(2**28), 2**28, shape[1:])
    assert (hard_negatives.multiply(a, b) == a @ b).all()


@pytest.mark.parametrize("strip, lane", [(8192, 32_768), (7, 60)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, strip, lane):
    monkeypatch.setattr(hard_negatives, "STRIP_ROWS", strip)
    monkeypatch.setattr(hard_negatives, "LANE_ROWS", lane)
    pick = np.random.default_rng(2)
    # Coarse numbers, so that many scores are equal.
    rows = [(i, (pick.integers(-2, 4, 6) / 4).tolist(), int(pick.integers(0, 4))) for i in range(300)]
    frame = spark.createDataFrame([*rows, *rows[:20], *ODD], VECTORS).selectExpr("*", "1 AS id", "2 AS rank", "'x' AS v")
    got = hard_negatives.hard_negatives(frame, frame.vec_id % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = negatives_by_hand(rows, range(0, 300, 10))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_hard_negatives_of_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 1.0], 1), (1, [1.0, 0.9], 1), (2, [2.0], 2)], VECTORS)
    assert [tuple(r) for r in hard_negatives.hard_negatives(frame, frame.vec_id == 0, high=110).collect()] == [(0, 1, 1, 2, 124416, 131072)]
    assert hard_negatives.hard_negatives(frame.limit(0), frame.vec_id == 0).count() == 0
    assert hard_negatives.hard_negatives(frame, frame.vec_id == 7).count() == 0


def groups_by_hand(rows, least=0.98):
    x = np.array([v for _, v, _ in rows])
    x /= np.sqrt((x**2).sum(1, keepdims=True))
    label = np.array([c for *_, c in rows])
    near = (x @ x.T >= least) & (label[:, None] == label)
    np.fill_diagonal(near, True)
    first = np.arange(len(x))
    while True:
        new = np.where(near, first, len(x)).min(1)
        if (new == first).all():
            return {rows[i][0]: (int(near[i].sum()) - 1, rows[first[i]][0]) for i in range(len(x))}
        first = new


@pytest.mark.parametrize("window, block", [(1024, 4096), (64, 100)])
def test_near_vector_groups_equal_brute_force(spark, monkeypatch, window, block):
    monkeypatch.setattr(near_vectors, "WINDOW", window)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((60, 24))
    x = [c + s * pick.standard_normal(24) for c in centres for s in (0, 0.1, 0.15, 0.2)]
    x += [centres[0] + 0.12 * pick.standard_normal(24) for _ in range(400)]  # one large group, not all of it linked
    x += [2 * centres[1]] * 50
    rows = [(i, v.tolist(), i % 2 if i < 240 else 1) for i, v in enumerate(x)]
    odd = [*ODD, (9006, [0.0, 0.0], 1)]
    frame = spark.createDataFrame([*rows, *odd], VECTORS).selectExpr("*", "1 AS id", "2 AS component")
    got = near_vectors.near_vector_groups(frame)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    found = got.collect()
    assert len(found) == len(rows) + len(odd)
    want = groups_by_hand(rows) | {r[0]: (0, r[0]) for r in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_near_vector_groups_of_no_rows(spark):
    frame = spark.createDataFrame([], VECTORS)
    assert near_vectors.near_vector_groups(frame).count() == 0
